"""AQI modelling: the five candidate models, model comparison, the model registry and the forecasters."""
