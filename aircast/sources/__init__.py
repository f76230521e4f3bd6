"""Data I/O: schemas, input tables, published outputs and scratch storage."""
