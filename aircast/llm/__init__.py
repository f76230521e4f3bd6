"""Operators that turn a raw text corpus into training data for language models.

Document operators read the `doc_id` and `text` columns. Reporting operators ignore all other columns and filters return
their rows unchanged, so extra columns cannot cause name collisions. Null text is treated as an empty string.

Intermediate tables are written under `spark.checkpoint.dir` so that they survive executor loss.
"""
