"""Streaming jobs that incrementally update tables as new files arrive.

Input data can be arbitrarily late, so a watermark would drop valid rows, and without a watermark Spark's state store
would grow without bound. These jobs keep their state in the tables they maintain instead. Each micro-batch is
idempotent, and reads and rewrites only the weekly partitions affected by its rows. Results are therefore independent
of arrival order, batch boundaries and restarts.

By default, each job processes all available data and returns its table. Set `every` to a trigger interval, such as
'1 hour', to keep it running. Restart it with the same `out_dir` to resume.
"""
