"""Batch jobs: each reads its inputs, applies operators, writes any output tables and returns its result.

A job that takes `data_dir` starts from the raw input tables in that directory and builds any intermediate tables. It
writes under `out_dir`, which defaults to a scratch directory that lasts for the lifetime of the application. A job
that takes paths is a single pipeline stage, for schedulers that run stages separately. `sql/` contains equivalent
queries in plain SQL.
"""
