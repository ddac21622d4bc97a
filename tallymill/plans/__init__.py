"""Predefined pipelines that run the jobs against a data directory.

A plan is a function `(spark, data_dir) -> DataFrame`. The directory contains the tables in
`schemas.INPUT_TABLES` as `<name>.parquet` and is treated as read-only: plans write their output to a new
`Workspace`. Where a plan can be expressed in plain SQL, the accompanying `<PLAN>_SQL` constant holds an
equivalent DuckDB query, which the tests use as the reference for the plan's result.
"""
