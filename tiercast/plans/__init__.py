"""Named queries: predefined analyses over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables
use a new directory under ``spark.checkpoint.dir`` and return the written data.
The ``*_sql`` modules define equivalent DuckDB queries that the tests compare results against.
"""
