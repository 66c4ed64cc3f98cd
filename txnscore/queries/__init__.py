"""Predefined queries over a folder that stores each input table as ``<name>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a full job also write that job's
output to a new scratch folder; call the job directly to choose the output location.

The ``*_sql`` modules reimplement many of the queries in DuckDB SQL as an independent reference for tests.
"""
