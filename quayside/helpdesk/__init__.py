"""Jobs that maintain a help desk warehouse: a complete deployment of the library.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds the Parquet tables
described in ``declarations``. Each job uses an isolated landing area and warehouse, so jobs can run
in any order and never modify their input. Each job module has a matching ``_sql`` module of DuckDB
reference queries, which the tests use to verify the results.
"""
