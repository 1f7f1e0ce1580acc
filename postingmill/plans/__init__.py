"""Predefined queries over a dataset directory, each called as ``query(spark, data_dir)``.

Queries never modify the dataset: jobs that write run against copies in a scratch directory.
Monetary values are exact decimals inside the library and are returned as doubles here.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL. The tests validate
the Spark results against those reference queries.
"""
