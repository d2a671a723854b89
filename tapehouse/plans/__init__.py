"""Predefined queries: functions of `(spark, data_dir)` that compose sources, operators and jobs.

Queries that write data create a scratch store in the session's shared directory and return the result
read back from it. To use your own persistent store, call the jobs and streams directly.

The `sql` directory holds DuckDB SQL reference implementations, which the tests compare with these queries.
"""
