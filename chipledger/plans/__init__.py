"""The registry's batch jobs.

A *job* is a function of `(spark, data_dir, ...)` that reads its tables from a directory and returns
a DataFrame. The other functions in each module are composable DataFrame transformations. The
`sql` directories hold equivalent DuckDB queries, which the tests use as a reference for the jobs.
"""
