"""Spark jobs, organised into one package per domain.

Within a package, the modules transform DataFrames or write to a caller-supplied path. `queries`
exposes them as `(spark, data_dir)` entry points that read a directory of raw tables and write any
output to scratch storage. `steps` does the same for individual job steps.
`sql` holds independent DuckDB reference queries that produce the expected results for the tests.
"""
