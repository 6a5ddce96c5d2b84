"""Job entry points. Each takes a SparkSession and the directory containing the input tables.

Jobs that write data also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the corresponding
job module, which the tests use to validate the jobs' results.
"""
