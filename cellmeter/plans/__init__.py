"""Entry points that run each job and report against a data directory.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs write their output to
a new directory under ``spark.checkpoint.dir`` and never modify the data directory. Where a result
can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds the equivalent
DuckDB query, and the tests compare the two.
"""
