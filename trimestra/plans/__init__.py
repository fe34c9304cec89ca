"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``x_sql`` module holds the DuckDB reference SQL that the tests use
to verify the results of module ``x``.
"""
