"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that need a model train it. Given a ``run_dir``, they persist the training stages there and
reuse stages from earlier jobs on the same input. Jobs that write tables take an ``output_dir``; if
it is omitted, they use a new directory under ``spark.checkpoint.dir`` and log its path.

Each constant ending in ``_SQL`` is the DuckDB reference query for the job above it. The tests
compare their results.
"""
