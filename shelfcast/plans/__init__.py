"""End-to-end jobs and reports.

Each takes a SparkSession and the directory of the input tables, and returns a DataFrame. Jobs that
write output also take an output directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
