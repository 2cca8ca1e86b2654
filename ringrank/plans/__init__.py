"""Runnable jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write their results take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a matching `<module>_sql.py` with DuckDB reference queries
for the default settings, which the tests use to verify the job output.
"""
