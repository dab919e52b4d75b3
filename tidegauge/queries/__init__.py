"""Built-in profiles and jobs for a transaction feed.

Each query takes a SparkSession and the directory containing the recorded tables, and returns a DataFrame. Jobs write
their outputs and checkpoints to a new directory under `spark.checkpoint.dir` and return the written data.

Each `*_SQL` constant is the DuckDB reference query for the preceding function. The tests compare their results.
"""
