"""Predefined jobs. Each takes a SparkSession and a Parquet data directory and returns a DataFrame.

Jobs that write data also accept an ``output`` directory. If omitted, they write to a new directory
under ``spark.checkpoint.dir`` and start with no existing state.
"""
