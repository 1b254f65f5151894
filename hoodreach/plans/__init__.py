"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns a DataFrame.
Jobs that write output take an ``out_dir`` and write named tables under it. If it is omitted, they use
a new subdirectory of the shared directory set by ``spark.checkpoint.dir``.
"""
