"""Batch jobs.

Each job takes a session and the directory of an archive's Parquet tables, and returns its result.
Jobs that write output also take an ``output_dir`` and return the data they wrote. The output
defaults to a new directory under ``spark.checkpoint.dir``.
"""
