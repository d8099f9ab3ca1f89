"""Batch jobs.

Each job takes a SparkSession and a `source` (a directory of Parquet tables or a `Source`) and returns a DataFrame.
Jobs that write output also take a `warehouse` directory, and jobs with a time window take `as_of`.
"""
