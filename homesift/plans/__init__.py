"""Runnable jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that persist results accept an ``output`` directory. If it is omitted, they write to a scratch
directory on shared storage, which lasts until the application ends.
"""
