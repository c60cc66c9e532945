"""Batch jobs. Each takes a SparkSession and a source, runs end to end and returns a DataFrame.

Jobs that write data take an ``output`` directory. If it is omitted, they do a trial run in a new
scratch directory under ``spark.checkpoint.dir``.
"""
