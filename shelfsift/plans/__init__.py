"""Batch jobs. Each takes a Spark session and the directory of input tables, and returns its result.

Jobs that write files also take ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path.
"""
