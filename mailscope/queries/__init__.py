"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data also take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
