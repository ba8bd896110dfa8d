"""Batch jobs.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. A job that writes its
result also takes ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
