"""Structured Streaming jobs that keep stored tables up to date.

Each job takes ``(spark, data_dir, output_dir)``, processes all available input and returns its
table. Rerunning a job on the same ``output_dir`` resumes from its checkpoint, either to recover
from an interruption or to pick up new files.
"""
