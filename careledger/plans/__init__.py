"""Batch jobs.

Each job has an entry point that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write data also accept an output location, which defaults to a new one in the shared directory.
"""
