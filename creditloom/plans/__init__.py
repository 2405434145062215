"""Batch jobs and queries.

Jobs take paths or DataFrames and are run by a scheduler. Queries take ``(spark, data_dir)`` and
compute one result from the tables in a data directory. Any jobs that a query depends on write to
the shared working directory.
"""
