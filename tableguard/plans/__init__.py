"""Batch jobs that apply the operators to the organisation's tables.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
also take ``out``, the output root directory.
"""
