"""Batch jobs.

A job is a function that takes a SparkSession and the raw tables directory (``sources.tables``) and
returns a DataFrame. Jobs that persist tables accept a ``store_dir`` and default to scratch space.
"""
