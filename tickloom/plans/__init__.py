"""Predefined pipelines over a data directory. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

Plans never modify the data directory. Jobs write to their own tables in a new directory in the
session's shared storage, then read the results back and return them.

Where SQL can express a plan, an accompanying constant holds the equivalent DuckDB query. These
reference queries favour clarity over scalability, and the tests compare the two results.
"""
