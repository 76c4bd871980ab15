"""Predefined queries with default settings.

Each takes a SparkSession and the directory containing the input tables, and returns a DataFrame. Queries
that also write files accept ``output_dir``, which defaults to a new subdirectory of the cluster's shared
checkpoint directory.
"""
