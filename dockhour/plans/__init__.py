"""Batch jobs that wire sources, operators and sinks together.

Every job takes a SparkSession and the input table directory and returns its result. Jobs that
write files also take ``out_dir``, which defaults to a new directory on shared storage.
"""
