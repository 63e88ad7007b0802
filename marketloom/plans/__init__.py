"""Batch jobs, grouped by subject area.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables also take
an ``output_dir``. Each job is defined alongside its transformation, which takes DataFrames and can be
applied to any other source, such as a table published by an upstream job.
"""
