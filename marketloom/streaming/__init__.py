"""Structured Streaming jobs that update tables incrementally as files arrive.

Each has a ``start_...`` function that starts the streaming query on a landing directory, and a ``(spark, data_dir)``
job that runs it over the files in the input table or ``landing_dir`` not yet processed into its warehouse.
Late data is never dropped: precedence is based on each row's own timestamps, not on arrival order.
"""
