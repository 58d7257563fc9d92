"""Batch jobs.

Every job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a warehouse or a
directory of Parquet tables. Jobs that write tables also take ``target``, the warehouse to publish to; without
one they use a temporary warehouse that lasts for the lifetime of the Spark application.
"""
