"""Batch jobs, one package per business area.

A job is a function of ``(spark, source_dir, ...)`` that returns a DataFrame. Jobs that write or can read warehouse
tables also take ``warehouse_dir``. The ``.sql`` file of the same name defines the expected result for tests.
"""
