"""Spark jobs that build the analytics warehouse of a subscription and invoicing business.

``sources`` reads and writes tables, ``functions`` contains column expressions, ``operators`` contains
skew-resistant DataFrame transformations, ``plans`` contains the batch jobs grouped by
business domain, and ``streaming`` contains the Structured Streaming jobs.
"""
