"""Debt-collection data jobs for Apache Spark.

``functions`` provides column expressions, ``operators`` provides reusable DataFrame transformations, and ``sources``
provides readers, writers and table storage. These are composed into batch jobs in ``plans`` and streaming jobs in
``streaming``.
"""

__version__ = "0.1.0"
