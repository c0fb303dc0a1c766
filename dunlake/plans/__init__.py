"""Batch jobs, organized by business domain.

In each domain, the job modules take DataFrames and return or export DataFrames. ``queries`` binds the jobs to a folder
of input tables, and ``sql`` provides independent DuckDB SQL reference implementations that the tests compare against.
"""

from datetime import datetime

# Used when a query is given no run time. Fixed so that results depend only on the input tables.
DEFAULT_RUN_TIME = datetime(2024, 2, 1, 9, 30)
