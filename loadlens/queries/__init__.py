"""Predefined queries over a landing folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write data use a new scratch lake in the cluster's shared folder, and return the data read back from it.
The ``*_sql`` modules provide independent reference implementations in DuckDB SQL for the tests to compare against.
"""

from datetime import datetime, timezone

# Fixed current time for time-dependent queries, so that runs are reproducible.
AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
# Watermark for queries that replay an incremental update: data that arrived earlier is treated as already stored.
LAST_UPDATE = datetime(2026, 3, 25, tzinfo=timezone.utc)
