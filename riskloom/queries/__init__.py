"""Entry points for all analyses, jobs and streams. Each takes a session and a data directory and returns a DataFrame.

Queries never modify the data directory. Writes go to a new sandbox store in the cluster's shared directory.
All non-streaming queries also accept a ``Store`` in place of the data directory.
"""

from datetime import datetime, timezone

# Fixed timestamp for rows written by sandbox runs, so that results are reproducible.
SANDBOX_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)
