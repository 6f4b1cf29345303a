"""Default parameters of the curation jobs.

Time is always an explicit parameter so that runs and retries repeat exactly;
DEFAULT_AS_OF is only the instant the bundled examples and tests use.
"""

from __future__ import annotations

import datetime as _dt

DEFAULT_AS_OF = _dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Pipeline defaults: search query, entries per fetch, minimum score, maximum age in days.
DEFAULT_QUERY = "machine learning"
DEFAULT_FETCH_LIMIT = 10
DEFAULT_MIN_SCORE = 60
DEFAULT_MAX_AGE_DAYS = 365

# Page size of list and search requests: used when the request asks for a size outside 1..100.
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# Limit of a topic search when the request gives none (or a non-positive one).
DEFAULT_TOPIC_LIMIT = 10

# How long an ingest run may take before it counts as stuck.
INGEST_DEADLINE_MINUTES = 2


def as_of_literal(as_of):
    """Return a Spark timestamp literal for an instant given as datetime or ISO string."""
    from pyspark.sql import Column
    from pyspark.sql import functions as F

    if isinstance(as_of, Column):
        return as_of
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")
