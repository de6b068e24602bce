"""UTC instants and the nearest-Sunday week key.

Weeks start on Sunday 00:00:00 UTC. A rating is assigned to the Sunday nearest
to it, and Wednesday 12:00:00 (exactly half a week) rounds up to the next
Sunday. The arithmetic is on epoch seconds, so it never depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_WEEK = 604800
HALF_WEEK = 302400
# Epoch seconds of Sunday 1970-01-04 00:00:00 UTC, the first Sunday after the epoch.
FIRST_SUNDAY = 259200


# Epoch seconds of the years 1 to 9999, which timestamps can show, less a week at the end.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799 - SECONDS_PER_WEEK


def utc_instant(ts: Column) -> Column:
    """Epoch seconds to a timestamp (an instant, shown in the session zone).

    Null when ``ts`` is outside the years 1 to 9999, such as milliseconds taken for seconds.
    """
    return F.when(ts.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(ts))


def nearest_week_seconds(ts: Column) -> Column:
    """Epoch seconds of the Sunday 00:00 UTC nearest to ``ts`` (half rounds up)."""
    shifted = ts - F.lit(FIRST_SUNDAY) + F.lit(HALF_WEEK)
    return F.floor(shifted / F.lit(SECONDS_PER_WEEK)) * F.lit(SECONDS_PER_WEEK) + F.lit(FIRST_SUNDAY)


def nearest_week(ts: Column) -> Column:
    """The nearest Sunday 00:00 UTC as a timestamp; null outside the years 1 to 9999."""
    return F.when(ts.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(nearest_week_seconds(ts)))
