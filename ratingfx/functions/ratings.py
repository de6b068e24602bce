"""The rating scale: five stars in half-star steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid rating levels: 0.5 to 5.0 in steps of 0.5.
RATING_LEVELS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def on_scale(rating: Column) -> Column:
    """True when ``rating`` is one of the half-star levels (NaN and null are not)."""
    return F.coalesce(rating.isin(*RATING_LEVELS), F.lit(False))
