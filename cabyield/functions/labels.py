"""Categorical labels for grouping and comparing trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Airport location IDs.
AIRPORT_IDS = (1, 132, 138)

# Payment type codes reported by the taximeters.
UNRECORDED_PAYMENT = 0
CARD = 1
CASH = 2
ACCEPTED_PAYMENT_CODES = (1, 2, 3, 4, 5, 6)

# Distance bucket labels and their inclusive lower bounds in miles.
DISTANCE_BUCKETS = {
    "0 to 1 mi": 0,
    "1 to 3 mi": 1,
    "3 to 6 mi": 3,
    "6 to 12 mi": 6,
    "12 mi and up": 12,
}


def is_airport_trip(airport_ids: Sequence[int] = AIRPORT_IDS) -> Column:
    """Check whether a clean trip starts or ends at an airport. Null locations count as non-airport."""
    ids = ", ".join(str(int(airport_id)) for airport_id in airport_ids) or "NULL"
    return F.expr(f"(pu_location_id IN ({ids}) OR do_location_id IN ({ids})) IS TRUE")


def payment_method(code: str = "payment_type") -> Column:
    """Map a payment code to ``card``, ``cash`` or ``other``."""
    return F.expr(f"decode({code}, {CARD}, 'card', {CASH}, 'cash', 'other')")


def distance_bucket(miles: str = "trip_distance_miles") -> Column:
    """Return the label of the bucket containing the distance."""
    when_clauses = (
        f"WHEN {miles} >= {lower_bound} THEN '{label}'"
        for label, lower_bound in reversed(DISTANCE_BUCKETS.items())
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def bucket_sort_key(label: str = "distance_bucket") -> Column:
    """Return a sort key that orders bucket labels by ascending distance."""
    return F.array_position(F.lit(list(DISTANCE_BUCKETS)), F.col(label))
