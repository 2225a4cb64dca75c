"""Single source of truth for the validation rules a raw row must pass to count as a real, billable trip."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabyield.functions.labels import ACCEPTED_PAYMENT_CODES
from cabyield.functions.wall_clock import elapsed_seconds

# Thresholds for a valid trip. Durations are truncated to whole minutes, so 12:00:59 is still accepted.
MIN_MINUTES = 1
MAX_MINUTES = 720
MAX_MILES = 200
MAX_PASSENGERS = 8

MIN_SECONDS = MIN_MINUTES * 60
MAX_SECONDS = MAX_MINUTES * 60 + 59


def raw_duration_seconds() -> Column:
    """Return a raw trip's duration, truncated to whole seconds."""
    return elapsed_seconds("tpep_pickup_datetime", "tpep_dropoff_datetime")


def validation_rules() -> dict[str, Column]:
    """Return rule predicates by name, in reporting order. A row passes only if the predicate is true.

    Spark sorts NaN above every number, so rules with only a lower bound exclude it explicitly.
    """
    return {
        "ends_after_start": F.expr("tpep_dropoff_datetime > tpep_pickup_datetime"),
        "duration": raw_duration_seconds().between(MIN_SECONDS, MAX_SECONDS),
        "distance_positive": F.expr("trip_distance > 0 AND NOT isnan(trip_distance)"),
        "distance_limit": F.expr(f"trip_distance < {MAX_MILES}"),
        "fare": F.expr("fare_amount >= 0 AND NOT isnan(fare_amount)"),
        "total": F.expr("total_amount >= 0 AND NOT isnan(total_amount)"),
        "passengers": F.expr(
            f"isnull(passenger_count) OR (passenger_count >= 0 AND passenger_count <= {MAX_PASSENGERS})"
        ),
        "payment": F.expr(f"payment_type IN {ACCEPTED_PAYMENT_CODES}"),
    }


def is_valid(skip_rules: Collection[str] = ()) -> Column:
    """Return true for rows that pass every rule not in ``skip_rules``, and false or null otherwise.

    Uses a plain conjunction to allow predicate pushdown into the Parquet scan.
    """
    all_rules = validation_rules()
    if unknown_rules := set(skip_rules) - set(all_rules):
        raise ValueError(f"unknown validity rules: {sorted(unknown_rules)}")
    active_rules = (rule for name, rule in all_rules.items() if name not in skip_rules)
    return reduce(operator.and_, active_rules, F.lit(True))


def is_rejected() -> Column:
    """Return true where :func:`is_valid` is false or null. The result is never null."""
    return _fails(is_valid())


def failed_rules() -> Column:
    """Return the names of all rules that a row fails, in rule order."""
    return F.array_compact(
        F.array(
            *(F.when(_fails(rule), name) for name, rule in validation_rules().items())
        )
    )


def failure_bitmask() -> Column:
    """Encode a row's failed rules as a bitmask, with the first rule in the least significant bit."""
    bits = (
        F.when(rule, 0).otherwise(1 << index)
        for index, rule in enumerate(validation_rules().values())
    )
    return reduce(operator.add, bits)


def _fails(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
