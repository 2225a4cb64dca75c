"""Week-ahead forecast of pickups by zone and hour.

The baseline is the zone's share of the city-wide weekly seasonality. It is adjusted towards the zone's own
seasonality, more strongly the more data the zone has. Exponential decay gives recent weeks more weight.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.months import falls_in_month
from cabyield.functions.wall_clock import DAY, HOUR, HOURS_PER_DAY, from_micros
from cabyield.session import checkpoint

HALF_LIFE_DAYS = 56

# Prior strengths: the expected pickups at which a zone's own counts and the baseline have equal weight.
# The first applies per hour and day type (weekday or weekend), the second per hour of the week.
_DAY_PART_PRIOR = 3
_WEEK_HOUR_PRIOR = 15


def forecast_week(
    trips: DataFrame,
    zones: DataFrame,
    start: date,
    half_life_days: int = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast, actual and previous-week pickups per zone for each of the 168 hours from ``start``.

    The forecast uses only trips picked up before ``start``.
    """
    offset = F.datediff("pickup_date", F.lit(start)).alias("offset")
    counts = checkpoint(
        trips.groupBy(
            F.expr("pu_location_id AS locationid"), offset, "pickup_hour"
        ).agg(
            F.expr("count(*) AS pickups"),
            F.bool_or(falls_in_month("pickup_date", "source_month")).alias("in_file"),
        )
    ).selectExpr(
        "*",
        "pmod(offset, 7) AS day",
        f"IF(offset < 0, pow(2, offset / {half_life_days}), 0) AS weight",
    )
    slot_keys = ["locationid", "day", "pickup_hour"]
    history = counts.groupBy(*slot_keys).agg(
        F.expr("sum(IF(offset BETWEEN 0 AND 6, pickups, 0)) AS actual_pickups"),
        F.expr("sum(IF(offset BETWEEN -7 AND -1, pickups, 0)) AS last_week_pickups"),
        F.expr("sum(weight * pickups) AS seen"),
    )
    # A date that appears only in another month's file is unobserved and must not count as a low-demand day.
    observed_dates = (
        counts.filter("in_file").select("offset", "day", "weight").distinct()
    )
    day_weights = observed_dates.groupBy("day").agg(F.expr("sum(weight) AS days_seen"))

    grid = zones.selectExpr("locationid", "explode(sequence(0, 6)) AS day").selectExpr(
        "*",
        f"(day + {start.weekday()}) % 7 >= 5 AS is_weekend",
        f"explode(sequence(0L, {HOURS_PER_DAY - 1})) AS pickup_hour",
    )
    by_zone = Window.partitionBy("locationid")
    zone_share = F.coalesce(
        F.try_divide(F.sum("seen").over(by_zone), F.sum("expected").over(by_zone)),
        F.lit(0),
    )
    return (
        grid.join(history, slot_keys, "left")
        .fillna(0)
        .withColumn(
            "expected", F.sum("seen").over(Window.partitionBy("day", "pickup_hour"))
        )
        .withColumn("expected", F.col("expected") * zone_share)
        .withColumn(
            "expected",
            _adjusted_expectation(
                ["locationid", "is_weekend", "pickup_hour"], _DAY_PART_PRIOR
            ),
        )
        .withColumn("expected", _adjusted_expectation(slot_keys, _WEEK_HOUR_PRIOR))
        .join(day_weights, "day", "left")
        .select(
            "locationid",
            from_micros(
                f"(unix_date(DATE '{start}') + day) * {DAY} + pickup_hour * {HOUR}"
            ).alias("hour_start"),
            "actual_pickups",
            "last_week_pickups",
            F.expr("IF(days_seen > 0, expected / days_seen, 0) AS forecast_pickups"),
        )
    )


def _adjusted_expectation(keys: list[str], prior: float) -> Column:
    """Scale ``expected`` by the gamma-Poisson estimate of its group's observed-to-expected ratio."""
    window = Window.partitionBy(*keys)
    return (
        F.col("expected")
        * (F.sum("seen").over(window) + prior)
        / (F.sum("expected").over(window) + prior)
    )
