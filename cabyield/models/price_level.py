"""Daily price index for metered fares, with change point detection for tariff changes.

Mean fares vary with the trip mix. To isolate price changes, each fare is compared on a log scale
with those of all trips of similar distance and duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabyield.functions.exact import sum_columns
from cabyield.models.tariff import STANDARD_RATE_CODE

COMPARISON_WINDOW_DAYS = 7
MIN_CHANGE_PERCENT = 5
MIN_STANDARD_ERRORS = 4

_TIE_TOLERANCE = 1e-9


def price_level_by_day(
    trips: DataFrame,
    compared_days: int = COMPARISON_WINDOW_DAYS,
    min_change_percent: float = MIN_CHANGE_PERCENT,
) -> DataFrame:
    """Return each day's ``price_level`` relative to the full history, and its step change.

    The step compares the window starting on that day with the preceding window. ``is_change`` is true if
    its magnitude reaches ``min_change_percent``, it is statistically significant, and no nearby significant
    step is larger. ``trips`` must include ``ratecodeid``. All metered trips count, regardless of source file.
    """
    metered = trips.filter(f"ratecodeid = {STANDARD_RATE_CODE} AND fare_cents > 0")
    band_cols = F.expr("floor(4 * ln(centimiles)) AS far"), F.expr(
        "floor(4 * ln(seconds)) AS long"
    )
    band_totals = metered.groupBy("pickup_date", *band_cols).agg(
        F.expr("count(*) AS trip_count"),
        F.expr("sum(ln(fare_cents)) AS log_fares"),
        F.expr("sum(pow(ln(fare_cents), 2)) AS squares"),
    )
    by_band = Window.partitionBy("far", "long")
    mean_log_fare = F.sum("log_fares").over(by_band) / F.sum("trip_count").over(by_band)
    daily_totals = (
        band_totals.withColumn("usual", mean_log_fare)
        .withColumn("excess", F.expr("log_fares - trip_count * usual"))
        .withColumn("squares", F.expr("squares - usual * (log_fares + excess)"))
        .groupBy("pickup_date")
        .agg(*sum_columns("trip_count", "excess", "squares"))
    )
    # Unpartitioned windows are safe here because the data has only one row per day.
    by_date = Window.orderBy(F.unix_date("pickup_date"))

    def rolling_per_trip(column: str, start: int, end: int, power: int = 1) -> Column:
        window = by_date.rangeBetween(start, end)
        return F.sum(column).over(window) / F.pow(
            F.sum("trip_count").over(window), power
        )

    before = (-compared_days, -1)
    after = (0, compared_days - 1)
    step = rolling_per_trip("excess", *after) - rolling_per_trip("excess", *before)
    variance = rolling_per_trip("squares", *after, power=2) + rolling_per_trip(
        "squares", *before, power=2
    )
    daily_steps = daily_totals.withColumns(
        {
            "step_percent": 100 * F.expm1(step),
            "is_clear": step * step >= MIN_STANDARD_ERRORS**2 * variance,
        }
    )
    magnitude = F.when(F.col("is_clear"), F.abs("step_percent"))
    is_peak = (
        magnitude
        >= F.max(magnitude).over(by_date.rangeBetween(-compared_days, compared_days))
        - _TIE_TOLERANCE
    )
    return daily_steps.select(
        "pickup_date",
        "trip_count",
        F.expr("exp(excess / trip_count) AS price_level"),
        "step_percent",
        (is_peak & (magnitude >= min_change_percent))
        .eqNullSafe(True)
        .alias("is_change"),
    )
