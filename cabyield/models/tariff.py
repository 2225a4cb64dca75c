"""Meter tariff estimation per source file, by least squares regression of fare on distance and duration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STANDARD_RATE_CODE = 1

# Longer trips mostly come from stuck meters, and these outliers would dominate the sum of squares.
MAX_FITTED_SECONDS = 3 * 3600
MAX_FITTED_MILES = 100

# Moments are summed per fare value, then combined into the Gram matrix of (1, distance, duration, fare).
_MOMENTS = {
    "n": "1",
    "d": "centimiles",
    "t": "seconds",
    "dd": "centimiles * centimiles",
    "dt": "centimiles * seconds",
    "tt": "seconds * seconds",
}
_UPPER_TRIANGLE = (
    ("n", "d", "t", "fare * n"),
    ("dd", "dt", "fare * d"),
    ("tt", "fare * t"),
    ("fare * fare * n",),
)
_FIT_COLUMNS = ("base_fare", "per_mile", "per_minute", "rmse")


def fit_tariff(trips: DataFrame) -> DataFrame:
    """Return each file's base fare, price per mile, price per minute and RMSE, or nulls if there is no unique fit.

    ``trips`` must include ``ratecodeid``. Spark reduces each file to ten exact sums of products. These can overflow
    64 bits and decimal arithmetic is slow, so each partition is first pre-aggregated by fare using integers.
    """
    metered = trips.where(
        f"ratecodeid = {STANDARD_RATE_CODE} AND seconds <= {MAX_FITTED_SECONDS}"
        f" AND trip_distance_miles <= {MAX_FITTED_MILES}"
    )
    moments = (
        metered.withColumn("task", F.spark_partition_id())
        .groupBy("source_month", "task", "fare_cents")
        .agg(
            *(F.expr(f"sum({product}) AS {name}") for name, product in _MOMENTS.items())
        )
        .withColumn("fare", F.expr("CAST(fare_cents AS DECIMAL(19, 0))"))
    )
    products = ", ".join(
        f"sum(CAST({product} AS DECIMAL(38, 0)))"
        for row in _UPPER_TRIANGLE
        for product in row
    )
    monthly_sums = moments.groupBy("source_month").agg(
        F.expr("sum(n) AS trip_count"), F.expr(f"array({products}) AS products")
    )
    return monthly_sums.withColumn("fit", _solve_normal_equations("products")).select(
        "source_month", "trip_count", "fit.*"
    )


def _solve_normal_equations(products_col: str) -> Column:
    """Solve by Cramer's rule with arbitrary-precision integers, so that singular systems are detected exactly."""

    def determinant(matrix: np.ndarray) -> int:
        (a, b, c), (d, e, f), (g, h, i) = matrix
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    def solve_system(upper_triangle: np.ndarray) -> tuple[float | None, ...]:
        gram = np.zeros((4, 4), dtype=object)
        gram[np.triu_indices(4)] = gram.T[np.triu_indices(4)] = [
            int(value) for value in upper_triangle
        ]
        xtx = gram[:3, :3]
        xty = gram[3, :3]
        yty = gram[3, 3]
        trip_count = gram[0, 0]
        det = determinant(xtx)
        if det == 0:
            return (None,) * len(_FIT_COLUMNS)
        base, per_centimile, per_second = (
            determinant([xty if row == replaced_row else xtx[row] for row in range(3)])
            for replaced_row in range(3)
        )
        scaled_sse = yty * det - xty.dot(
            np.array([base, per_centimile, per_second], dtype=object)
        )
        rmse = (scaled_sse / (det * trip_count)) ** 0.5 / 100
        return (
            base / (100 * det),
            per_centimile / det,
            60 * per_second / (100 * det),
            rmse,
        )

    def solve_batch(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [solve_system(products) for products in batch],
            columns=list(_FIT_COLUMNS),
            dtype=float,
        )

    return F.pandas_udf(
        solve_batch, ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    )(products_col)
