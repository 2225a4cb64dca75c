"""Tests for the exact arithmetic, month and wall-clock time helpers."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from cabyield.functions import exact, months, wall_clock
from cabyield.session import changed_settings
from cabyield.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, columns
from cabyield.sources.tables import values
from tests.builders import NAN
from tests.comparing import rows

MALFORMED_MONTHS = [
    "2023-1",
    "2023-13",
    "2023-00",
    " 2023-01",
    "2023-01\n",
    "23-01",
    "2023-01-01",
    "２０２３-01",
]


def test_converts_amounts_to_integer_cents(spark):
    amounts = values(
        spark,
        [(0.29,), (-1.15,), (1234567.89,), (NAN,), (None,)],
        columns(amount=DOUBLE),
    )
    assert rows(amounts.select(exact.to_hundredths("amount"))) == [
        (None,),
        (None,),
        (-115,),
        (29,),
        (123456789,),
    ]


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-9999, 9999), rng.choice([2, 3, 7, 8, 200, 1000]))
        for _ in range(2000)
    ]
    pairs += [(1005, 1000), (-1005, 1000), (0, 5), (2**63 - 1, 2**62)]
    df = values(spark, pairs, columns(n=BIGINT, d=BIGINT))
    ratios = df.select("*", exact.rounded_ratio("n", "d", Fraction(1), 2))
    for numerator, denominator, ratio in rows(ratios):
        assert ratio == float(
            (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_division_by_zero_returns_null(spark):
    ratios = (
        exact.rounded_divide("1", "id"),
        exact.hourly_rate("1", "id"),
        exact.rounded_hourly_rate("1", "id"),
    )
    assert rows(spark.range(1).select(*ratios)) == [(None, None, None)]


@pytest.mark.parametrize("month", [*MALFORMED_MONTHS, "", "2023-06"])
def test_validate_month_rejects_malformed_or_future_month(month):
    with pytest.raises(months.InvalidMonthError):
        months.validate_month(month, date(2023, 5, 31))


def test_is_month_rejects_malformed_months(spark):
    df = values(
        spark,
        [(text,) for text in [*MALFORMED_MONTHS, "2023-12"]],
        columns(text=STRING),
    )
    assert rows(df.filter(months.is_month("text"))) == [("2023-12",)]


@pytest.mark.parametrize(
    ("run_date", "override", "month"),
    [
        (date(2023, 5, 15), None, "2023-03"),
        (date(2023, 4, 30), None, "2023-02"),
        (date(2023, 1, 1), "", "2022-11"),
        (date(2023, 5, 1), "2023-05", "2023-05"),
    ],
)
def test_target_month_is_two_months_before_run_date_unless_overridden(
    run_date, override, month
):
    assert months.target_month(run_date, override) == month


def test_month_range_crosses_year_boundary_and_rejects_reversed_bounds():
    assert months.month_range("2022-11", "2023-01") == ["2022-11", "2022-12", "2023-01"]
    with pytest.raises(months.InvalidMonthError):
        months.month_range("2023-02", "2023-01")


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_wall_clock_arithmetic_ignores_session_time_zone(spark, zone):
    pre_epoch = (
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(1970, 1, 1, 0, 0, 59),
    )
    dst_transition = (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 3, 10))
    df = values(
        spark,
        [pre_epoch, dst_transition],
        columns(start=TIMESTAMP_NTZ, end=TIMESTAMP_NTZ),
    )
    with changed_settings(spark, {"spark.sql.session.timeZone": zone}):
        result = df.select(
            wall_clock.floor_time("start", wall_clock.HOUR),
            wall_clock.date_of("start"),
            wall_clock.hour_of("start"),
            wall_clock.hour_of_week("start"),
            wall_clock.elapsed_seconds("start", "end"),
        )
        assert rows(result) == [
            (datetime(1969, 12, 31, 23), date(1969, 12, 31), 23, 2 * 24 + 23, 59),
            (datetime(2023, 3, 12, 2), date(2023, 3, 12), 2, 6 * 24 + 2, 2400),
        ]
