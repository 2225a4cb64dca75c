"""Data quality checks. All row-level checks on a table are evaluated in a single scan."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class Check(NamedTuple):
    """A check on one column; ``violation`` is true for the rows that fail it."""

    test: str
    column_name: str
    violation: Column


class CheckResult(NamedTuple):
    """The result of a check; ``failing_rows`` is None if it was skipped."""

    table_name: str
    column_name: str
    test: str
    failing_rows: int | None

    @property
    def status(self) -> str:
        """Return ``pass``, ``fail`` or ``skipped``."""
        if self.failing_rows is None:
            return "skipped"
        return "fail" if self.failing_rows else "pass"


class QualityError(RuntimeError):
    """Raised when any data quality check fails. ``results`` also includes passed and skipped checks."""

    def __init__(self, results: Sequence[CheckResult]):
        failures = (
            f"{result.table_name}.{result.column_name} {result.test} ({result.failing_rows} rows)"
            for result in results
            if result.status == "fail"
        )
        super().__init__(f"failed data tests: {'; '.join(failures)}")
        self.results = list(results)


def not_null(column: str) -> Check:
    """Build a check that the column contains no nulls."""
    return Check("not_null", column, F.col(column).isNull())


def accepted_values(column: str, values: Iterable[object]) -> Check:
    """Build a check that the column contains only the given values. Nulls pass; see :func:`not_null`."""
    return Check("accepted_values", column, ~F.col(column).isin(list(values)))


def failure_counts(checks: Sequence[Check]) -> Column:
    """Return an aggregate expression that counts the failing rows for each check."""
    return F.array(*(F.count_if(check.violation) for check in checks))


def run_checks(
    table_name: str,
    rows: DataFrame,
    checks: Sequence[Check],
    counts: Sequence[int] | None = None,
) -> list[CheckResult]:
    """Count the rows failing each check. To skip the scan, pass a write's :func:`failure_counts` as ``counts``."""
    if counts is None:
        ((counts,),) = rows.agg(failure_counts(checks)).collect()
    log.info("%s passed %d of %d tests", table_name, counts.count(0), len(checks))
    return [
        CheckResult(table_name, check.column_name, check.test, count)
        for check, count in zip(checks, counts)
    ]


def skip_checks(table_name: str, checks: Sequence[Check]) -> list[CheckResult]:
    """Return skipped results for checks on a table that was not built."""
    return [
        CheckResult(table_name, check.column_name, check.test, None) for check in checks
    ]


def check_unique(table_name: str, rows: DataFrame, column: str) -> CheckResult:
    """Count the rows with a duplicated non-null value in ``column``."""
    duplicates = rows.dropna(subset=column).groupBy(column).count().filter("count > 1")
    ((failing_rows,),) = duplicates.selectExpr("coalesce(sum(count), 0)").collect()
    return CheckResult(table_name, column, "unique", failing_rows)


def require(results: Sequence[CheckResult]) -> None:
    """Raise :class:`QualityError` if any check failed."""
    if any(result.status == "fail" for result in results):
        raise QualityError(results)
