"""Compute the load plan for all runs in the load job's run log at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.functions.months import PUBLICATION_LAG_MONTHS, is_month, month_label


def plan_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run's target month, load status, file row count and whether it is a reload."""
    run_date = "CAST(run_at AS DATE)"
    default_month = month_label(f"add_months({run_date}, -{PUBLICATION_LAG_MONTHS})")
    rejection_reason = F.when(~is_month("target_month"), "invalid").when(
        F.col("target_month") > month_label(run_date), "future"
    )
    targets = runs.withColumn(
        "target_month", F.coalesce(F.expr("nullif(month_override, '')"), default_month)
    ).withColumns({"refusal": rejection_reason, "turn": F.struct("run_at", "run_id")})
    first_runs = (
        targets.filter("refusal IS NULL")
        .groupBy("target_month")
        .agg(F.expr("min(turn) AS first_turn"))
    )
    row_counts = files.groupBy(F.expr("source_month AS target_month")).agg(
        F.expr("count(*) AS rows")
    )
    return targets.join(
        row_counts.join(first_runs, "target_month"), "target_month", "left"
    ).selectExpr(
        "run_id",
        "target_month",
        "coalesce(refusal, IF(rows IS NULL, 'no_file', 'ok')) AS status",
        "IF(status = 'ok', rows, NULL) AS file_rows",
        "status = 'ok' AND turn > first_turn AS is_reload",
    )
