"""Decide whether to wait for a fare or reposition to another zone, by backward induction over a shift.

Time is discretized into steps of a few minutes. At each step, an empty cab waits or drives to any zone it can
reach before the shift ends. Riders arrive at the zone's pickup rate, scaled down where dropoffs exceed
pickups. Fare destinations and durations follow the zone's observed trips, and earnings are prorated to the
part of the trip within the shift. After a dropoff outside the zone table, the cab returns empty to its origin.

Spark aggregates trips by route and hour and computes shortest paths. The value function is a table keyed by
shift end hour, steps left and zone. Each step joins transitions to their successor states' values and
aggregates by origin, so no task holds the whole graph.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.functions.exact import sum_columns
from cabyield.functions.wall_clock import HOURS_PER_DAY, hour_of
from cabyield.network.travel_times import travel_times
from cabyield.operators.enrichment import EARNINGS_TOTALS, aggregate_earnings
from cabyield.operators.joins import (
    broadcast_if_small_on_disk,
    broadcast_if_within_limit,
)
from cabyield.operators.spreading import rows_per_day, weighted_median_day_size
from cabyield.session import checkpoint, core_count, run_concurrently
from cabyield.sources.schemas import ROUTE

SHIFT_HOURS = 8
STEPS_PER_HOUR = 12
EMPTY_DOLLARS_PER_MINUTE = 0.15

_STATE_KEYS = ["end_hour", "steps_left", "origin"]


def repositioning_plan(
    trips: DataFrame,
    zones: DataFrame,
    shift_hours: int = SHIFT_HOURS,
    empty_dollars_per_minute: float = EMPTY_DOLLARS_PER_MINUTE,
    steps_per_hour: int = STEPS_PER_HOUR,
) -> DataFrame:
    """Return the best action and its expected earnings for each zone, hour of the day and number of hours left."""
    observed_days, flows, paths = run_concurrently(
        trips.sparkSession,
        lambda: _estimate_observed_days(trips),
        lambda: checkpoint(
            aggregate_earnings(
                trips,
                *ROUTE,
                "pickup_hour",
                hour_of("dropoff_at").alias("dropoff_hour"),
            )
        ),
        lambda: travel_times(trips).select(
            "from_location_id", "to_location_id", "best_seconds"
        ),
    )
    zone_ids = checkpoint(
        zones.selectExpr("CAST(locationid AS BIGINT) AS origin").dropna().distinct()
    )
    model = _ShiftModel(
        shift_hours, steps_per_hour, empty_dollars_per_minute, zone_ids.count()
    )
    policy = model.solve(
        model.moves(
            zone_ids,
            paths.toDF("origin", "destination", "seconds"),
            _compute_fare_stats(flows, observed_days),
        )
    )
    target_zones = zones.selectExpr(
        "locationid AS target_location_id", "zone AS target_zone"
    )
    return (
        policy.join(broadcast_if_small_on_disk(zones), "locationid")
        .join(broadcast_if_small_on_disk(target_zones), "target_location_id")
        .selectExpr(
            "locationid",
            "zone",
            "hour_of_day",
            "hours_left",
            "IF(target_location_id = locationid, 'wait', 'drive') AS action",
            "target_location_id",
            "target_zone",
            "drive_seconds / 60 AS drive_minutes",
            "expected_earnings",
            "expected_earnings - earnings_if_waiting AS gain_over_waiting",
        )
    )


def _estimate_observed_days(trips: DataFrame) -> float:
    """Estimate the number of days covered, down-weighting sparse days such as those caused by bad timestamps."""
    daily_counts = rows_per_day(trips).values()
    full_day_threshold = weighted_median_day_size(daily_counts) / 2
    return sum(min(1, count / full_day_threshold) for count in daily_counts)


def _compute_fare_stats(flows: DataFrame, observed_days: float) -> DataFrame:
    """Compute ``share`` of origin pickups, mean earnings and duration, and rider arrival rate per route and hour."""
    endpoints_sql = "stack(2, true, pu_location_id, pickup_hour, false, do_location_id, dropoff_hour)"
    traffic = (
        flows.selectExpr(
            "trip_count", f"{endpoints_sql} AS (is_pickup, pu_location_id, pickup_hour)"
        )
        .groupBy("pu_location_id", "pickup_hour")
        .agg(
            F.expr("sum(IF(is_pickup, trip_count, 0)) AS pickups"),
            F.expr("sum(IF(is_pickup, 0, trip_count)) AS dropoffs"),
        )
    )
    routes = flows.groupBy(*ROUTE, "pickup_hour").agg(*sum_columns(*EARNINGS_TOTALS))
    return routes.join(traffic, ["pu_location_id", "pickup_hour"]).selectExpr(
        "pu_location_id AS origin",
        "do_location_id AS destination",
        "pickup_hour AS hour",
        "trip_count / pickups AS share",
        "total_cents / 100 / trip_count AS dollars",
        "seconds / trip_count AS seconds",
        f"pickups / {observed_days}D / greatest(1, dropoffs / pickups) AS riders_per_hour",
    )


@dataclass(frozen=True)
class _ShiftModel:
    hours: int
    steps_per_hour: int
    empty_dollars_per_minute: float
    zone_count: int

    def moves(
        self, zone_ids: DataFrame, drives: DataFrame, fares: DataFrame
    ) -> DataFrame:
        """Build all transitions per zone and hour, with the ``delay`` until the cab is free at its ``destination``.

        Empty drives have a ``cost``. Each outcome of waiting (a fare or no rider) has a probability, ``chance``.
        """
        origins = broadcast_if_within_limit(zone_ids, self.zone_count)
        destinations = origins.selectExpr("origin AS destination", "true AS on_map")
        drives = drives.join(origins, "origin").join(
            destinations, "destination", "left_semi"
        )
        cost = F.col("seconds") / 60 * self.empty_dollars_per_minute
        drives = drives.withColumns({"delay": self._steps(), "cost": cost})

        fares = (
            fares.join(origins, "origin")
            .join(destinations, "destination", "left")
            .withColumn("steps", self._steps())
        )
        fares = fares.selectExpr(
            "origin",
            "hour",
            "IF(on_map, destination, origin) AS destination",
            "1 + steps * IF(on_map, 1, 2) AS delay",
            f"share * -expm1(-riders_per_hour / {self.steps_per_hour}) AS chance",
            "dollars",
            "steps",
        )
        all_hours = F.explode(F.lit(list(range(HOURS_PER_DAY))))
        hire_probabilities = fares.groupBy("origin", "hour").agg(
            F.sum("chance").alias("hired")
        )
        idle = zone_ids.withColumn("hour", all_hours).join(
            hire_probabilities, ["origin", "hour"], "left"
        )
        idle = idle.selectExpr(
            "origin",
            "hour",
            "origin AS destination",
            "1L AS delay",
            "1 - nvl(hired, 0) AS chance",
        )

        # Partition by origin so transition values are aggregated map-side before the shuffle.
        cores = core_count(zone_ids.sparkSession)
        transitions = fares.unionByName(idle, allowMissingColumns=True).unionByName(
            drives, allowMissingColumns=True
        )
        transitions = checkpoint(
            transitions.repartition(cores, "origin").sortWithinPartitions(
                "origin", "hour", "destination"
            )
        )
        return transitions.withColumn(
            "hour",
            F.expr(f"explode(sequence(nvl(hour, 0), nvl(hour, {HOURS_PER_DAY - 1})))"),
        )

    def solve(self, transitions: DataFrame) -> DataFrame:
        """Return the optimal policy at each full hour. Ties prefer waiting, then the smallest zone id."""
        values = self._values(transitions)
        horizon = self.hours * self.steps_per_hour
        states = values.filter(F.col("steps_left") % self.steps_per_hour == 0)
        drive_states = states.filter("value > waiting").select(
            *_STATE_KEYS, F.col("value").alias("driving")
        )
        drives = self._at(
            transitions.filter("cost IS NOT NULL"),
            range(self.steps_per_hour, horizon + 1, self.steps_per_hour),
        )
        best_drives = self._offers(drives, values, horizon).join(
            self._shared(drive_states, self.hours), [*_STATE_KEYS, "driving"]
        )
        best_drives = best_drives.groupBy(*_STATE_KEYS).agg(
            F.min(F.struct("destination", "seconds")).alias("drive")
        )
        return states.join(best_drives, _STATE_KEYS, "left").selectExpr(
            "origin AS locationid",
            f"pmod(end_hour - steps_left DIV {self.steps_per_hour}, {HOURS_PER_DAY}) AS hour_of_day",
            f"steps_left DIV {self.steps_per_hour} AS hours_left",
            "nvl(drive.destination, origin) AS target_location_id",
            "nvl(drive.seconds, 0) AS drive_seconds",
            "value AS expected_earnings",
            "waiting AS earnings_if_waiting",
        )

    def _values(self, transitions: DataFrame) -> DataFrame:
        """Compute an empty cab's expected earnings per state: optimal (``value``) and if it waits first (``waiting``)."""
        reward = F.expr("chance * dollars * least((steps_left - 1) / steps, 1)").alias(
            "waiting"
        )
        hourly_values: list[DataFrame] = []
        for solved_steps in range(
            0, self.hours * self.steps_per_hour, self.steps_per_hour
        ):
            # Immediate rewards and transitions ending in a later hour can be evaluated for the whole hour in one batch.
            departures = self._at(
                transitions,
                range(solved_steps + 1, solved_steps + self.steps_per_hour + 1),
            )
            future_values = (
                [self._offers(departures, _union(hourly_values), solved_steps)]
                if hourly_values
                else []
            )
            base_values = _select_best_actions(
                departures.filter("chance IS NOT NULL").select(
                    *_STATE_KEYS, reward, F.expr("0D AS driving")
                ),
                *future_values,
            )
            step_values = [base_values.filter(F.col("steps_left") == solved_steps + 1)]
            for steps_left in range(
                solved_steps + 2, solved_steps + self.steps_per_hour + 1
            ):
                intra_hour = self._at(
                    transitions.filter(F.col("delay") <= len(step_values)),
                    range(steps_left, steps_left + 1),
                )
                transition_values = self._offers(
                    intra_hour, _union(step_values), len(step_values)
                )
                step_values.append(
                    _select_best_actions(
                        base_values.filter(F.col("steps_left") == steps_left),
                        transition_values,
                    )
                )
            hourly_values.append(
                checkpoint(
                    _union(step_values).coalesce(core_count(transitions.sparkSession))
                )
            )
        return _union(hourly_values)

    def _at(self, transitions: DataFrame, steps_left: range) -> DataFrame:
        """Expand each transition to one row per value in ``steps_left`` and add the shift's end hour."""
        end_hour = F.expr(
            f"(hour + (steps_left - 1) DIV {self.steps_per_hour} + 1) % {HOURS_PER_DAY}"
        )
        return transitions.withColumn(
            "steps_left", F.explode(F.lit(list(steps_left)))
        ).withColumn("end_hour", end_hour)

    def _offers(
        self, transitions: DataFrame, values: DataFrame, step_count: int
    ) -> DataFrame:
        """Evaluate each transition whose successor state is in ``values``, which covers ``step_count`` steps."""
        successors = values.selectExpr(
            "end_hour",
            "steps_left AS arrival",
            "origin AS destination",
            "value",
            "waiting",
        )
        transitions = transitions.withColumn("arrival", F.expr("steps_left - delay"))
        joined = transitions.join(
            self._shared(successors, step_count), ["end_hour", "arrival", "destination"]
        )
        # Drives already follow shortest paths, so each is followed by waiting rather than another drive.
        value_exprs = ("chance * value AS waiting", "waiting - cost AS driving")
        return joined.selectExpr(*_STATE_KEYS, "destination", "seconds", *value_exprs)

    def _shared(self, values: DataFrame, step_count: int) -> DataFrame:
        return broadcast_if_within_limit(
            values, step_count * HOURS_PER_DAY * self.zone_count
        )

    def _steps(self) -> Column:
        """Round a duration to the nearest step count, at least one. Rounding up would penalize short fares."""
        return F.expr(
            f"greatest(CAST(rint(seconds * {self.steps_per_hour} / 3600) AS BIGINT), 1)"
        )


def _select_best_actions(*transition_values: DataFrame) -> DataFrame:
    """Return each state's expected value of waiting, its best drive value and the greater of the two."""
    combined = _union(
        [df.select(*_STATE_KEYS, "waiting", "driving") for df in transition_values]
    )
    values = combined.groupBy(*_STATE_KEYS).agg(
        F.expr("nvl(sum(waiting), 0) AS waiting"), F.expr("max(driving) AS driving")
    )
    values = values.withColumn("value", F.greatest("waiting", "driving"))
    return checkpoint(values.coalesce(core_count(values.sparkSession)))


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
