"""Query entry points that run each analysis on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabyield.analysis import cabs, fares, places, rankings, timing, waiting
from cabyield.operators.extract_inputs import read_measured_trips, read_trips_and_zones
from cabyield.operators.zone_versions import build_zone_versions
from cabyield.sources.extracts import read_table


def top_zones_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup zones for each hour of the day.

    Each row includes the zone's hourly rate and its gap to the highest rate in that hour.
    """
    return rankings.top_zones_per_hour(*read_trips_and_zones(spark, data_dir))


def monthly_zone_hour_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the month-to-month stability of the zone-hour ranking.

    One row per source month and zone-hour, with its rank, its previous month's rank, and its number of
    months in the top 15.
    """
    return rankings.monthly_zone_hour_ranks(*read_trips_and_zones(spark, data_dir))


def min_trips_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of the zone-hour ranking to the minimum trip count.

    One row per threshold, with the groups and trips retained and the overlap with the default top 15.
    """
    return rankings.min_trips_sensitivity(*read_trips_and_zones(spark, data_dir))


def zone_hour_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the variability of earnings within each zone-hour.

    One row per zone-hour in the mart, with exact percentiles of earnings per minute and the hourly rate
    excluding the largest fare.
    """
    return rankings.zone_hour_rate_spread(*read_trips_and_zones(spark, data_dir))


def weekday_hour_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare earnings, speed and airport share across the hours of the week.

    One row per weekday and hour. A rate index of 1 means the hourly rate equals that of the whole week.
    """
    return timing.weekday_hour_earnings(read_measured_trips(spark, data_dir))


def best_shift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each borough's three best-paying eight-hour shifts of the week.

    Shifts may start at any hour, wrap from Sunday into Monday and overlap.
    """
    return timing.best_shift_windows(*read_trips_and_zones(spark, data_dir))


def rolling_zone_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the trend in each location's hourly rate.

    One row per location and day, with the rolling seven-day rate and the rate for the preceding seven days.
    """
    return timing.rolling_zone_earnings(read_measured_trips(spark, data_dir))


def event_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a location's daily pickups, such as those caused by events.

    One row per location and day with at least three times its median pickups for that weekday.
    """
    return timing.event_surge_days(read_measured_trips(spark, data_dir))


def earnings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down table of earnings at city, borough and zone level.

    Each area has one row per pickup hour, plus an all-day row with a null hour.
    """
    return places.earnings_rollup(*read_trips_and_zones(spark, data_dir))


def earnings_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report earnings by zone name as of each trip's pickup date.

    One row per borough and zone name, so a renamed zone appears once for each name.
    """
    versions = build_zone_versions(read_table(spark, data_dir, "zone_editions"))
    return places.earnings_by_zone_as_of(read_measured_trips(spark, data_dir), versions)


def route_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare routes by earnings, duration and the likelihood of a return fare.

    One row per pickup and dropoff location, with the median duration and the trip count of the reverse
    route.
    """
    return places.route_earnings(*read_trips_and_zones(spark, data_dir))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups and dropoffs to identify zones with a surplus of cabs.

    One row per zone and hour of the day, including those with no trips.
    """
    return places.zone_flow_balance(*read_trips_and_zones(spark, data_dir))


def airport_break_even_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much unpaid queue time offsets each airport's earnings premium.

    One row per airport and direction, with the wait at which its trips break even with city trips.
    """
    return fares.airport_break_even_wait(read_measured_trips(spark, data_dir))


def distance_decile_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the earnings of short and long trips by distance decile.

    Deciles avoid the bias of hand-picked buckets. One row per decile.
    """
    return fares.distance_decile_efficiency(read_measured_trips(spark, data_dir))


def take_home_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zone-hours by earnings net of tolls, taxes and surcharges.

    One row per zone-hour in the mart, with gross and net hourly rates and their ranks within the hour.
    """
    return fares.take_home_by_zone_hour(
        *read_trips_and_zones(spark, data_dir, *fares.SURCHARGE_COLUMNS)
    )


def cash_tip_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrecorded cash tips for each location.

    Assumes cash riders tip at the same rate as card riders at that location. Returns both recorded and
    adjusted hourly rates.
    """
    return fares.cash_tip_gap(read_measured_trips(spark, data_dir))


def card_tip_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's tip distribution from card trips, for which tips are recorded.

    One row per borough and five-percent band, with its share and cumulative share.
    """
    return fares.card_tip_distribution(*read_trips_and_zones(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum idle time after a dropoff from the next pickup at the same location.

    One row per dropoff location and hour. Dropoffs with no pickup within an hour count as ``stranded``.
    """
    return waiting.next_pickup_wait(read_measured_trips(spark, data_dir))


def wait_adjusted_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust hourly rates for the wait at each trip's dropoff location, capped at one hour.

    One row per pickup location and hour with at least 50 trips, with unadjusted and adjusted rates.
    """
    return waiting.wait_adjusted_earnings(read_measured_trips(spark, data_dir))


def zone_queue_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate queue waits by matching each location's pickups to its dropoffs in FIFO order.

    One row per location and day, with the cabs served, the longest queue and the mean wait.
    """
    return waiting.zone_queue_wait(read_measured_trips(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent trips as a measure of competition.

    One row per clock hour, with started and active trip counts, peak concurrency and total trip time.
    """
    return waiting.trips_in_progress(read_measured_trips(spark, data_dir))


def cab_shift_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the meter feed into shifts and compute earnings per on-duty hour.

    One row per cab and shift; a gap of over six hours starts a new shift.
    """
    return cabs.cab_shifts(read_table(spark, data_dir, "meter_feed"))


def next_hour_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual earnings in the hour after a dropoff, to evaluate airport trips and low-demand zones.

    One row per dropoff location and hour, with the mean wait and the count of cabs whose next fare began there.
    """
    return cabs.next_hour_earnings(read_table(spark, data_dir, "meter_feed"))
