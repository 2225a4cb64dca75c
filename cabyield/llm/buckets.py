"""Split skewed similarity-search buckets into parts small enough for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabyield.operators.joins import broadcast_if_few_rows


def split_skewed_buckets(members_df: DataFrame, part_size: int) -> DataFrame:
    """Hash each ``node`` into one of its ``bucket``'s ``parts``, with about ``part_size`` nodes per part.

    The lookup contains only oversized buckets, so the join shuffles members only if it is too large to broadcast.
    The caller compares every pair of parts, so splitting distributes the work without missing any matches.
    """
    skewed_df = members_df.groupBy("bucket").count().filter(F.col("count") > part_size)
    part_counts_df = skewed_df.select(
        "bucket", F.ceil(F.col("count") / part_size).alias("parts")
    )
    joined_df = members_df.join(
        broadcast_if_few_rows(part_counts_df), "bucket", "left"
    ).fillna({"parts": 1})
    return joined_df.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
