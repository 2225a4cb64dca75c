"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabyield.sources.tables import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Prevent Spark from coalescing small test shuffles into a single task.
MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SYLLABLES = {
    "north": ("sk", "or", "ul", "ø", "fj", "nd", "ha", "vi", "st", "en"),
    "south": ("la", "mi", "ño", "ra", "te", "qui", "bo", "es", "da", "u"),
    "east": ("ка", "ро", "ст", "ни", "ве", "ль", "мо", "ч", "да", "и"),
    "west": ("wy", "ll", "th", "gw", "dd", "ae", "ch", "y", "ff", "rh"),
}


def words(count: int, seed: object, lang: str = "north") -> list[str]:
    rng = random.Random(f"{lang} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(word_count: int, seed: object, lang: str = "north") -> str:
    return " ".join(words(word_count, seed, lang))


def table(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    return values(spark, list(records), StructType.fromDDL(schema))


def make_text_df(
    spark: SparkSession, texts: Sequence[str | None], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), f"{id_col} long, text string")


def stored(extract_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a table from an extract and return its rows sorted by ID."""
    arrow_table = pq.read_table(Path(extract_dir, f"{table_name}.parquet"))
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
