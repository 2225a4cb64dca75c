"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.session import changed_settings, checkpoint, core_count, estimated_bytes

DOCUMENT_KEY = ("id_key", "text_key")

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> list[Column]:
    """Return two non-null key columns that order documents by id and distinguish texts with null or duplicate ids."""
    return [
        F.coalesce("doc_id", F.lit(_MAX_ID)).alias("id_key"),
        F.hash("doc_id", "text").alias("text_key"),
    ]


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, keyed by :func:`document_key`, back to their documents."""
    # Make the join key names longer than any column name in docs to avoid collisions.
    key_aliases = {
        name: name + "_" * max(map(len, docs.columns)) for name in DOCUMENT_KEY
    }
    result_columns = [name for name in results.columns if name not in DOCUMENT_KEY]
    keyed_docs = docs.drop(*result_columns).withColumns(
        dict(zip(key_aliases.values(), document_key()))
    )
    return keyed_docs.join(
        results.withColumnsRenamed(key_aliases), list(key_aliases.values()), how
    ).drop(*key_aliases.values())


def pack(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_rows(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns nested by :func:`pack` and append ``result_columns``."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up its upstream shuffle files, which are no longer needed."""
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        return checkpoint(df.select("*"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is smaller than one input split, so expensive per-row work is not limited to one core."""
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(core_count(spark)) if estimated_bytes(df) < split_bytes else df
    )
