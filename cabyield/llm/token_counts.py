"""Token counts cached by content digest, so that only new, distinct texts are tokenized."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from cabyield.llm.arrays import iter_texts
from cabyield.llm.frames import checkpoint_and_release_shuffles, spread, text_or_empty
from cabyield.llm.tokenizing import Vocabulary
from cabyield.operators.joins import broadcast_if_within_limit
from cabyield.sources.tables import Table

_TOKEN_COUNT_SCHEMA = (
    StructType().add("digest", BinaryType()).add("n_tokens", LongType())
)


def token_cache(spark: SparkSession, cache_dir: str, vocabulary: Vocabulary) -> Table:
    """Return the token count cache, keyed by content SHA-256. Each tokenizer and version has its own table."""
    return Table(
        spark, f"{cache_dir}/tokenizer-{vocabulary.digest()}", _TOKEN_COUNT_SCHEMA
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates and null ids.

    Texts missing from the cache in ``cache_dir`` are tokenized once each and their counts appended to it.
    Null text becomes an empty string, then ``normalise`` is applied if given; the digest and both counts
    use the normalised text. Failed or concurrent runs leave the cache valid. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    content = normalise(text_or_empty()) if normalise else text_or_empty()
    contents = spread(docs).select(
        "doc_id",
        content.alias("content"),
        F.xxhash64("doc_id", content).alias("row_hash"),
    )
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    n_bytes = F.octet_length("content").cast("long").alias("n_bytes")
    digests = checkpoint_and_release_shuffles(
        contents.select("doc_id", "row_hash", digest, n_bytes)
    )

    cache = token_cache(docs.sparkSession, cache_dir, vocabulary)
    distinct_digests = digests.groupBy("digest").agg(
        F.min("row_hash").alias("row_hash")
    )
    cache_misses = checkpoint_and_release_shuffles(
        distinct_digests.join(cache.read(), "digest", "left_anti").select("row_hash")
    )
    if num_misses := cache_misses.count():
        uncached = contents.join(
            broadcast_if_within_limit(cache_misses, num_misses), "row_hash", "left_semi"
        ).select(digest, "content")
        cache.append(
            uncached.mapInArrow(
                partial(_count_batch_tokens, vocabulary=vocabulary), _TOKEN_COUNT_SCHEMA
            ).distinct()
        )

    counts = checkpoint_and_release_shuffles(
        cache.read()
        .join(digests.select("digest").distinct(), "digest", "left_semi")
        .distinct()
    )
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Count tokens once per digest in each task, as rows with the same id and content are indistinguishable upstream."""
    counter, seen_digests = None, set()
    for batch in batches:
        counter = counter or vocabulary.counter()
        new_row_indices = {
            digest: index
            for index, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen_digests
        }
        seen_digests.update(new_row_indices)
        if len(new_row_indices) < len(batch):
            batch = batch.take(pa.array(list(new_row_indices.values()), pa.int64()))
        n_tokens = pa.array(map(counter, iter_texts(batch["content"])), pa.int64())
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})
