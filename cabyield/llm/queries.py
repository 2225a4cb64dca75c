"""Queries that run the corpus operators on an extract's tables with standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabyield.llm.decontamination import flag_contaminated
from cabyield.llm.embedding_dedup import find_near_duplicate_vectors
from cabyield.llm.frames import text_or_empty
from cabyield.llm.language_id import identify_languages, train_identifier
from cabyield.llm.licenses import scan_licenses
from cabyield.llm.mixing import balanced_weights, mix_sources
from cabyield.llm.personal_data import find_personal_data
from cabyield.llm.recognisers import CORE_RECOGNISERS
from cabyield.llm.repeats import remove_repeats
from cabyield.llm.sharding import assign_shards, write_shards
from cabyield.llm.simhash import find_near_duplicate_groups
from cabyield.llm.token_counts import count_tokens
from cabyield.llm.tokenizing import Vocabulary
from cabyield.session import scratch_folder
from cabyield.sources.extracts import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
HOLDOUT_MODULUS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``benchmark`` table of an extract."""
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-token passage from a benchmark item, with at most two mismatched tokens."""
    flagged = flag_contaminated(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "agreeing_tokens")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training to measure accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = identify_languages(
        docs, train_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a cold cache, and flag documents over the 512-token context limit."""
    cache_dir = scratch_folder(spark, "token-cache")
    counts = count_tokens(
        read_corpus_table(spark, data_dir), Vocabulary.load(TOKENIZER_FILE), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training order of a mixture that downsamples large sources to the mean source size."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "source", "n_chars")
    mixed = mix_sources(docs, balanced_weights(docs))
    return mixed.select(
        "doc_id",
        "source",
        "n_chars",
        "weight",
        "position",
        "slot",
        "release",
        "deadline",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shard directories and read them back with their shard assignments."""
    return write_shards(
        assign_shards(read_corpus_table(spark, data_dir)),
        scratch_folder(spark, "shards"),
    ).read()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.95), near-duplicate group and keep flag."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of the evident kinds."""
    kinds = [recogniser.kind for recogniser in CORE_RECOGNISERS]
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 200-byte substrings, and hash the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_corpus_table(spark, data_dir), keep_first=False).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, both from exact phrases alone and combined with template matches."""
    return scan_licenses(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
