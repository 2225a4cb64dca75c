"""A five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory. All stages
return the columns of ``docs``; the last also adds ``shard``. Every stage processes untruncated text, passes
extra columns through regardless of their names, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabyield.llm.decontamination import drop_contaminated
from cabyield.llm.frames import pack, unpack_rows
from cabyield.llm.language_id import drop_rejected, train_identifier
from cabyield.llm.mixing import balanced_weights, mix_sources
from cabyield.llm.queries import read_corpus_table
from cabyield.llm.sharding import assign_shards, repartition_by_shard
from cabyield.llm.simhash import drop_near_duplicates
from cabyield.session import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels, and drop texts that match no language or have no letters.

    Null texts are also dropped. Unlabeled documents are excluded from training but still classified.
    """
    return drop_rejected(docs, train_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3, and keep the smallest ID per cluster.

    Null and blank texts form one cluster. Duplicate rows are kept once, and rows with a null ID are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Each row is checked on its own text, regardless of its ID. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample oversized sources to the average text volume per source, and interleave the documents.

    A null ``source`` is its own source, a null ``n_chars`` counts as zero, and duplicate rows count separately.
    """
    packed = pack(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return unpack_rows(mix_sources(packed, balanced_weights(docs)).orderBy("position"))


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard and repartition by shard, keeping the documents interleaved.

    Rows with the same ID, including a null ID, go to the same shard.
    """
    return repartition_by_shard(assign_shards(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", balance_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
