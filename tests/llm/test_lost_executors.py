"""Test that operators return the same rows after task failures and repeated executor loss."""

from __future__ import annotations

from collections import Counter
from uuid import uuid4

import numpy as np
import pytest

from cabyield.llm.decontamination import flag_contaminated
from cabyield.llm.embedding_dedup import find_near_duplicate_vectors
from cabyield.llm.language_id import identify_languages, train_identifier
from cabyield.llm.licenses import scan_licenses
from cabyield.llm.mixing import mix_sources
from cabyield.llm.personal_data import find_personal_data
from cabyield.llm.queries import TOKENIZER_FILE
from cabyield.llm.repeats import remove_repeats
from cabyield.llm.sharding import assign_shards, repartition_by_shard
from cabyield.llm.simhash import find_near_duplicate_groups
from cabyield.llm.token_counts import count_tokens
from cabyield.llm.tokenizing import Vocabulary
from cabyield.session import changed_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    MULTI_TASK_CONF,
    prose,
    table,
    make_text_df,
)
from tests.storage import fail_first_task_attempt

# The email address is synthetic.
TEXT_SUFFIXES = (
    "",
    "Write to someone@example.org",
    "Released under the MIT License",
    prose(20, "leak"),
)

OPERATORS = {
    "decontamination": lambda df, _: flag_contaminated(
        df, make_text_df(df.sparkSession, TEXT_SUFFIXES, "item_id")
    ),
    "simhash": lambda df, _: find_near_duplicate_groups(df, shard_size=2),
    "language": lambda df, _: identify_languages(df, train_identifier(df)),
    "tokens": lambda df, output_dir: count_tokens(
        df, Vocabulary.load(TOKENIZER_FILE), f"{output_dir}/{uuid4()}"
    ),
    "mixing": lambda df, _: mix_sources(df, {"web": 2, "books": 1}),
    "sharding": lambda df, _: repartition_by_shard(
        assign_shards(df, 8, table_size=101)
    ),
    "embeddings": lambda df, _: find_near_duplicate_vectors(
        df.withColumnRenamed("doc_id", "vec_id"), block_size=8
    ),
    "personal data": lambda df, _: find_personal_data(df),
    "repeats": lambda df, _: remove_repeats(df),
    "licenses": lambda df, _: scan_licenses(df),
}


def document(number):
    """Build a record from one of 12 base texts plus a suffix, with an embedding close to the base text's."""
    base_seed = number % 12
    lang = ("north", "south")[number % 2]
    text = f"{prose(300, base_seed, lang)} {TEXT_SUFFIXES[number // 12 % len(TEXT_SUFFIXES)]}"
    embedding = (
        np.random.default_rng(base_seed).normal(size=16)
        + np.random.default_rng([number, 1]).normal(size=16) / 8
    )
    return (
        number,
        text,
        lang,
        "web" if number % 3 else "books",
        len(text),
        embedding.tolist(),
    )


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and unpersist all cached RDDs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_recovers_from_executor_loss_before_checkpoints_and_during_collection(
    spark, tmp_path, monkeypatch, name
):
    docs_df = table(
        spark, map(document, range(60)), f"{DOCUMENT_SCHEMA}, embedding array<float>"
    ).coalesce(2)
    original_checkpoint = type(docs_df).checkpoint

    def checkpoint_after_executor_loss(df):
        simulate_executor_loss(spark)
        return original_checkpoint(df)

    with changed_settings(
        spark, MULTI_TASK_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        expected = OPERATORS[name](docs_df, tmp_path).collect()
        monkeypatch.setattr(type(docs_df), "checkpoint", checkpoint_after_executor_loss)
        row_iterator = OPERATORS[name](
            fail_first_task_attempt(docs_df), tmp_path
        ).toLocalIterator()
        actual = [next(row_iterator)]
        simulate_executor_loss(spark)
        actual += row_iterator

    assert len(expected) == 60 and Counter(map(repr, actual)) == Counter(
        map(repr, expected)
    )
