"""Test every document operator and pipeline stage with nulls, duplicates, column name conflicts and empty input."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from cabyield.llm.decontamination import flag_contaminated
from cabyield.llm.language_id import identify_languages, train_identifier
from cabyield.llm.licenses import scan_licenses
from cabyield.llm.mixing import mix_sources
from cabyield.llm.personal_data import find_personal_data
from cabyield.llm.queries import TOKENIZER_FILE
from cabyield.llm.repeats import remove_repeats
from cabyield.llm.sharding import assign_shards, write_shards
from cabyield.llm.simhash import find_near_duplicate_groups
from cabyield.llm.token_counts import count_tokens
from cabyield.llm.tokenizing import Vocabulary
from corpus_pipeline import STAGES
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, table, make_text_df

EDGE_CASE_DOCUMENTS = [
    *[(1, prose(60, 1), "north", "web", 400)] * 2,
    (2, None, "north", "web", None),
    (3, "", None, None, 0),
    (4, prose(60, 4), None, None, 400),
    (None, prose(60, 5), "north", "books", 400),
    (None, None, None, None, None),
]
CONFLICTING_COLUMN_NAMES = "row slot shard score id_key text_key tokens spans removed position rank count Rejected n_items a.b".split()

OPERATORS = {
    "decontamination": lambda df, _: flag_contaminated(
        df, make_text_df(df.sparkSession, [prose(60, 4)], "item_id")
    ),
    "simhash": lambda df, _: find_near_duplicate_groups(df),
    "language": lambda df, _: identify_languages(df, train_identifier(df)),
    "tokens": lambda df, output_dir: count_tokens(
        df, Vocabulary.load(TOKENIZER_FILE), output_dir
    ),
    "mixing": lambda df, _: mix_sources(df, {None: 1}),
    "sharding": lambda df, output_dir: write_shards(
        assign_shards(df, 2, table_size=101), output_dir
    ).read(),
    "personal data": lambda df, _: find_personal_data(df),
    "repeats": lambda df, _: remove_repeats(df),
    "licenses": lambda df, _: scan_licenses(df),
}

with_and_without_rows = pytest.mark.parametrize(
    "records", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"]
)


def documents(spark, records):
    return table(spark, records, DOCUMENT_SCHEMA).select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@with_and_without_rows
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_returns_unique_column_names(
    spark, tmp_path, name, records
):
    result = OPERATORS[name](
        documents(spark, records), str(tmp_path / "stored")
    ).toArrow()
    assert result.num_rows == len(records)
    assert len({column.lower() for column in result.column_names}) == result.num_columns


@with_and_without_rows
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_preserves_passthrough_columns(spark, small_extract, name, records):
    docs_df = documents(spark, records)
    result = docs_df.transform(
        partial(dict(STAGES)[name], spark), small_extract
    ).toPandas()

    expected_count = {
        "language_id": 4,
        "simhash_near_dedup": 5,
        "source_mixing": 6,
    }.get(name, len(EDGE_CASE_DOCUMENTS))
    assert sorted(result.columns) == sorted(docs_df.columns) and len(result) == min(
        expected_count, len(records)
    )
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if (name, column) != ("sharding", "shard")
    ]
    assert (result[passthrough_columns] == "theirs").all(axis=None)


@pytest.mark.parametrize("name", ["decontamination", "licenses"])
def test_native_operators_avoid_python_udfs_and_nested_loop_joins(
    spark, monkeypatch, name
):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    plans = []
    original_checkpoint = type(docs_df).checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs_df), "checkpoint", record_plan_and_checkpoint)
    OPERATORS[name](docs_df, None).checkpoint()

    assert len(plans) > 1 and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "NestedLoop")
    )
