"""Test the corpus pipeline end to end, checking that each stage takes effect."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.comparing import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, table, make_text_df


def test_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    benchmark_item = prose(30, "item", "south")
    languages = ["north", "south"] * 60
    clean_docs = [
        (prose(400, seed, lang), lang, ("books", "news")[seed // 60])
        for seed, lang in enumerate(languages)
    ]
    overrepresented_docs = [
        (prose(400, -seed - 1, lang), lang, "web")
        for seed, lang in enumerate(languages * 2)
    ]
    bad_docs = [
        (prose(400, 0, "west"), None, "books"),
        ("1234 !!", "north", "books"),
        clean_docs[0],
        (clean_docs[1][0].replace(" ", "\n").replace("a", "A"), "south", "news"),
        (f"{prose(200, 'leak', 'south')} {benchmark_item}", "south", "news"),
    ]
    records = [
        (doc_id, *row, len(row[0]))
        for doc_id, row in enumerate(clean_docs + overrepresented_docs + bad_docs)
    ]
    table(spark, records, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_text_df(spark, [benchmark_item], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))

    output_rows = rows(result_df.drop("shard"))
    assert result_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert [row for row in output_rows if row[3] != "web"] == records[: len(clean_docs)]
    assert 115 <= Counter(row[3] for row in output_rows)["web"] <= 125 and set(
        output_rows
    ) <= set(records)
    assert result_df.select("shard").distinct().count() > 50
