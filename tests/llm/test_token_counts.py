"""Test that token counts match the tokenizer libraries and that caching avoids re-encoding duplicate text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabyield.llm import queries, token_counts, tokenizing
from cabyield.llm.token_counts import count_tokens, token_cache
from cabyield.llm.tokenizing import Vocabulary
from cabyield.session import checkpoint
from tests.comparing import rows
from tests.llm.corpus import prose, stored, make_text_df
from tests.storage import list_data_files, fail_first_task_attempt

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x1f\x85\xa0  ᠎​\0'.!1aé語🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.TOKENIZER_FILE)


def make_reference_token_counter(vocabulary):
    if vocabulary.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "file", [queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_full_text_tokenization(monkeypatch, file):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    rng = random.Random(0)
    vocab = Vocabulary.load(file)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ] + [prose(40_000, 0)]
    assert list(map(vocab.counter(), texts)) == list(
        map(make_reference_token_counter(vocab), texts)
    )


def test_token_counts_query_matches_reference_tokenizer(
    spark, small_extract, vocabulary
):
    counter = make_reference_token_counter(vocabulary)
    expected = [
        (row["doc_id"], len(row["text"].encode()), counter(row["text"]))
        for row in stored(small_extract)
    ]
    assert rows(queries.token_counts(spark, small_extract)) == [
        (*row, row[-1] > 512) for row in expected
    ]


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, vocabulary
):
    cache = token_cache(spark, str(tmp_path), vocabulary)

    def collect_counts(*texts, **options):
        return [
            row[1:]
            for row in rows(
                count_tokens(
                    make_text_df(spark, texts), vocabulary, str(tmp_path), **options
                )
            )
        ]

    assert collect_counts("a b", "a b", None, "", "é") == [
        (3, 2),
        (3, 2),
        (0, 0),
        (0, 0),
        (2, 1),
    ]
    assert (
        collect_counts("a b", "c d e") == [(3, 2), (5, 3)] and cache.read().count() == 4
    )

    # Seed the cache with deliberately wrong, duplicated counts to prove that cache hits are not re-encoded.
    corrupted_df = checkpoint(
        cache.read().withColumn("n_tokens", F.col("n_tokens") + 100)
    )
    cache.overwrite(corrupted_df.union(corrupted_df))
    files_before = list_data_files(cache.path)
    assert (
        collect_counts(" a b ", normalise=F.trim) == [(3, 102)]
        and list_data_files(cache.path) == files_before
    )


def test_duplicate_rows_are_encoded_once_per_task(vocabulary):
    contents = (["a b", "c", "a b"], ["c", "c"], ["a b", "d e f"])
    batches = (
        pa.record_batch({"digest": [text.encode() for text in texts], "content": texts})
        for texts in contents
    )
    result = pa.Table.from_batches(
        token_counts._count_batch_tokens(batches, vocabulary)
    )
    assert result.to_pydict() == {
        "digest": [b"a b", b"c", b"d e f"],
        "n_tokens": [2, 1, 3],
    }


def test_task_retries_do_not_drop_counts_or_duplicate_cache_entries(
    spark, tmp_path, vocabulary
):
    docs_df = fail_first_task_attempt(
        make_text_df(spark, ["a", "a b", "a b c", "a"]).coalesce(2)
    )
    assert rows(count_tokens(docs_df, vocabulary, str(tmp_path)), "n_tokens") == [
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert token_cache(spark, str(tmp_path), vocabulary).read().count() == 3


def test_each_tokenizer_has_separate_cache(spark, vocabulary):
    other_vocabulary = Vocabulary(vocabulary.library, vocabulary.content + b" ")
    assert (
        token_cache(spark, "cache", vocabulary).path
        != token_cache(spark, "cache", other_vocabulary).path
    )
    with pytest.raises(ValueError, match="neither"):
        Vocabulary.load("vocabulary.txt")
