"""Test spaced-seed decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from cabyield.llm import decontamination, queries
from cabyield.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from cabyield.session import changed_settings
from tests.comparing import rows
from tests.llm.corpus import MULTI_TASK_CONF, prose, stored, table, make_text_df, words


def find_sliding_window_matches(corpus, items):
    """Return (doc ID, item ID, max matches in a 13-token window) for pairs that meet the threshold or match exactly."""
    corpus, items = (
        [re.findall(r"[^\W_]+", text.lower()) for text in texts]
        for texts in (corpus, items)
    )
    inverted_index = defaultdict(list)
    max_matches = defaultdict(int)
    for item_id, tokens in enumerate(items):
        for item_pos, token in enumerate(tokens):
            inverted_index[token].append((item_id, item_pos))
    for doc_id, tokens in enumerate(corpus):
        alignments = defaultdict(list)
        for doc_pos, token in enumerate(tokens):
            for item_id, item_pos in inverted_index[token]:
                match_positions = alignments[item_id, doc_pos - item_pos]
                match_positions.append(doc_pos)
                max_matches[doc_id, item_id] = max(
                    max_matches[doc_id, item_id],
                    sum(doc_pos - pos < 13 for pos in match_positions[-13:]),
                )
    thresholds = [max(8, min(11, len(tokens))) for tokens in items]
    return sorted(
        (doc_id, item_id, n)
        for (doc_id, item_id), n in max_matches.items()
        if n >= thresholds[item_id] or corpus[doc_id] == items[item_id]
    )


def test_tolerates_two_substitutions_but_not_three(spark):
    item = words(13, "item")
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    corpus = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]

    flagged_df = flag_contaminated(
        make_text_df(spark, corpus), make_text_df(spark, [" ".join(item)], "item_id")
    )

    assert rows(flagged_df, "doc_id", "contaminated") == [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]


def test_finds_all_random_overlaps_in_small_vocabulary_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
    rng = random.Random(0)
    corpus, items = (
        [" ".join(rng.choices("ab", k=size % 30)) for size in range(count)]
        for count in (90, 20)
    )

    with changed_settings(spark, MULTI_TASK_CONF):
        overlaps_df = find_benchmark_overlaps(
            make_text_df(spark, corpus), make_text_df(spark, items, "item_id")
        )
        actual = rows(overlaps_df, "doc_id", "item_id", "agreeing_tokens")

    assert len(actual) > 50 and actual == find_sliding_window_matches(corpus, items)


def test_ignores_case_and_punctuation_and_handles_null_and_duplicate_ids(spark):
    item = prose(20, "item", "south")
    contaminated_text = f"{prose(50_000, 0)}\n{item.upper().replace(' ', ', ')}!"
    records = [
        (1, contaminated_text),
        (1, "clean"),
        (None, item),
        (None, "clean"),
        (2, None),
        (3, ""),
        (4, "too short to tell"),
    ]
    benchmark_df = table(
        spark,
        [(None, item), (1, None), (2, ""), (3, "too short to tell")],
        "item_id long, text string",
    )

    clean_df = drop_contaminated(
        table(spark, records, "doc_id long, text string"), benchmark_df
    )

    assert rows(clean_df) == [(None, "clean"), (1, "clean"), *records[4:6]]


def test_short_items_require_exact_token_match(spark):
    items = [prose(size, size, "south") for size in range(1, 8)]
    matching_texts = [f"{item.upper().replace(' ', ', ')}?" for item in items]
    non_matching_texts = [*(f"{item} too" for item in items), "?!", "", None]

    overlaps_df = find_benchmark_overlaps(
        make_text_df(spark, matching_texts + non_matching_texts),
        make_text_df(spark, [*items, "?!", "", None], "item_id"),
    )

    assert rows(overlaps_df, "doc_id", "item_id", "first_token", "agreeing_tokens") == [
        (n, n, 0, n + 1) for n in range(7)
    ]


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The questions and their modified copies are synthetic.
    items = [
        "小明有三个苹果又买了五个现在一共有几个",
        "りんごをみっつかったらスーパーでいくらですか",
        "แมวสามตัวกับนกสองตัวมีขารวมกันกี่ขา",
    ]
    contaminated_texts = [
        f"abc{item[0] * 3}{item[:2]}{item[0]}{item[3:]}{item[0] * 3}" for item in items
    ]

    overlaps_df = find_benchmark_overlaps(
        make_text_df(spark, contaminated_texts + [item[:9] for item in items]),
        make_text_df(spark, items, "item_id"),
    )

    assert rows(overlaps_df, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 2)]


def test_benchmark_duplicates_do_not_fan_out_matches(spark):
    item = prose(20, "item")
    benchmark_df = make_text_df(spark, [*[item] * 3000, "ha " * 5000], "item_id")

    flagged_df = flag_contaminated(
        make_text_df(spark, [*[item] * 3000, "ha " * 20_000]), benchmark_df
    )

    assert (
        decontamination._index_benchmark_seeds(benchmark_df, OverlapRule()).count()
        < 200
    )
    assert rows(flagged_df.groupBy("item_id", "n_items").count()) == [
        (0, 1, 3000),
        (3000, 1, 1),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_text_df(spark, [prose(30, 0)]), make_text_df(spark, [], "item_id")
        ).count()
        == 1
    )


def test_seed_loop_codegen_stays_below_jit_method_size_limit(spark, capsys):
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        find_benchmark_overlaps(
            make_text_df(spark, ["text"]),
            make_text_df(spark, [prose(20, 0)], "item_id"),
        ).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask finds"):
        OverlapRule(masks=("1111111",))


def test_query_matches_sliding_window_reference(spark, small_extract):
    corpus, items = (
        [row["text"] for row in stored(small_extract, name)]
        for name in ("documents", "benchmark")
    )
    contaminated_ids = [
        doc_id for doc_id, *_ in find_sliding_window_matches(corpus, items)
    ]
    actual = rows(
        queries.benchmark_contamination(spark, small_extract),
        "doc_id",
        "contaminated",
        "n_items",
    )
    assert contaminated_ids and actual == [
        (doc_id, doc_id in contaminated_ids, contaminated_ids.count(doc_id))
        for doc_id in range(len(corpus))
    ]
