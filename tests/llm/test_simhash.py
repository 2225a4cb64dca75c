"""Test SimHash fingerprints, BK-trees and near-duplicate groups against reference implementations."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cabyield.llm import bk_trees, queries, simhash
from cabyield.llm.bk_trees import BKForest
from tests.comparing import rows
from tests.llm.corpus import (
    prose,
    find_connected_components,
    stored,
    table,
    make_text_df,
)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_pairs_within_radius(keys, radius=3):
    return [
        (a, b)
        for a, b in combinations(range(len(keys)), 2)
        if ((keys[a] ^ keys[b]) % 2**64).bit_count() <= radius
    ]


def make_clustered_keys(count):
    """Generate distinct signed keys, each within a small Hamming distance of one of three centres."""
    rng = random.Random(4)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(count)
    )
    return list({(rng.choice(centres) ^ flip_mask) - 2**63 for flip_mask in flip_masks})


def test_simhash_groups_query_matches_all_pairs_comparison(spark, city_extract):
    fingerprints = [plain_fingerprint(row["text"]) for row in stored(city_extract)]
    groups = find_connected_components(
        range(len(fingerprints)), find_pairs_within_radius(fingerprints)
    )

    result = rows(queries.simhash_groups(spark, city_extract))

    assert result == [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert len(set(groups.values())) < len(fingerprints)


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\v\f\r\n",
        "One",
        "one TWO",
        "a b c d",
        "É é \x1c KK",
        "x x x x x",
        prose(70_000, 0),
    ]
    result = rows(simhash.find_near_duplicate_groups(make_text_df(spark, texts)))
    assert [value % 2**64 for _, value, _ in result] == [
        plain_fingerprint(text) for text in texts
    ]
    assert [component for *_, component in result] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_the_keys_within_radius(monkeypatch, radius):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 50)
    keys = make_clustered_keys(200)
    roots = np.where(np.arange(len(keys)) < 80, 0, 80)
    forest = BKForest.grow(np.array(keys), roots)

    matches = [
        pair
        for batch in forest.search(forest.keys, roots, radius)
        for pair in zip(*batch)
        if pair[0] < pair[1]
    ]

    assert sorted(matches) == [
        (a, b)
        for a, b in find_pairs_within_radius(keys, radius)
        if roots[a] == roots[b]
    ]
    assert len(set(zip(forest.parents, forest.edges))) == len(keys)


@pytest.mark.parametrize("broadcast_nodes", [0, simhash.MAX_BROADCAST_NODES])
def test_sharding_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    keys = make_clustered_keys(600)
    edges = rows(
        simhash.find_near_duplicate_edges(
            table(spark, enumerate(keys), "node long, fingerprint long"), shard_size=10
        )
    )
    assert find_connected_components(
        range(len(keys)), edges
    ) == find_connected_components(range(len(keys)), find_pairs_within_radius(keys))


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(0, 4), (10**8, 10), (10**11, 20)]
)
def test_any_three_bit_flips_leave_at_least_one_block_mask_unaffected(
    fingerprints, tables
):
    masks = simhash.build_block_masks(fingerprints, 3)
    flip_masks = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert len(masks) == tables and all(
        any(mask & flip_mask == 0 for mask in masks) for flip_mask in flip_masks
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = prose(3000, 1)
    records = [
        (7, text),
        *[(3, f"{text} more")] * 2,
        (9, text.replace("a", "A")),
        (5, "other"),
        (None, text),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        table(spark, records, "doc_id long, text string")
    )
    assert rows(deduplicated_df, "doc_id") == [(None,), (3,), (5,)]
