"""Benchmark contamination detection with spaced seeds, using only built-in Spark functions.

A seed hashes the tokens at a mask's 1 positions and skips those at its 0 positions, so it tolerates
substitutions there. Training and benchmark seeds are joined, and each hit is verified by comparing the
surrounding tokens. A fixed-size Bloom filter drops nearly all training seeds before the join, which keeps
the shuffle small even when the benchmark is too large to broadcast. A short text gets one extra seed,
the hash of all its tokens, so that it can match an identical short benchmark item.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabyield.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    document_key,
    checkpoint_and_release_shuffles,
    spread,
    text_or_empty,
)
from cabyield.operators.joins import broadcast_if_few_rows

MAX_BROADCAST_SEEDS = 200_000

# Each side uses a different padding value, so padding never counts as a match.
_TRAINING_PAD, _BENCHMARK_PAD = 0, 1
# Each seed sets two bits in one of the Bloom filter's 2^20 words.
_BLOOM_WORD_INDEX = "shiftrightunsigned(seed, 44)"
_BLOOM_BITMASK = (
    "(shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63)))"
)
# Scripts written without spaces between words, plus the length and voicing marks shared by both kana scripts.
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet"
_UNSPACED_SCRIPTS += " Balinese Javanese Buginese"
_UNSPACED_CHAR_CLASS = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS.split()) + r"ーｰﾞﾟ"
)
# ASCII is listed first so that most characters skip the Unicode script lookup.
_TOKEN_PATTERN = (
    r"[[a-z0-9][\p{L}\p{M}\p{N}&&[^"
    + _UNSPACED_CHAR_CLASS
    + r"]]]+|[\p{L}\p{M}\p{N}]\p{M}*"
)


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    The ``masks`` are validated to cover every such window, so there are no false negatives. An item shorter
    than the required number of matching tokens must appear in full. An item shorter than ``min_tokens`` must
    match the entire document, since longer texts can contain it by chance. Tokens are the lowercased matches
    of the Java regex ``token``: by default words, or single characters with their marks in unspaced scripts.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    min_tokens: int = 8
    token: str = _TOKEN_PATTERN

    def __post_init__(self) -> None:
        if not (
            max(map(len, self.masks)) <= self.window <= 32
            and min(map(len, self.masks)) <= self.min_tokens
        ):
            raise ValueError(
                "masks must fit a window of at most 32 tokens, and one of them the shortest item"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(self._avoids(mask, mismatches) for mask in self.masks):
                raise ValueError(
                    f"no mask finds a window with substitutions at {mismatches}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it, in tokens."""
        return self.window - min(map(len, self.masks))

    def _avoids(self, mask: str, mismatches: tuple[int, ...]) -> bool:
        shifts = range(self.window - len(mask) + 1)
        return any(
            all(
                position + shift not in mismatches
                for position in _set_bit_positions(mask)
            )
            for shift in shifts
        )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping pair of document and benchmark item (``item_id``, ``text``).

    ``first_token`` is the zero-based position of the first verified seed in the document, and
    ``agreeing_tokens`` is the maximum number of matching tokens in any window. Items with identical tokens
    are deduplicated and reported under their smallest id.
    """
    return _find_overlaps(docs, benchmark, rule).drop(*DOCUMENT_KEY)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, the minimum ``item_id`` and the maximum ``agreeing_tokens`` to every row.

    Null and empty texts never match, on either side. Rows with a null or duplicate id are evaluated on
    their own text. Items with identical tokens count as one item, as do items with the same id or a null
    id. Long texts are not truncated, an empty benchmark flags nothing, and empty input returns no rows.
    Other columns are preserved unless an added column has the same name.
    """
    overlap_stats = (
        _find_overlaps(docs, benchmark, rule)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.max("agreeing_tokens").alias("agreeing_tokens"),
        )
    )
    defaults = {"contaminated": False, "n_items": 0, "agreeing_tokens": 0}
    flagged = join_on_document_key(docs, broadcast_if_few_rows(overlap_stats))
    return flagged.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag."""
    contaminated_keys = _find_overlaps(docs, benchmark, rule).select(*DOCUMENT_KEY)
    return join_on_document_key(
        docs, broadcast_if_few_rows(contaminated_keys), "left_anti"
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    seed_index = checkpoint_and_release_shuffles(
        _index_benchmark_seeds(benchmark, rule)
    )
    bloom_filter = seed_index.groupBy(F.expr(f"{_BLOOM_WORD_INDEX} AS cell")).agg(
        F.expr(f"bit_or({_BLOOM_BITMASK}) AS bits")
    )
    if seed_index.count() <= MAX_BROADCAST_SEEDS:
        seed_index = F.broadcast(seed_index)

    tokenized = spread(docs).select(
        *document_key(), "doc_id", _padded_tokens(rule, _TRAINING_PAD)
    )
    might_contain = F.expr(
        f"cell = {_BLOOM_WORD_INDEX} AND (bits & {_BLOOM_BITMASK}) = {_BLOOM_BITMASK}"
    )
    candidates = _with_context_tokens(
        _generate_seeds(tokenized, rule).join(
            F.broadcast(bloom_filter), might_contain, "left_semi"
        ),
        rule,
        "around",
    )
    hits = candidates.join(seed_index, "seed").withColumn(
        "agreeing", _max_matching_tokens(rule)
    )
    verified_filter = "FILTER (WHERE agreeing >= required)"
    pairs = hits.groupBy(*DOCUMENT_KEY, "doc_id", "item_id").agg(
        F.expr(f"min(start) {verified_filter} AS first_token"),
        F.expr(f"max(agreeing) {verified_filter} AS agreeing_tokens"),
    )
    return pairs.filter("first_token IS NOT NULL")


def _index_benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Build the seed index, deduplicating items and repeated passages within an item to limit join fan-out."""
    items = benchmark.select("item_id", _padded_tokens(rule, _BENCHMARK_PAD))
    items = items.groupBy("tokens").agg(F.min("item_id").alias("item_id"))
    required_matches = F.least(
        _unpadded_length(rule), F.lit(rule.window - rule.substitutions)
    )
    seeds = _generate_seeds(items.withColumn("required", required_matches), rule)
    seeds = seeds.filter(
        (_unpadded_length(rule) >= rule.min_tokens)
        | (F.col("seed") == _short_text_seed(rule))
    )
    return _with_context_tokens(seeds, rule, "expected").drop("start").distinct()


def _padded_tokens(rule: OverlapRule, pad_value: int) -> Column:
    """Return the text's token hashes, padded so that every seed has a context of the same length."""
    tokens = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(rule.token), 0)
    hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    pad_token = F.lit(pad_value).cast("long")
    return F.concat(
        F.array_repeat(pad_token, rule.reach),
        hashes,
        F.array_repeat(pad_token, rule.window),
    ).alias("tokens")


def _unpadded_length(rule: OverlapRule) -> Column:
    return F.size("tokens") - (rule.reach + rule.window)


def _short_text_seed(rule: OverlapRule) -> Column:
    """Return the hash of all tokens when the text is short and ``start`` is 0, otherwise null."""
    unpadded = F.slice("tokens", rule.reach + 1, _unpadded_length(rule))
    return F.when(
        (F.col("start") == 0) & _unpadded_length(rule).between(1, rule.min_tokens - 1),
        F.xxhash64(unpadded),
    )


def _generate_seeds(tokenized: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode to one row per ``start`` position and mask. Codegen passes ``tokens`` through without copying."""
    last_start = F.greatest(_unpadded_length(rule) - 1, F.lit(0))
    starts = tokenized.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    seeds = [
        F.xxhash64(
            F.lit(mask_index),
            *(
                F.get("tokens", F.col("start") + (rule.reach + position))
                for position in _set_bit_positions(mask)
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    ]
    return starts.withColumn(
        "seed", F.array(*seeds, _short_text_seed(rule))
    ).withColumn("seed", F.explode_outer("seed"))


def _with_context_tokens(seeds: DataFrame, rule: OverlapRule, name: str) -> DataFrame:
    """Replace ``tokens`` with the slice that covers every window that can contain the seed."""
    return seeds.withColumn(
        name, F.slice("tokens", F.col("start") + 1, rule.reach + rule.window)
    ).drop("tokens")


def _max_matching_tokens(rule: OverlapRule) -> Column:
    """Return the maximum number of matching token positions in any window around a hit.

    Unrolling the comparison would make the generated loop over all seeds too large for the JVM to compile.
    """

    def max_window_matches(match_bits: Column) -> Column:
        windows = (
            F.shiftright(match_bits, start).bitwiseAND(2**rule.window - 1)
            for start in range(rule.reach + 1)
        )
        return F.array_max(F.array(*map(F.bit_count, windows)))

    matches = F.zip_with(
        "around", "expected", lambda actual, expected: (actual == expected).cast("long")
    )
    return F.aggregate(
        matches,
        F.lit(0).cast("long"),
        lambda acc, bit: 2 * acc + bit,
        max_window_matches,
    )
