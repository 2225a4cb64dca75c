"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes.

An n-gram is a row of code points. Its probability is its discounted relative frequency within its context,
plus the mass freed by discounting, distributed according to the next lower order. Lower orders use
continuation counts: the number of distinct characters that precede an n-gram (Chen and Goodman, 1998).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cabyield.llm.arrays import portions

_SPACE = ord(" ")
_CHARACTER_BATCH_SIZE = 2**19
# The odd integer nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramBatch:
    """N-grams for a batch of text chunks. Chunk ``i`` comes from text ``owners[i]`` and has ``sizes[i]`` n-grams.

    ``sequence`` lists the n-grams of all chunks in order, as indices into the distinct ``grams``.
    """

    owners: np.ndarray
    sizes: np.ndarray
    grams: np.ndarray
    sequence: np.ndarray


@dataclass(frozen=True)
class HashTable:
    """Lookup table backed by a sorted array of hashes and a parallel array of values."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash in ``keys`` by binary search, returning ``default`` where it is missing."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    levels: tuple[tuple[HashTable, HashTable], ...]
    alphabet_size: int

    @classmethod
    def fit(
        cls, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int
    ) -> CharacterModel:
        """Estimate all orders from the positive counts of the distinct highest-order n-grams."""
        levels = []
        while ngrams.shape[1]:
            discount = _estimate_discount(counts)
            context_hashes, context_indices, successor_counts = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            hashes = _hash_ngrams(ngrams)
            sort_indices = np.argsort(hashes)
            discounted_probs = HashTable(
                hashes[sort_indices],
                ((counts - discount) / totals[context_indices])[sort_indices].astype(
                    np.float32
                ),
            )
            levels.append(
                (
                    discounted_probs,
                    HashTable(
                        context_hashes,
                        (discount * successor_counts / totals).astype(np.float32),
                    ),
                )
            )
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(tuple(reversed(levels)), alphabet_size)


def surprisal(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of the last character of every n-gram."""
    lookups = []
    for length in range(1, ngrams.shape[1] + 1):
        hashes, first_indices, inverse = np.unique(
            _hash_ngrams(ngrams[:, -length:]), return_index=True, return_inverse=True
        )
        lookups.append(
            (hashes, _hash_ngrams(ngrams[first_indices, -length:-1]), inverse)
        )
    for model in models:
        probability = 1 / model.alphabet_size
        for (discounted_probs, backoff_weights), (
            hashes,
            context_hashes,
            inverse,
        ) in zip(model.levels, lookups):
            backoff = backoff_weights.get(context_hashes, 1.0).astype(np.float64)
            probability = (
                discounted_probs.get(hashes, 0.0)[inverse]
                + backoff[inverse] * probability
            )
        yield -np.log2(probability)


def iter_ngram_batches(texts: Iterable[str], order: int) -> Iterator[NgramBatch]:
    """Yield all n-grams of ``texts`` in batches of bounded size, skipping texts that contain no letters.

    Letters are lowercased, and each run of other characters is collapsed to a single space.
    """
    padding = " " * (order - 1)
    chunks = (
        (text_index, f"{padding}{text[start : start + _CHARACTER_BATCH_SIZE]} ")
        for text_index, text in enumerate(texts)
        if any(map(str.isalpha, text))
        for start in range(0, len(text), _CHARACTER_BATCH_SIZE)
    )
    for batch in portions(chunks, lambda chunk: len(chunk[1]), _CHARACTER_BATCH_SIZE):
        text_indices, padded_chunks = zip(*batch)
        symbols = _encode_symbols("".join(padded_chunks))
        offsets = np.cumsum([0, *map(len, padded_chunks[:-1])])
        is_padding = np.zeros(len(symbols), bool)
        is_padding[offsets[:, None] + np.arange(order - 1)] = True
        in_word = symbols != _SPACE
        is_target = in_word | np.append(False, in_word[:-1])
        keep_mask = is_target | is_padding
        if not is_target.any():
            continue
        windows = sliding_window_view(symbols[keep_mask], order)
        target_indices = np.flatnonzero(is_target[keep_mask][order - 1 :])
        unique_hashes, inverse = np.unique(
            _hash_ngrams(windows)[target_indices], return_inverse=True
        )
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[inverse] = target_indices
        yield NgramBatch(
            np.array(text_indices),
            np.add.reduceat(is_target, offsets),
            windows[unique_indices],
            inverse,
        )


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points)
    symbol_lookup = np.full(len(counts), _SPACE, "<u4")
    for code_point in np.flatnonzero(counts):
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_lookup[code_point] = ord(chr(code_point).lower()[0])
    return symbol_lookup[code_points]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for characters in ngrams.T:
        hashes += characters
        hashes *= _HASH_MULTIPLIER
    return hashes


def _estimate_discount(counts: np.ndarray) -> float:
    """Compute Ney's discount estimate from the n-grams seen once and twice, smoothed so it is never 0 or 1."""
    singletons = np.count_nonzero(counts == 1)
    doubletons = np.count_nonzero(counts == 2)
    return (singletons + 3) / (singletons + 2 * doubletons + 4)
