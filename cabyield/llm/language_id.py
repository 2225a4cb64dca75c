"""Language identification using Kneser-Ney character models, with calibrated rejection thresholds.

Spark counts the n-grams of every labelled text. A text is assigned the language with the lowest
cross-entropy (bits per character), and is rejected if that exceeds the language's threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabyield.llm.arrays import iter_texts
from cabyield.llm.frames import (
    pack,
    checkpoint_and_release_shuffles,
    spread,
    unpack_rows,
)
from cabyield.llm.kneser_ney import CharacterModel, iter_ngram_batches, surprisal
from cabyield.operators.joins import broadcast_if_few_rows

UNDETERMINED = "und"
NGRAM_ORDER = 4
MAX_NGRAMS = 1_000_000
FALSE_REJECTION_RATE = 0.001

_CALIBRATION_MODULUS = 10
_MIN_NGRAMS_PER_LANGUAGE = 100
# Surprisal is summed in fixed point, so a text's result does not depend on the other texts in its batch.
_UNITS_PER_BIT = 2**16
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, rival_entropy double, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Picklable classifier with a character model and a rejection threshold (bits per character) per language."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    limits: tuple[float, ...]
    order: int

    def verdict(self, text: Column) -> Column:
        """Return a struct of the predicted language, score, best and runner-up cross-entropies, and rejection flag."""

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return self._judge(texts)

        # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on the prediction.
        return predict.asNondeterministic()(text)

    def _cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        surprisal_totals = np.zeros((len(texts), len(self.models)), np.int64)
        char_counts = np.zeros(len(texts), np.int64)
        for ngram_batch in iter_ngram_batches(iter_texts(texts), self.order):
            np.add.at(char_counts, ngram_batch.owners, ngram_batch.sizes)
            is_nonempty = ngram_batch.sizes > 0
            offsets = (np.cumsum(ngram_batch.sizes) - ngram_batch.sizes)[is_nonempty]
            for model_totals, bits in zip(
                surprisal_totals.T, surprisal(self.models, ngram_batch.grams)
            ):
                scaled_surprisal = np.rint(bits * _UNITS_PER_BIT).astype(np.int64)[
                    ngram_batch.sequence
                ]
                np.add.at(
                    model_totals,
                    ngram_batch.owners[is_nonempty],
                    np.add.reduceat(scaled_surprisal, offsets),
                )
        return (
            surprisal_totals / _UNITS_PER_BIT / np.maximum(char_counts, 1)[:, None],
            char_counts,
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        entropies, char_counts = self._cross_entropies(texts)
        # Pad with two infinite entropies so a best and a runner-up exist even with fewer than two languages.
        entropies = np.pad(entropies, ((0, 0), (0, 2)), constant_values=np.inf)
        best_index = entropies.argmin(axis=1)
        best_entropy, runner_up_entropy = np.sort(entropies, axis=1)[:, :2].T
        threshold = np.array([*self.limits, np.inf])[best_index]
        has_prediction = (char_counts > 0) & np.isfinite(best_entropy)

        # Add a reject class at the threshold. Characters are not independent, so scale margins by sqrt(length).
        margins = (
            np.column_stack([entropies, threshold])[has_prediction]
            - best_entropy[has_prediction, None]
        )
        score = np.zeros(len(texts))
        score[has_prediction] = np.exp2(
            -np.logaddexp2.reduce(
                -margins * np.sqrt(char_counts[has_prediction, None]), axis=1
            )
        )
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_prediction, best_index, len(self.languages))
            ),
            "score": pa.array(score),
            "cross_entropy": pa.array(best_entropy, mask=~has_prediction),
            "rival_entropy": pa.array(runner_up_entropy, mask=~has_prediction),
            "rejected": pa.array((char_counts == 0) | (best_entropy > threshold)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def train_identifier(
    labelled_docs: DataFrame,
    order: int = NGRAM_ORDER,
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageIdentifier:
    """Train a model for each ``lang`` on all of its ``text``, ignoring rows with a null label or no letters.

    ``max_ngrams`` caps the size of the model sent to the executors: a language that exceeds its equal share
    keeps only its most frequent n-grams. Thresholds are calibrated on a 10% holdout, scored by models
    trained without it, so that at most ``false_rejection_rate`` of such texts are rejected.
    """
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_MODULUS)) == 0
    examples = (
        spread(labelled_docs)
        .filter("lang IS NOT NULL")
        .select("lang", is_holdout.alias("calibrates"), "text")
    )
    counts = _collect_frequent_ngrams(examples, order, max_ngrams)
    identifier = _fit(counts, "total", order)
    if not identifier.languages:
        return identifier
    thresholds = _calibrate(
        _fit(counts, "outside_calibration", order),
        examples.filter("calibrates"),
        false_rejection_rate,
    )
    return replace(
        identifier,
        limits=tuple(map(thresholds.get, identifier.languages, identifier.limits)),
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` to every row, based only on its ``text``.

    The score ranges from 0 to 1 and is below 0.5 for a rejected text, which is still assigned its closest
    language. Ties go to the first language in sort order. Null texts and texts with no letters are ``und``
    with score 0, and are rejected. An identifier with no trained languages also predicts ``und`` for all other
    texts, but does not reject them. Long texts are not truncated, duplicate rows get identical results, and
    empty input returns no rows. Other columns are preserved unless an added column has the same name.
    """
    predictions = pack(spread(docs), verdict=identifier.verdict(F.col("text"))).select(
        "row", "verdict.*"
    )
    return unpack_rows(predictions, "lang_pred", "score", "cross_entropy", "rejected")


def drop_rejected(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Keep only the rows whose text is accepted as one of the trained languages."""
    return spread(docs).filter(~identifier.verdict(F.col("text"))["rejected"])


def _collect_frequent_ngrams(
    examples: DataFrame, order: int, max_ngrams: int
) -> pa.Table:
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, order=order),
        "lang string, calibrates boolean, gram binary, n long",
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.expr("sum(n) AS total"),
        F.expr("sum(if(calibrates, 0, n)) AS outside_calibration"),
    )
    # Find the frequency cutoff from a histogram of log counts to avoid a sort; hash-based jitter breaks ties.
    counts = checkpoint_and_release_shuffles(
        counts.withColumn(
            "grade", F.expr("floor(64 * log2(total + pmod(hash(gram), 1024) / 1024))")
        )
    )
    num_languages = counts.select("lang").distinct().count()
    if num_languages * _MIN_NGRAMS_PER_LANGUAGE > max_ngrams:
        raise ValueError(
            f"max_ngrams={max_ngrams} is too few for {num_languages} languages"
        )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    histogram = (
        counts.groupBy("lang", "grade").count().withColumn("at_least", cumulative_count)
    )
    retained_bins = broadcast_if_few_rows(
        histogram.filter(F.col("at_least") * num_languages <= max_ngrams)
    )
    return counts.join(retained_bins, ["lang", "grade"], "left_semi").toArrow()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, is_holdout in set(
            zip(batch["lang"].to_pylist(), batch["calibrates"].to_pylist())
        ):
            row_mask = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["calibrates"], is_holdout)
            )
            for ngram_batch in iter_ngram_batches(
                iter_texts(batch["text"].filter(row_mask)), order
            ):
                num_ngrams = len(ngram_batch.grams)
                code_points = pa.py_buffer(ngram_batch.grams.tobytes())
                ngrams = pa.Array.from_buffers(
                    pa.binary(4 * order), num_ngrams, [None, code_points]
                )
                labels = {
                    "lang": pa.repeat(lang, num_ngrams),
                    "calibrates": pa.repeat(is_holdout, num_ngrams),
                }
                yield pa.record_batch(
                    {
                        **labels,
                        "gram": ngrams.cast(pa.binary()),
                        "n": np.bincount(ngram_batch.sequence),
                    }
                )


def _fit(counts: pa.Table, count_column: str, order: int) -> LanguageIdentifier:
    """Fit one model per language from ``count_column``. Thresholds default to the entropy of a uniform model."""
    ngrams = np.frombuffer(b"".join(counts["gram"].to_pylist()), "<u4").reshape(
        -1, order
    )
    alphabet_size = len(np.unique(ngrams)) + 1
    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    frequencies = counts[count_column].to_numpy()
    language_masks = (
        pc.equal(counts["lang"], lang).to_numpy() & (frequencies > 0)
        for lang in languages
    )
    models = tuple(
        CharacterModel.fit(ngrams[mask], frequencies[mask], alphabet_size)
        for mask in language_masks
    )
    return LanguageIdentifier(
        languages, models, (math.log2(alphabet_size),) * len(languages), order
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    """Return each language's threshold: a high cross-entropy quantile, at least halfway to the out-of-language median.

    The runner-up cross-entropy estimates how a text would score if its own language had no model.
    """
    predictions = holdout.select(
        identifier.verdict(F.col("text")).alias("verdict")
    ).select("verdict.*")
    # Round to limit the number of distinct values that the exact percentile has to track.
    best_entropy = F.ceil(F.col("cross_entropy") * 100) / 100
    runner_up_entropy = F.round(
        F.least("rival_entropy", F.lit(max(identifier.limits))), 2
    )
    threshold = F.greatest(
        F.percentile(best_entropy, 1 - false_rejection_rate),
        (F.median(best_entropy) + F.median(runner_up_entropy)) / 2,
    )
    return dict(
        predictions.filter("cross_entropy IS NOT NULL")
        .groupBy("lang_pred")
        .agg(threshold)
        .collect()
    )
