"""Test Kneser-Ney probabilities against a recursive reference, and language identification on held-out data."""

from __future__ import annotations

import pickle
import zlib
from collections import Counter

import numpy as np
import pytest

from cabyield.llm import queries
from cabyield.llm.kneser_ney import CharacterModel, iter_ngram_batches, surprisal
from cabyield.llm.language_id import drop_rejected, identify_languages, train_identifier
from tests.comparing import rows
from tests.llm.corpus import prose, stored, table, make_text_df

LABELLED_SCHEMA = "lang string, text string"
TRAINING_LANGUAGES = ("east", "north", "south")


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (lang, prose(60, seed, lang))
        for lang in TRAINING_LANGUAGES
        for seed in range(150)
    ]
    return table(
        spark,
        [*examples, (None, prose(60, 0, "west")), ("north", None), ("digits", "123")],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return pickle.loads(pickle.dumps(train_identifier(labelled)))


def to_code_points(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], "<u4")


def recursive_probability(ngram, counts, alphabet_size):
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = recursive_probability(
        ngram[1:], Counter(observed[1:] for observed in counts), alphabet_size
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 3) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 4
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("context", ["sk", "r ", "?k", "??"])
def test_probabilities_match_recursive_reference_and_sum_to_one(context):
    text = prose(80, 0)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    alphabet = sorted({*text, "?"})
    model = CharacterModel.fit(
        to_code_points(counts), np.array(list(counts.values())), len(alphabet)
    )
    ngrams = [context + character for character in alphabet]

    (bits,) = surprisal([model], to_code_points(ngrams))

    np.testing.assert_allclose(
        2**-bits,
        [recursive_probability(ngram, counts, len(alphabet)) for ngram in ngrams],
        1e-5,
    )
    assert (2**-bits).sum() == pytest.approx(1)


def test_ngrams_use_lowercase_words_and_respect_document_boundaries():
    (batch,) = iter_ngram_batches(["¿Ab, 12 É", "", "42", "c"], order=2)
    assert [
        "".join(map(chr, ngram)) for ngram in batch.grams[batch.sequence]
    ] == " a|ab|b | é|é | c|c ".split("|")
    assert (batch.owners.tolist(), batch.sizes.tolist()) == ([0, 3], [5, 2])


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    languages = [lang for lang in (*TRAINING_LANGUAGES, "west") for _ in range(50)]
    unseen_df = make_text_df(
        spark, [prose(20, -1 - seed, lang) for seed, lang in enumerate(languages)]
    )

    predictions = rows(
        identify_languages(unseen_df, identifier),
        "doc_id",
        "lang_pred",
        "rejected",
        "score > 0.5",
    )

    assert [row[1:] for row in predictions[:150]] == [
        (lang, False, True) for lang in languages[:150]
    ]
    assert all(
        lang in TRAINING_LANGUAGES and rejected and not confident
        for _, lang, rejected, confident in predictions[150:]
    )
    assert drop_rejected(unseen_df, identifier).count() == 150


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, identifier
):
    long_text = prose(80_000, 0, "south") + prose(300_000, 0, "east")
    result_df = identify_languages(
        make_text_df(spark, [None, "", "12 + 3", "́", "語言", long_text]), identifier
    )
    predictions = [
        row[1:]
        for row in rows(result_df, "doc_id", "lang_pred", "round(score)", "rejected")
    ]
    assert (
        predictions[:4] == [("und", 0, True)] * 4
        and predictions[4][0] in TRAINING_LANGUAGES
        and predictions[4][2]
    )
    assert predictions[5][0] == "east"


def test_model_size_respects_max_ngrams(spark, labelled):
    small_identifier = train_identifier(labelled, max_ngrams=600)
    assert all(
        150 <= len(model.levels[-1][0].hashes) <= 200
        for model in small_identifier.models
    )
    unseen_df = make_text_df(
        spark, [prose(40, -1, lang) for lang in TRAINING_LANGUAGES]
    )
    assert rows(
        identify_languages(unseen_df, small_identifier), "doc_id", "lang_pred"
    ) == list(enumerate(TRAINING_LANGUAGES))


@pytest.mark.parametrize(("labels", "expected"), [((), "und"), (("b", "a"), "a")])
def test_predicts_undetermined_without_labels_and_breaks_ties_alphabetically(
    spark, labels, expected
):
    tiny_identifier = train_identifier(
        table(spark, [(label, "same text") for label in labels], LABELLED_SCHEMA)
    )
    assert rows(
        identify_languages(make_text_df(spark, ["same text"]), tiny_identifier),
        "lang_pred",
        "rejected",
    ) == [(expected, False)]


def test_query_is_accurate_on_held_out_documents(spark, city_extract):
    result = (
        queries.document_languages(spark, city_extract).toPandas().sort_values("doc_id")
    )
    result["lang"] = [row["lang"] for row in stored(city_extract)]

    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.97 and held_out.rejected.mean() <= 0.02
    assert result.score.between(0, 1).all()
