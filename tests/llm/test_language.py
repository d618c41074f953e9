"""Test Viterbi decoding against a reference implementation, and language identification on synthetic languages."""

import random

import numpy as np
import pytest

from tests.comparing import records, to_sorted_tuples
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from varve.llm.arrays import lengths_to_bounds
from varve.llm.language import (
    MAX_LANGUAGES,
    identify_languages,
    is_identified,
    load_language_model,
    save_language_model,
    train_language_model,
)
from varve.llm.viterbi import decode_spans

SYLLABLES = {
    "aa": "ka lo mi tu ne ra po shi".split(),
    "bb": "str ung ver ich ach ne berg ö".split(),
    "cc": "ст ов ни ко ра пре ж".split(),
}


def generate_text(language, n_words, seed=0):
    rng = random.Random(f"{language}{n_words}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randrange(2, 5)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(1, 30)
    ]
    return train_language_model(
        documents(
            spark, [*rows, (1, None, "dd"), (2, "unlabelled", None), (3, "123", "ee")]
        )
    )


@pytest.mark.parametrize("penalty", [0, 7, 400])
def test_decoded_spans_have_optimal_score(penalty):
    bounds = lengths_to_bounds([0, 1, 5, 0, 1000, 127, 128, 3000, 0])
    scores = np.random.default_rng(penalty).integers(-9, 1, (bounds[-1], 3), np.int32)
    spans, labels = decode_spans(scores, bounds, penalty)
    path = np.repeat(labels, np.diff(spans))
    assert set(bounds) <= set(spans)
    for start, end in zip(bounds, bounds[1:]):
        best = np.zeros(3)
        for row in scores[start:end]:
            best = np.maximum(best, best.max() - penalty) + row
        states = path[start:end]
        assert (
            scores[np.arange(start, end), states].sum()
            - penalty * np.count_nonzero(np.diff(states))
            == best.max()
        )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        ("aa", generate_text("aa", 20)),
        ("bb", generate_text("bb", 50).upper()),
        ("cc", generate_text("cc", 1)),
        ("aa", generate_text("aa", 9)),
    ]
    text = "1. " + "! 😀 ".join(part for _, part in parts)
    (row,) = records(identify_languages(documents(spark, [(1, text)]), model))
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["lang_spans"]
    ] == parts
    assert row["lang_pred"] == "bb"
    assert row["score"] == pytest.approx(
        sum(map(str.isalpha, parts[1][1])) / sum(map(str.isalpha, text))
    )


def test_switch_penalty_suppresses_single_foreign_word_in_same_script(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                f"{generate_text('aa', 9)} {generate_text('bb', 1)} {generate_text('aa', 8)}",
            )
        ],
    )
    assert [
        len(identify_languages(docs, model, penalty).first()["lang_spans"])
        for penalty in (12, 0.5)
    ] == [1, 3]


def test_long_text_is_not_truncated(spark, model):
    row = identify_languages(
        documents(
            spark,
            [(1, f"{generate_text('aa', 150_000)} {generate_text('bb', 150_000)}")],
        ),
        model,
    ).first()
    assert (row["lang_pred"], len(row["lang_spans"])) == ("bb", 2)


def test_handles_edge_case_rows(spark, model):
    assert sorted(model.languages) == sorted(SYLLABLES)
    rows = [*make_edge_case_rows(), (1, "́"), (2, "ελληνικά μόνο")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    actual = records(predictions.withColumn("stays", is_identified(model)))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["n_letters"] == sum(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (model.languages if row["n_letters"] else ["und"])
        assert 0 <= row["score"] <= 1
        if not row["n_letters"] or row["doc_id"] == 2:
            assert row["score"] == 0 and not row["stays"]


def test_reloaded_model_gives_same_predictions(spark, model, folder):
    docs = documents(
        spark,
        [
            (1, " ".join(generate_text(language, 20) for language in SYLLABLES)),
            *make_edge_case_rows(),
        ],
    )
    save_language_model(model, folder)
    assert to_sorted_tuples(
        identify_languages(docs, load_language_model(folder))
    ) == to_sorted_tuples(identify_languages(docs, model))


def test_saves_and_loads_empty_model(spark, folder):
    save_language_model(train_language_model(documents(spark, [])), folder)
    assert load_language_model(folder).languages == []


def test_empty_model_keeps_documents_with_letters(spark):
    model = train_language_model(documents(spark, []))
    predictions = identify_languages(documents(spark, [(1, "words"), (2, "42")]), model)
    assert [
        (row["doc_id"], row["lang_pred"])
        for row in predictions.where(is_identified(model)).collect()
    ] == [(1, "und")]


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(Exception, match="more than"):
        train_language_model(
            documents(
                spark,
                [(label, "a", str(label)) for label in range(MAX_LANGUAGES + 1)],
                1,
            )
        )
