"""Tests for the classifier chain on texts with injected keywords. Nonsense words stand in for insults and threats."""

import random

import numpy as np
import pytest

from tests.comparing import records, to_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from varve.llm.arrays import lengths_to_bounds
from varve.llm.linear import Examples
from varve.llm.toxicity import (
    ClassifierChain,
    TrainingConfig,
    classify,
    load_chain,
    save_chain,
    train_chain,
)

INSULTS = ["blargh", "snurf", "grubnik"]
THREATS = ["zonk", "kersplat"]
LABELS_SCHEMA = "doc_id long, insult int, threat int"


def make_labelled_corpus(start_id, count):
    rng = random.Random(start_id)
    for doc_id in range(start_id, start_id + count):
        insult = rng.random() < 0.25
        threat = insult and rng.random() < 0.5
        tokens = (
            words(rng, rng.randrange(200), 400)
            + rng.sample(INSULTS, 2 * insult)
            + rng.sample(THREATS, threat)
        )
        yield doc_id, " ".join(rng.sample(tokens, len(tokens))), int(insult), int(
            threat
        )


@pytest.fixture(scope="module")
def chain(spark):
    rows = list(make_labelled_corpus(0, 600))
    labels = [
        (doc_id, insult, threat if doc_id % 7 else None)
        for doc_id, _, insult, threat in rows
    ]
    labels += [*labels[:9], (None, 1, 1), (-77, 1, 1), (9000, 0, 0), (9001, None, None)]
    docs = with_conflicting_columns(
        documents(spark, [row[:2] for row in rows + rows[:9]] + make_edge_case_rows())
    )
    return train_chain(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), ["insult", "threat"]
    )


def test_accuracy_on_held_out_texts(spark, chain):
    rows = list(make_labelled_corpus(1000, 400))
    predictions = to_sorted_tuples(
        classify(documents(spark, [row[:2] for row in rows]), chain),
        "doc_id",
        "insult",
        "threat",
    )
    assert (
        np.mean(
            [
                prediction[1:] == row[2:]
                for prediction, row in zip(predictions, rows, strict=True)
            ]
        )
        >= 0.99
    )


def test_long_texts_cause_no_false_negatives_or_positives(spark, chain):
    benign_text = " ".join(words(random.Random(1), 300_000, 400))
    rows = [
        (1, benign_text),
        (2, benign_text + " “BLARGH”, Snurf!"),
        *make_edge_case_rows(),
    ]
    predictions = records(
        classify(with_conflicting_columns(documents(spark, rows)), chain)
    )
    assert len(predictions) == len(rows)
    assert [row["doc_id"] for row in predictions if row["insult"] or row["threat"]] == [
        2
    ]


def test_save_and_load_preserves_predictions(spark, chain, folder):
    docs = documents(spark, [row[:2] for row in make_labelled_corpus(1000, 40)])
    save_chain(chain, folder)
    assert to_sorted_tuples(classify(docs, load_chain(folder))) == to_sorted_tuples(
        classify(docs, chain)
    )


def test_saves_and_loads_chain_without_feature_weights(folder):
    examples = Examples.of(np.arange(3, dtype=np.int32), np.arange(4))
    constant_chain = ClassifierChain.fit(
        examples, {"b": np.zeros(3), "a": np.ones(3)}, np.arange(3), TrainingConfig()
    )
    save_chain(constant_chain, folder)
    scores = load_chain(folder).probabilities(examples)
    assert (
        list(scores) == ["b", "a"]
        and (scores["b"] < 0.5).all()
        and (scores["a"] > 0.5).all()
    )


def test_downstream_model_learns_from_upstream_probability():
    # 100 features each predict the first category. The second is identical, but has at most one label per feature.
    features = np.arange(2000, dtype=np.int32) % 200
    examples = Examples.of(features, lengths_to_bounds(np.ones(2000, int)))
    targets = (features < 100).astype(float)
    labels = {
        "first": targets,
        "second": np.where(np.arange(2000) < 200, targets, np.nan),
    }
    chain = ClassifierChain.fit(examples, labels, np.arange(2000) % 3, TrainingConfig())
    assert not chain.models["second"].feature_weights.any()
    assert ((chain.probabilities(examples)["second"] > 0.5) == targets).all()


def test_downstream_model_ignores_overfitted_upstream_probability():
    # All rows with a given feature share a fold, so the first model's out-of-fold predictions carry no signal.
    features = np.arange(2000, dtype=np.int32) % 200
    examples = Examples.of(features, lengths_to_bounds(np.ones(2000, int)))
    targets = (features < 100).astype(float)
    labels = {
        "first": targets,
        "second": np.where(np.arange(2000) < 200, targets, np.nan),
    }
    scores = ClassifierChain.fit(
        examples, labels, features % 4, TrainingConfig()
    ).probabilities(examples)
    assert ((scores["first"] > 0.5) == targets).all()
    assert np.ptp(scores["second"]) < 0.1


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_rows=1), TrainingConfig(max_features=0)]
)
def test_training_sample_respects_size_limits(spark, training):
    rows = list(make_labelled_corpus(0, 100))
    labels = spark.createDataFrame([(row[0], *row[2:]) for row in rows], LABELS_SCHEMA)
    chain = train_chain(
        documents(spark, [row[:2] for row in rows]), labels, ["insult"], training
    )
    assert not chain.models["insult"].feature_weights.any()


def test_chain_trained_without_labels_flags_nothing(spark):
    docs = documents(spark, [(1, "blargh")])
    chain = train_chain(
        docs, spark.createDataFrame([], LABELS_SCHEMA), ["insult", "threat"]
    )
    assert to_sorted_tuples(classify(docs, chain), "insult", "threat") == [
        (False, False)
    ]
    assert classify(documents(spark, []), chain).count() == 0
