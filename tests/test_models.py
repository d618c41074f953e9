"""Evaluate models on held-out rows or on synthetic data with known structure."""

import json
import math
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count

from tests.by_hand import create_df, time_at_hour, post
from tests.comparing import to_sorted_tuples
from varve.models import anomalies, flairs, topics
from varve.plans.models import jobs
from varve.posts import OBSERVATION_SCHEMA
from varve.runtime.session import default_settings
from varve.sources.exports import read_export


def read_latest_evaluation(spark, model_name):
    report_paths = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        f"{model_name}-*/evaluation.json"
    )
    return json.loads(
        max(report_paths, key=lambda path: path.stat().st_mtime).read_text()
    )


def test_flair_classifier_beats_majority_class_baseline(spark, table_folders):
    posts_df = read_export(spark, table_folders["medium"], "stored_posts")
    train_df = posts_df.where(col("created_utc") < jobs.FLAIR_TRAINING_CUTOFF).dropna(
        subset=["flair"]
    )
    (majority_flair,), _ = Counter(to_sorted_tuples(train_df, "flair")).most_common(1)[
        0
    ]
    first_run, second_run = (
        to_sorted_tuples(jobs.flair_classifier(spark, table_folders["medium"]))
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and len(first_run) == posts_df.count() - train_df.count()
    )
    gains = [
        (flair == predicted) - (flair == majority_flair)
        for _, flair, predicted in first_run
        if flair is not None
    ]
    assert np.mean(gains) > 0.4
    report = read_latest_evaluation(spark, "flair-model")
    assert report["accuracy"] - report["baseline_accuracy"] == pytest.approx(
        np.mean(gains)
    )


def test_flair_classifier_distinguishes_1000_classes(spark, folder):
    posts_df = spark.range(8000).selectExpr(
        "string(id) AS post_id",
        "concat('flair', id % 1000) AS flair",
        "array_join(transform(sequence(0, 5), n -> concat('w', id % 1000, 'x', pmod(hash(id, n), 9))), ' ') AS title",
        "concat('the once', id) AS selftext",
        "'site' AS domain",
        "string(pmod(hash(id), 50)) AS author",
    )
    flairs.train(posts_df.where("post_id >= 1000"), folder)
    predictions = to_sorted_tuples(
        flairs.predict(posts_df.where("post_id < 1000"), folder),
        "flair",
        "predicted_flair",
    )
    assert len(predictions) == 1000 and all(
        flair == predicted for flair, predicted in predictions
    )


def test_score_forecast_beats_no_growth_baseline(spark, table_folders):
    first_run, second_run = (
        to_sorted_tuples(jobs.score_forecast(spark, table_folders["medium"]))
        for _ in range(2)
    )
    assert first_run == second_run and min(row[3] for row in first_run) >= 0
    initial, actual, predicted = np.log1p(
        np.maximum([row[1:] for row in first_run], 0)
    ).T
    assert np.linalg.norm(predicted - actual) < 0.6 * np.linalg.norm(initial - actual)
    report = read_latest_evaluation(spark, "score-model")
    assert report["error"] == pytest.approx(np.sqrt(np.mean((predicted - actual) ** 2)))
    assert report["baseline_error"] == pytest.approx(
        np.sqrt(np.mean((initial - actual) ** 2))
    )


def test_author_segments_have_low_within_cluster_variance(spark, table_folders):
    authors = jobs.author_segments(spark, table_folders["medium"]).toPandas()
    features = np.column_stack(
        [
            np.log1p(authors[["posts", "mean_score", "mean_comments"]]),
            authors.text_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[authors.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == authors.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(features)), authors.segment].sum()
        < 0.45 * (features**2).sum()
    )


@pytest.mark.parametrize("most_topics", [3, 12])
def test_topic_model_recovers_synthetic_topics(spark, folder, most_topics):
    rng = Random(1)
    titles = [
        (
            subject,
            " ".join(
                ["the", "of", *(f"s{subject}w{rng.randrange(12)}" for _ in range(4))]
            ),
        )
        for subject in range(3)
        for _ in range(150)
    ]
    posts_df = spark.createDataFrame(
        [*titles, (9, None), (9, "?!")], "subject int, title string"
    )
    topic_counts = Counter(
        to_sorted_tuples(topics.with_topics(posts_df, folder, most_topics))
    )
    assert topic_counts.pop((9, None, None)) == 2
    assert sorted(topic_counts.values()) == [150] * 3
    assert all(
        word.startswith(f"s{subject}")
        for subject, _, keywords in topic_counts
        for word in keywords.split()
    )


def test_all_nonempty_titles_get_a_topic_with_large_vocabulary(
    spark, folder, without_broadcasts
):
    titles_df = spark.range(90_000).selectExpr(
        "if(id = 0, repeat('long', 99), concat('w', id % 30000)) AS title"
    )
    assigned_df = topics.with_topics(titles_df, folder, most_topics=4, iterations=2)
    assert to_sorted_tuples(assigned_df.agg(count("*"), count("topic"))) == [
        (90_000, 90_000)
    ]


def make_synthetic_titles(spark, num_partitions):
    """Generate titles of one to six words drawn from the overlapping vocabularies of four topics."""
    words_expr = "transform(sequence(0, pmod(hash(id), 6)), n -> concat('w', id % 4 * 70 + pmod(hash(id, n), 90)))"
    return spark.range(0, 2000, 1, num_partitions).selectExpr(
        "id", f"array_join({words_expr}, ' ') AS title"
    )


def test_topic_fitting_avoids_shuffle_by_title_and_model_broadcast(
    spark, folder, written_plans
):
    plans = written_plans(topics)
    topics.with_topics(
        make_synthetic_titles(spark, 2), folder, most_topics=4, iterations=2
    )
    assert plans and not any(
        "hashpartitioning(title#" in plan or "BroadcastExchange" in plan
        for plan in plans
    )


def test_topics_are_independent_of_partitioning_and_block_size(
    spark, folder, monkeypatch
):
    expected = to_sorted_tuples(
        topics.with_topics(
            make_synthetic_titles(spark, 1), folder, most_topics=6, iterations=4
        )
    )
    monkeypatch.setattr(topics, "BLOCK_WORDS", 300)
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        actual = to_sorted_tuples(
            topics.with_topics(
                make_synthetic_titles(spark, 3), folder, most_topics=6, iterations=4
            )
        )
    assert (
        actual == expected
        and len(expected) == 2000
        and len({topic for _, topic, _ in expected}) > 1
    )


@pytest.mark.parametrize("tables", ["small", "hostile", "empty"])
def test_topic_volumes_count_every_post(spark, table_folders, tables):
    volumes = jobs.title_topics(spark, table_folders[tables]).collect()
    assert (
        sum(row.posts for row in volumes)
        == read_export(spark, table_folders[tables], "stored_posts").count()
    )


def test_only_injected_anomalies_are_flagged(spark, folder):
    rng, rows = Random(1), []
    anomaly_factors = {
        "bought": (4, 1),
        "brigaded": (1, 6),
        "glitch": (0.1, 1),
        "pruned": (1, 0.3),
    }
    for post_id in [*anomaly_factors, *(f"plain{i}" for i in range(200))]:
        plateau_score = (
            2000 if post_id in anomaly_factors else int(10 ** rng.uniform(0, 4))
        )
        for age in (1, 2, 4, 8, 16, 32):
            vote_factor, comment_factor = (
                anomaly_factors.get(post_id, (1, 1)) if age == 32 else (1, 1)
            )
            base_score = plateau_score * (1 - math.exp(-age / rng.uniform(7.7, 8.3)))
            overrides = {
                "comments": int(base_score * comment_factor / 3),
                "created_utc": f"{time_at_hour(0):%Y-%m-%d %H:%M:%S}",
            }
            rows.append(
                post(
                    post_id,
                    int(base_score * vote_factor),
                    at=age,
                    line_id=len(rows),
                    **overrides,
                )
            )
    age_outliers = {"ancient": "2019-01-01 00:00:00", "undated": None}
    for post_id, created_utc in age_outliers.items():
        for hour, score in ((1, 500), (2, 90_000)):
            rows.append(
                post(
                    post_id, score, at=hour, line_id=len(rows), created_utc=created_utc
                )
            )
    growth_df = anomalies.growth_steps(
        create_df(spark, OBSERVATION_SCHEMA, rows), folder
    )
    signals = dict(
        to_sorted_tuples(
            anomalies.flag_posts(growth_df, anomalies.fit_growth_baseline(growth_df)),
            "post_id",
            "signal",
        )
    )
    assert signals.pop("bought") in ("vote_surge", "votes_without_comments")
    assert signals.pop("brigaded") in ("comment_surge", "comments_without_votes")
    assert signals == {"glitch": "vote_drop", "pruned": "comment_drop"} | dict.fromkeys(
        age_outliers, "vote_surge"
    )


@pytest.mark.parametrize("tables", ["hostile", "empty"])
@pytest.mark.parametrize(
    "job",
    [
        jobs.flair_classifier,
        jobs.score_forecast,
        jobs.author_segments,
        jobs.engagement_anomalies,
    ],
)
def test_models_return_one_row_per_key_on_edge_case_inputs(
    spark, table_folders, job, tables
):
    rows = to_sorted_tuples(job(spark, table_folders[tables]))
    assert len({row[0] for row in rows}) == len(rows)
