"""Jobs that train a model, save it and run inference with the saved model."""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from varve.models import anomalies, flairs, forecast, segments, topics
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep, run_folder
from varve.sources.exports import read_export

logger = logging.getLogger(__name__)

FLAIR_TRAINING_CUTOFF = datetime(2026, 2, 1, tzinfo=UTC)
SCORE_TRAINING_CUTOFF = datetime(2026, 3, 8, tzinfo=UTC)


def flair_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a flair classifier on labelled posts created before the cutoff and predict a flair for all other posts."""
    work_dir = run_folder(spark, "flair-model")
    posts_df = read_export(spark, sf_dir, "stored_posts")
    is_training = (
        col("flair").isNotNull() & (col("created_utc") < FLAIR_TRAINING_CUTOFF)
    ).eqNullSafe(True)
    flairs.train(posts_df.where(is_training), work_dir / "model")
    return _save_evaluation(
        flairs.predict(posts_df.where(~is_training), work_dir / "model"),
        work_dir,
        accuracy=avg((col("flair") == col("predicted_flair")).cast("int")),
        baseline_accuracy=avg((col("flair") == col("usual_flair")).cast("int")),
    ).drop("usual_flair")


def score_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on observations before the cutoff and forecast the final score of each post first observed later."""
    work_dir = run_folder(spark, "score-model")
    observations_df = read_export(spark, sf_dir, "post_extracts")
    is_training = col("extracted_time") < SCORE_TRAINING_CUTOFF
    forecast.train(
        keep(
            forecast.build_score_examples(observations_df.where(is_training)), work_dir
        ).rows,
        work_dir / "model",
    )
    predictions_df = forecast.predict(
        forecast.build_score_examples(observations_df).where(~is_training),
        work_dir / "model",
    )
    return _save_evaluation(
        predictions_df.select(
            "post_id",
            col("score").alias("first_score"),
            "last_score",
            "predicted_score",
        ),
        work_dir,
        error=forecast.log_rmse("predicted_score"),
        baseline_error=forecast.log_rmse("first_score"),
    )


def author_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster authors into five segments by posting volume, content and engagement."""
    return segments.segment_authors(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "segments")
    )


def title_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a topic model on post titles and return each topic's weekly volume."""
    posts_df = read_export(spark, sf_dir, "stored_posts").select(
        "title", "flair", "created_utc"
    )
    return topics.weekly_volumes(
        topics.with_topics(posts_df, run_folder(spark, "topics"))
    )


def engagement_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a baseline for vote and comment growth, and flag posts that suggest manipulation or bad source data."""
    work_dir = run_folder(spark, "anomalies")
    growth_df = keep(
        anomalies.growth_steps(read_export(spark, sf_dir, "post_extracts"), work_dir),
        work_dir,
    ).rows
    return anomalies.flag_posts(
        growth_df, keep(anomalies.fit_growth_baseline(growth_df), work_dir).rows
    )


def _save_evaluation(
    predictions_df: DataFrame, work_dir: SharedPath, **metrics: Column
) -> DataFrame:
    """Materialize and return the predictions, writing their holdout metrics to ``evaluation.json`` beside the model."""
    materialized = keep(predictions_df, work_dir, **metrics)
    (work_dir / "evaluation.json").write_text(json.dumps(materialized.measures))
    logger.info("held-out evaluation in %s: %s", work_dir, materialized.measures)
    return materialized.rows
