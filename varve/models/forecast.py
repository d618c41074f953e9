"""Forecast a post's final score from its first observation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from varve.functions.columns import log1p_count
from varve.functions.parsing import parse_utc_seconds
from varve.functions.times import hours_between
from varve.runtime.paths import SharedPath

# Growth slows with age, so the model is piecewise linear with knots at these ages, in hours.
AGE_KNOTS = (0.25, 1, 4, 16, 64)
_RIDGE = 1e-4
_MAX_LOG_SCORE = 21.0


def build_score_examples(observations: DataFrame) -> DataFrame:
    """Return one row per post with the values of its first scored observation and its ``last_score``."""
    order_cols = ["extracted_time", "line_id"]
    return (
        observations.dropna(subset=["post_id", "score", "extracted_time"])
        .groupBy("post_id")
        .agg(
            F.min(
                struct(*order_cols, "score", "comments", "upvote_ratio", "created_utc")
            ).alias("first"),
            F.max(struct(*order_cols, "score"))["score"].alias("last_score"),
        )
        .select("post_id", "first.*", "last_score")
    )


def train(examples: DataFrame, folder: SharedPath) -> None:
    """Fit and save a model of log-scale growth from first to last score. Nothing is saved if the input is empty."""
    if examples.isEmpty():
        return
    features = _features()
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(
            labelCol="growth",
            predictionCol="expected_growth",
            solver="normal",
            regParam=_RIDGE,
        ),
    ]
    training_data = examples.withColumns(
        {**features, "growth": log1p_count("last_score") - log1p_count("score")}
    )
    Pipeline(stages=stages).fit(training_data).save(str(folder))


def predict(examples: DataFrame, folder: SharedPath) -> DataFrame:
    """Add ``predicted_score`` using the saved model, assuming zero growth if no model exists."""
    if folder.exists():
        scored = PipelineModel.load(str(folder)).transform(
            examples.withColumns(_features())
        )
    else:
        scored = examples.withColumn("expected_growth", lit(0.0))
    log_score = least(
        greatest(log1p_count("score") + col("expected_growth"), lit(0.0)),
        lit(_MAX_LOG_SCORE),
    )
    # Round off floating-point noise that depends on the order in which task results were summed.
    return scored.select(
        *examples.columns, F.round(expm1(log_score), 3).alias("predicted_score")
    )


def log_rmse(prediction_col: str) -> Column:
    """Return an aggregate expression for the log-scale RMSE between a prediction and ``last_score``."""
    return sqrt(avg(F.pow(log1p_count(prediction_col) - log1p_count("last_score"), 2)))


def _features() -> dict[str, Column]:
    age = hours_between(parse_utc_seconds("created_utc"), "extracted_time")
    log_minutes = when(age.isNotNull(), log1p_count(age * 60))
    age_features = {
        f"under_{index}": greatest(log1p_count(lit(knot * 60)) - log_minutes, lit(0.0))
        for index, knot in enumerate(AGE_KNOTS)
    }
    ratio = when(col("upvote_ratio").between(0, 1), col("upvote_ratio"))
    return {
        **age_features,
        "age_unknown": age.isNull().cast("double"),
        "log_score": log1p_count("score"),
        "log_comments": log1p_count("comments"),
        "unnoticed": (col("score") <= 1).cast("double"),
        "voted_down": (col("score") < 0).cast("double"),
        "disapproval": coalesce(1 - ratio, lit(0.0)),
    }
