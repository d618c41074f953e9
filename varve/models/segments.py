"""Segment authors by posting volume, post type and engagement."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from varve.posts import has_known_author, is_link_post
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep

_SEED = 7
_MAX_ITERATIONS = 50
_TOLERANCE = 0.005


def segment_authors(
    posts: DataFrame, scratch: SharedPath, num_segments: int = 5
) -> DataFrame:
    """Return each author's profile and ``segment``, assigned by k-means on the standardized profiles."""
    profiles = (
        posts.where(has_known_author())
        .groupBy("author")
        .agg(
            count("*").alias("posts"),
            avg(greatest("score", lit(0))).alias("mean_score"),
            avg(greatest("comments", lit(0))).alias("mean_comments"),
            avg((~is_link_post()).cast("int")).alias("text_share"),
        )
    )
    features = {name: log1p(name) for name in ("posts", "mean_score", "mean_comments")}
    features["text_share"] = col("text_share")
    feature_stats = {
        name: struct(avg(feature), stddev_pop(feature))
        for name, feature in features.items()
    }
    authors = keep(profiles, scratch, **feature_stats)
    if authors.count < 2:
        return authors.rows.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = authors.measures[name]
        return (features[name] - mean) / stddev if stddev > 1e-12 else lit(0.0)

    points = authors.rows.withColumn(
        "features", array_to_vector(array(*map(standardize, features)))
    )
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    return kmeans.fit(points).transform(points).drop("features")
