"""Predict a post's flair from its words, domain and author.

The model is naive Bayes, with each flair's token frequencies smoothed by interpolating with the overall frequencies.
A token therefore contributes only to the flairs it occurred with, so the model is a sparse table and scoring is a join.
Nothing is pruned, so the model grows with the number of tokens and flairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    transform,
)

from varve.functions.columns import most_frequent
from varve.functions.text import distinct_words
from varve.operators.joins import LookupJoin, lookup_join
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep, measure_size_bytes
from varve.storage.warehouse import Warehouse

BACKGROUND_SHARE = 0.5
# Weights are fixed-point integers so that sums, and therefore predictions, do not depend on row order.
_UNITS_PER_NAT = 1 << 16


def train(labelled_posts: DataFrame, folder: SharedPath) -> None:
    """Train the model and write the ``flairs`` (prior per flair) and ``tokens`` (flair weights per token) tables."""
    model = Warehouse(folder)
    with folder.temporary_folder("_counts") as scratch:
        tokens = labelled_posts.select(
            "flair", posexplode(_tokens()).alias("place", "token")
        )
        token_counts = tokens.groupBy("flair", "token").agg(
            count("*"), count_if(col("place") == 0)
        )
        counts = keep(
            token_counts.toDF("flair", "token", "uses", "posts"),
            scratch,
            uses=F.sum("uses"),
        )
        by_flair = counts.rows.groupBy("flair")
        flairs = keep(
            by_flair.agg(
                F.sum("uses").alias("size"),
                _to_fixed_point(log(F.sum("posts"))).alias("prior"),
            ),
            scratch,
        )

        def share_to_weight(flair_stats: Column) -> Column:
            lift = flair_stats["share"] / (col("uses") / lit(counts.measures["uses"]))
            weight = _to_fixed_point(
                log1p(lift * (1 - BACKGROUND_SHARE) / BACKGROUND_SHARE)
            )
            return flair_stats.dropFields("share").withField("weight", weight)

        share = struct("flair", "prior", (col("uses") / col("size")).alias("share"))
        by_token = lookup_join(counts.rows, flairs, "flair").groupBy("token")
        shares = by_token.agg(
            F.sum("uses").alias("uses"), collect_list(share).alias("shares")
        )
        model.write(
            "tokens",
            shares.select("token", transform("shares", share_to_weight).alias("votes")),
            "overwrite",
        )
        model.write("flairs", flairs.rows, "overwrite")


def predict(posts: DataFrame, folder: SharedPath) -> DataFrame:
    """Return each ``post_id`` with its actual ``flair`` and ``predicted_flair`` (null if the model has no flairs).

    ``usual_flair`` is the majority-class baseline, and also the prediction for posts with no known tokens.
    """
    tokens, flairs = (Warehouse(folder).read(name) for name in ("tokens", "flairs"))
    baseline_flair, baseline_prior = flairs.agg(
        most_frequent("flair", "prior"), F.max("prior")
    ).first()
    baseline_flair = lit(baseline_flair).cast("string")
    post_cols = ["post_id", col("flair").alias("own_flair")]
    post_tokens = posts.select(*post_cols, explode(_tokens()).alias("token"))
    weighted_tokens = LookupJoin.plan(post_tokens, "token", measure_size_bytes(tokens))(
        post_tokens, tokens
    )
    return (
        weighted_tokens.select("post_id", "own_flair", inline("votes"))
        .union(posts.select(*post_cols, baseline_flair, lit(baseline_prior), lit(0)))
        .groupBy("post_id", "own_flair", "flair")
        .agg((F.max("prior") + F.sum("weight")).alias("score"))
        .groupBy("post_id", "own_flair")
        .agg(most_frequent("flair", "score"), baseline_flair)
        .toDF("post_id", "flair", "predicted_flair", "usual_flair")
    )


def _tokens() -> Column:
    metadata_tokens = [
        concat_ws("", lit(f"{name}:"), name) for name in ("domain", "author")
    ]
    return concat(
        distinct_words(concat_ws(" ", "title", "selftext")), array(*metadata_tokens)
    )


def _to_fixed_point(nats: Column) -> Column:
    return F.round(nats * _UNITS_PER_NAT).cast("bigint")
