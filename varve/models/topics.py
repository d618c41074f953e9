"""Unsupervised topic modelling of post titles. Flairs are not used to fit the model.

Titles are short and have a single subject, so the model is a mixture of unigrams (Nigam et al., 2000), fitted by
expectation maximisation (EM). Each topic is interpolated with the background word distribution, which removes the
need for a stop word list. The model is a table with one row per word. Titles are stored in blocks, and each iteration
joins the model to every block's vocabulary, so a word's parameters are shuffled once per block rather than once per
title. Only per-topic and per-topic-pair statistics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    zip_with,
)

from varve.functions.columns import most_frequent
from varve.functions.text import decode_entities, distinct_words
from varve.functions.times import utc_week
from varve.operators.ranking import top_per_key
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import MaterializedResult, keep
from varve.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

BACKGROUND_SHARE = 0.5
# Smoothing pseudo-count of background titles per word, so a rare word does not just reinforce its own title's topic.
PRIOR_TITLE_COUNT = 3
# Two topics are merged if the cosine similarity of their word salience vectors reaches this threshold.
TOPIC_MERGE_THRESHOLD = 0.4
NUM_KEYWORDS = 8
# A block is flushed once its titles total this many words, which bounds task memory.
BLOCK_WORDS = 1 << 19
_EPSILON = 1e-100


@dataclass(frozen=True)
class _TitleBlocks:
    """All titles with at least one word, grouped into separately dictionary-encoded blocks.

    ``vocabulary`` has a row per ``block`` and ``word``, with the word's ``code``. ``contents`` has a row per ``block``:
    the ids of its ``titles``, their ``lengths``, and their concatenated word ``codes``.
    """

    vocabulary: DataFrame
    contents: DataFrame

    @classmethod
    def of(cls, titles: DataFrame, scratch: SharedPath) -> _TitleBlocks:
        """Build the blocks and materialize them before any shuffle, as a task retry may change their boundaries."""
        schema = "block bigint, words array<string>, titles binary, lengths binary, codes binary"
        non_empty_titles = titles.where(size("words") > 0).select("title", "words")
        blocks = keep(non_empty_titles.mapInArrow(_iter_blocks, schema), scratch).rows
        vocabulary = keep(
            blocks.select("block", posexplode("words").alias("code", "word")), scratch
        ).rows
        return cls(vocabulary, blocks.drop("words"))


@dataclass(frozen=True)
class _MixtureModel:
    """Model state with one row per ``word``: its number of ``titles`` and its expected title ``counts`` per topic.

    Topic priors are uniform during warm-up (``taken_shape`` is false), so a topic that grows early cannot make the
    others collapse.
    """

    words: MaterializedResult
    taken_shape: bool

    @classmethod
    def of(
        cls, words: DataFrame, num_topics: int, taken_shape: bool, scratch: SharedPath
    ) -> _MixtureModel:
        return cls(
            keep(
                words,
                scratch,
                sizes=_per_topic_array("coalesce(sum(counts[{}]), 0)", num_topics),
            ),
            taken_shape,
        )

    @property
    def shares(self) -> np.ndarray:
        sizes = np.array(self.words.measures["sizes"]) + _EPSILON
        return sizes / sizes.sum()

    def log_odds(self) -> Column:
        """Return a word's log-likelihood ratio under each topic, relative to the background distribution."""

        def topic_log_odds(count: Column, share: Column) -> Column:
            lift = (count / share + PRIOR_TITLE_COUNT) / (
                col("titles") + PRIOR_TITLE_COUNT
            )
            return log((1 - BACKGROUND_SHARE) * lift + BACKGROUND_SHARE)

        return zip_with("counts", lit(self.shares), topic_log_odds)

    def traits(self) -> DataFrame:
        """Return each word's salience per topic: how strongly it distinguishes the topic from the background."""
        salience = zip_with(
            "counts",
            self.log_odds(),
            lambda count, odds: greatest(count * odds, lit(0.0)),
        )
        return self.words.rows.select("word", salience.alias("traits"))

    def likeliest(self, blocks: _TitleBlocks) -> DataFrame:
        """Return the most probable ``topic`` for each ``title`` with at least one word."""
        return self._per_block(
            blocks.contents,
            blocks.vocabulary,
            _assign_topics,
            "title bigint, topic int",
        )

    def refitted(self, blocks: _TitleBlocks, scratch: SharedPath) -> _MixtureModel:
        """Run one EM iteration: recompute word counts per topic, weighting each title by its posterior."""
        num_topics = len(self.shares)
        schema = "word string, titles bigint, counts array<double>"
        block_counts = self._per_block(
            blocks.contents.drop("titles"), blocks.vocabulary, _expected_counts, schema
        )
        word_counts = block_counts.groupBy("word").agg(
            F.sum("titles"), _per_topic_array("sum(counts[{}])", num_topics)
        )
        return self._followed_by(
            word_counts.toDF("word", "titles", "counts"), num_topics, scratch
        )

    def without_doubles(self, scratch: SharedPath) -> _MixtureModel:
        """Return the model with similar topics merged, ordered by descending topic size."""
        num_topics = len(self.shares)
        products = (
            self.traits()
            .select("traits")
            .mapInArrow(_gram_matrices, "cell int, product double")
        )
        gram = np.zeros(num_topics * num_topics)
        for cell, product in products.groupBy("cell").sum("product").collect():
            gram[cell] = product
        groups = sorted(
            _cluster_similar_topics(gram.reshape(num_topics, num_topics)),
            key=lambda group: -self.shares[group].sum(),
        )
        if groups == [[topic] for topic in range(num_topics)]:
            return self
        sum_exprs = (
            " + ".join(f"counts[{topic}]" for topic in group) for group in groups
        )
        merged = self.words.rows.withColumn("counts", array(*map(expr, sum_exprs)))
        return self._followed_by(merged, len(groups), scratch)

    def keywords(self) -> list[str]:
        """Return each topic's most salient words as a space-separated string."""
        salience = (
            self.traits()
            .select("word", posexplode("traits").alias("topic", "trait"))
            .where("trait > 0")
        )
        top_words = (
            top_per_key(salience, ["topic"], [desc("trait"), "word"], NUM_KEYWORDS)
            .orderBy("rank")
            .collect()
        )
        return [
            " ".join(row.word for row in top_words if row.topic == topic)
            for topic in range(len(self.shares))
        ]

    def _per_block(
        self, contents: DataFrame, vocabulary: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Call ``func`` with each block, its vocabulary with the ``odds`` of every word, and the topics' log priors."""
        priors = np.log(self.shares) * self.taken_shape
        odds = self.words.rows.select("word", self.log_odds().alias("odds"))
        # Both sides grow with the titles, so neither is broadcast. No key skew: a word has at most one row per block.
        scored = vocabulary.join(odds.hint("merge"), "word")
        cogrouped = contents.groupBy("block").cogroup(scored.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, words: func(block, words.sort_by("code"), priors), schema
        )

    def _followed_by(
        self, words: DataFrame, num_topics: int, scratch: SharedPath
    ) -> _MixtureModel:
        next_model = _MixtureModel.of(words, num_topics, self.taken_shape, scratch)
        self.words.folder.discard()
        return next_model


def with_topics(
    posts: DataFrame, scratch: SharedPath, most_topics: int = 32, iterations: int = 12
) -> DataFrame:
    """Replace each title with its ``topic`` and the topic's ``keywords``; both are null only if it has no words.

    Fitting starts with more topics than needed and merges similar ones after the warm-up iterations.
    """
    words = coalesce(distinct_words(decode_entities("title")), array())
    titles = keep(
        posts.withColumn("words", words).withColumn(
            "title", monotonically_increasing_id()
        ),
        scratch,
    ).rows
    occurrences = titles.select("title", explode("words").alias("word"))
    initial_counts = _per_topic_array(
        f"titles * (1 + 0.4 * hash(word, {{}}) / {2**31}) / {most_topics}", most_topics
    )
    vocabulary = occurrences.groupBy("word").agg(F.count("*").alias("titles"))
    model = _MixtureModel.of(
        vocabulary.withColumn("counts", initial_counts.cast("array<double>")),
        most_topics,
        False,
        scratch,
    )
    blocks = _TitleBlocks.of(titles, scratch)
    for iteration in range(iterations if model.words.count else 0):
        model = model.refitted(blocks, scratch)
        if iteration >= iterations // 2:
            model = replace(model, taken_shape=True).without_doubles(scratch)

    assignments = (
        titles.drop("words")
        .join(model.likeliest(blocks), "title", "left")
        .drop("title")
    )
    return assignments.withColumn("keywords", get(lit(model.keywords()), "topic"))


def weekly_volumes(assignments: DataFrame) -> DataFrame:
    """Return the post count, share of the week's posts, distinct flair count and top flair per topic and week."""
    return (
        assignments.groupBy(
            "topic", "keywords", utc_week("created_utc").alias("week_start"), "flair"
        )
        .count()
        .groupBy("topic", "keywords", "week_start")
        .agg(
            F.sum("count").alias("posts"),
            F.count("flair").alias("flairs"),
            most_frequent("flair", "count").alias("top_flair"),
        )
        .withColumn(
            "share_of_week",
            col("posts") / F.sum("posts").over(Window.partitionBy("week_start")),
        )
    )


def _per_topic_array(template: str, num_topics: int) -> Column:
    """Build an array column by formatting the SQL template with each topic index."""
    return expr(
        f"array({', '.join(template.format(topic) for topic in range(num_topics))})"
    )


def _as_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _pack_ints(numbers: pa.Array) -> bytes:
    """Serialize non-negative integers using the smallest dtype that holds them."""
    values, buffer = numbers.to_numpy(), BytesIO()
    np.save(buffer, values.astype(np.min_scalar_type(values.max())))
    return buffer.getvalue()


def _unpack_ints(block: pa.Table, column: str) -> np.ndarray:
    return np.load(BytesIO(block[column][0].as_py())).astype(np.int64)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, word_count = [], 0
    for batch in batches:
        buffer.append(batch)
        word_count += len(batch["words"].flatten())
        if word_count >= BLOCK_WORDS:
            yield _build_block(pa.concat_batches(buffer))
            buffer, word_count = [], 0
    if word_count:
        yield _build_block(pa.concat_batches(buffer))


def _build_block(titles: pa.RecordBatch) -> pa.RecordBatch:
    words = titles["words"].flatten().dictionary_encode()
    return pa.record_batch(
        {
            "block": titles["title"][:1],
            "words": pa.ListArray.from_arrays(
                [0, len(words.dictionary)], words.dictionary
            ),
            "titles": [_pack_ints(titles["title"])],
            "lengths": [_pack_ints(titles["words"].value_lengths())],
            "codes": [_pack_ints(words.indices)],
        }
    )


def _occurrences(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the title index and word code of every word occurrence in the block."""
    lengths = _unpack_ints(block, "lengths")
    return np.repeat(np.arange(len(lengths)), lengths), _unpack_ints(block, "codes")


def _topic_posteriors(
    title_indices: np.ndarray, codes: np.ndarray, words: pa.Table, priors: np.ndarray
) -> np.ndarray:
    """Return a block's posterior probabilities, with one row per topic and one column per title."""
    odds = np.ascontiguousarray(_as_matrix(words["odds"].combine_chunks()).T)
    scores = np.empty((len(priors), title_indices[-1] + 1))
    for topic, prior in enumerate(priors):
        scores[topic] = np.bincount(title_indices, odds[topic][codes]) + prior
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _expected_counts(block: pa.Table, words: pa.Table, priors: np.ndarray) -> pa.Table:
    title_indices, codes = _occurrences(block)
    posteriors = _topic_posteriors(title_indices, codes, words, priors)
    counts = np.column_stack(
        [np.bincount(codes, posterior[title_indices]) for posterior in posteriors]
    )
    count_lists = pa.ListArray.from_arrays(
        np.arange(0, counts.size + 1, len(priors)), counts.ravel()
    )
    return pa.table(
        {"word": words["word"], "titles": np.bincount(codes), "counts": count_lists}
    )


def _assign_topics(block: pa.Table, words: pa.Table, priors: np.ndarray) -> pa.Table:
    topics = _topic_posteriors(*_occurrences(block), words, priors).argmax(axis=0)
    return pa.table(
        {"title": _unpack_ints(block, "titles"), "topic": topics.astype(np.int32)}
    )


def _gram_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for salience in (_as_matrix(batch["traits"]) for batch in batches):
        products = (salience.T @ salience).ravel()
        yield pa.record_batch(
            {"cell": np.arange(len(products), dtype=np.int32), "product": products}
        )


def _cluster_similar_topics(gram: np.ndarray) -> list[list[int]]:
    """Cluster topics agglomeratively from their Gram matrix until no pair reaches the merge threshold."""
    membership = np.eye(len(gram))
    while True:
        products = membership @ gram @ membership.T
        norms = np.sqrt(np.diag(products)) + _EPSILON
        similarity = np.triu(products / np.outer(norms, norms), 1)
        if similarity.max() < TOPIC_MERGE_THRESHOLD:
            return [np.flatnonzero(group).tolist() for group in membership]
        pair = list(np.unravel_index(similarity.argmax(), similarity.shape))
        membership = np.vstack(
            [np.delete(membership, pair, axis=0), membership[pair].sum(axis=0)]
        )
