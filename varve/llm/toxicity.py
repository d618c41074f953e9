"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model over the text's hashed words and the probabilities of the preceding categories. During
training those probabilities are out-of-fold predictions from models that have not seen the row, so later models learn
how reliable they are on unseen text. Scoring is a row-wise map.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from varve.functions.columns import as_column, to_ddl
from varve.llm.arrays import (
    to_list_array,
    list_bounds,
    bounds_to_row_indices,
    run_bounds,
)
from varve.llm.frames import (
    Columns,
    broadcast,
    map_texts,
    materialize,
    valid_utf8_text,
    with_computed_columns,
)
from varve.llm.hashing import xxh64
from varve.llm.linear import Examples, LinearModel, fit_logistic
from varve.llm.texts import Texts, find_class_runs
from varve.llm.unicode import word_classes
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import run_folder
from varve.runtime.session import create_small_df

_FEATURE_BITS = 22
_STEM_LENGTHS = (3, 5, 7)
_CHAIN_SCHEMA = {
    "category": "string",
    "features": "array<int>",
    "weights": "array<float>",
    "input_weights": "array<double>",
    "bias": "double",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for the labelled sample, which is all the data any one process holds."""

    max_rows: int = 20_000
    max_features: int = 16_000_000
    """Limit on the number of distinct features per text, summed over the sample. Texts are never truncated."""

    folds: int = 3
    sparsity: float = 0.3
    ridge: float = 0.01


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in the order they are applied. Each model takes 16 MiB."""

    models: dict[str, LinearModel]

    @classmethod
    def fit(
        cls,
        examples: Examples,
        labels: dict[str, np.ndarray],
        fold_ids: np.ndarray,
        config: TrainingConfig,
    ) -> ClassifierChain:
        """Fit the chain to labels of 0, 1 or NaN (unknown), passing out-of-fold predictions to later models."""

        def fit_model(mask: np.ndarray, targets: np.ndarray) -> LinearModel:
            mask = mask & ~np.isnan(targets)
            num_features = 1 << _FEATURE_BITS
            return fit_logistic(
                examples.where(mask),
                targets[mask] > 0,
                num_features,
                config.sparsity,
                config.ridge,
            )

        models = {}
        for category, targets in labels.items():
            models[category] = fit_model(np.ones(len(fold_ids), bool), targets)
            if len(models) < len(labels):
                out_of_fold = np.zeros(len(fold_ids))
                for held_out in (
                    fold_ids == fold_id for fold_id in np.unique(fold_ids)
                ):
                    out_of_fold[held_out] = fit_model(~held_out, targets).probabilities(
                        examples.where(held_out)
                    )
                examples = examples.with_input(out_of_fold)
        return cls(models)

    def probabilities(self, examples: Examples) -> dict[str, np.ndarray]:
        for model in self.models.values():
            examples = examples.with_input(model.probabilities(examples))
        return dict(zip(self.models, examples.inputs.T, strict=True))


def save_chain(chain: ClassifierChain, folder: SharedPath) -> None:
    """Write the chain to a new folder as one Parquet row per category, storing only non-zero feature weights."""
    rows = [
        {
            "category": category,
            "features": np.flatnonzero(model.feature_weights),
            "weights": model.feature_weights[model.feature_weights != 0],
            "input_weights": model.input_weights,
            "bias": model.bias,
        }
        for category, model in chain.models.items()
    ]
    create_small_df(folder.spark, rows, _CHAIN_SCHEMA).write.parquet(str(folder))


def load_chain(folder: SharedPath) -> ClassifierChain:
    """Load a saved chain. Each model has one input per preceding model, so the input count determines the order."""
    models = {}
    for row in sorted(
        folder.spark.read.parquet(str(folder)).collect(),
        key=lambda row: len(row["input_weights"]),
    ):
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        weights[row["features"]] = row["weights"]
        models[row["category"]] = LinearModel(
            weights, np.array(row["input_weights"]), row["bias"]
        )
    return ClassifierChain(models)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig | None = None,
) -> ClassifierChain:
    """Train a chain for ``categories``, in order. ``labels`` has a ``doc_id`` and one 0/1 column per category.

    The sample consists of the labelled ids with the smallest hashes. A null label is unknown for its category, and
    conflicting labels resolve to 1. Null ids and labels without a matching document are dropped, and documents are
    deduplicated. Identical texts share a fold. A category with no positive examples is never predicted.
    """
    config = config or TrainingConfig()
    label_cols = [f"label_{index}" for index in range(len(categories))]
    label_aggs = (F.max(as_column(category).cast("int")) for category in categories)
    per_id = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .toDF("doc_id", *label_cols)
        .dropna(how="all", subset=label_cols)
    )
    matched_labels = per_id.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("lot", xxhash64("doc_id"))
    sampled_labels = matched_labels.orderBy("lot").limit(config.max_rows)
    texts = docs.select("doc_id", valid_utf8_text()["text"].alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    classes_bc = broadcast(docs.sparkSession, word_classes())

    def featurize_batch(texts: Texts, batch: pa.RecordBatch) -> Columns:
        examples = _extract_features(texts, classes_bc.value)
        passthrough = {name: batch[name] for name in ("lot", "text_hash", *label_cols)}
        return {
            **passthrough,
            "size": np.diff(examples.bounds),
            "features": to_list_array(examples.bounds, examples.features),
        }

    schema = {
        "lot": "long",
        "text_hash": "long",
        "size": "long",
        "features": "array<int>",
    }
    with run_folder(docs.sparkSession, "toxicity").temporary_folder(
        "sample"
    ) as scratch:
        hashed = texts.withColumn("text_hash", xxhash64("text"))
        sample = materialize(
            map_texts(
                hashed,
                featurize_batch,
                to_ddl(schema | dict.fromkeys(label_cols, "double")),
            ),
            scratch,
        ).rows
        table = (
            _limit_sample(sample, config)
            .toArrow()
            .sort_by([("lot", "ascending"), ("text_hash", "ascending")])
        )

    features = table["features"].combine_chunks()
    targets = {
        category: table[name].to_numpy()
        for category, name in zip(categories, label_cols, strict=True)
    }
    fold_ids = table["text_hash"].to_numpy() % config.folds
    examples = Examples.of(features.flatten().to_numpy(), list_bounds(features))
    return ClassifierChain.fit(examples, targets, fold_ids, config)


def _limit_sample(sample: DataFrame, config: TrainingConfig) -> DataFrame:
    key_cols = ["lot", "text_hash"]
    sizes = (
        sample.select(*key_cols, "size")
        .distinct()
        .orderBy(*key_cols)
        .limit(config.max_rows)
    )
    running_total = F.sum("size").over(Window.partitionBy(lit(0)).orderBy(*key_cols))
    within_limit = sizes.withColumn("total", running_total).where(
        col("total") <= config.max_features
    )
    return sample.join(F.broadcast(within_limit), key_cols, "left_semi").dropDuplicates(
        key_cols
    )


def classify(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability and a boolean ``<category>`` flag for each category.

    The flag is true when the score exceeds ``threshold``. Existing columns with either name are replaced. Each row is
    scored independently on its full ``text``, and null text is treated as empty.
    """
    classifier_bc = broadcast(docs.sparkSession, (word_classes(), chain))

    def score_batch(texts: Texts, _: pa.RecordBatch) -> Columns:
        classes, classifier = classifier_bc.value
        columns = {}
        for category, scores in classifier.probabilities(
            _extract_features(texts, classes)
        ).items():
            columns |= {category: scores > threshold, f"{category}_score": scores}
        return columns

    suffix_types = (("", "boolean"), ("_score", "double"))
    output_schema = to_ddl(
        {
            category + suffix: dtype
            for category in chain.models
            for suffix, dtype in suffix_types
        }
    )
    return with_computed_columns(docs, score_batch, output_schema, valid_utf8_text())


def _extract_features(texts: Texts, classes: np.ndarray) -> Examples:
    """Extract the distinct features of each text.

    Features are hashed lowercase tokens (runs of letters, digits or symbols), their hashed prefixes, and bucketed
    counts of consecutive repeats of a token.
    """
    lowered = Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    characters = lowered.characters()
    starts, ends = find_class_runs(classes.take(characters.codes), characters.bounds)
    row_indices = bounds_to_row_indices(np.searchsorted(starts, characters.bounds))

    def hash_spans(
        row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
    ) -> np.ndarray:
        hashes = xxh64(
            lowered.data, characters.offsets[starts], characters.offsets[ends], seed
        )
        return row_indices << _FEATURE_BITS | (hashes >> 64 - _FEATURE_BITS).view(
            np.int64
        )

    keys = [hash_spans(row_indices, starts, ends, 0)]
    repeat_bounds = run_bounds(keys[0])
    keys.append(
        row_indices[repeat_bounds[:-1]] << _FEATURE_BITS
        | np.frexp(np.diff(repeat_bounds))[1]
    )
    for length in _STEM_LENGTHS:
        long_tokens = np.flatnonzero(ends - starts > length)
        keys.append(
            hash_spans(
                row_indices[long_tokens],
                starts[long_tokens],
                starts[long_tokens] + length,
                length,
            )
        )
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[run_bounds(sorted_keys)[:-1]]
    bounds = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return Examples.of(
        (distinct_keys & (1 << _FEATURE_BITS) - 1).astype(np.int32), bounds
    )
