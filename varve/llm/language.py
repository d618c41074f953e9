"""Language identification for mixed-language text, using script filtering and word-level Viterbi decoding.

A word is a run of letters in one script. Its score for a language is the naive Bayes likelihood of its hashed
character n-grams, and only languages that use its script are candidates. Spans come from the best path through a
text's words, with a penalty for each language switch. Neither training nor prediction shuffles any text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from varve.llm import unicode
from varve.llm.arrays import (
    to_list_array,
    to_struct_array,
    bounds_to_row_indices,
    row_sums,
)
from varve.llm.frames import (
    CHUNK_BYTES,
    Columns,
    broadcast,
    split_batches,
    map_batches,
    valid_utf8_text,
    with_computed_columns,
)
from varve.llm.texts import Texts, Words, find_class_runs
from varve.llm.unicode import LETTER, NUM_SCRIPTS
from varve.llm.viterbi import decode_spans
from varve.runtime.paths import SharedPath
from varve.runtime.session import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512
"""Maximum number of distinct labels. At 256 KiB per language, this bounds the collected and broadcast model size."""

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1
_NGRAM_BATCH_SIZE = 1 << 16
_BACKGROUND_SHARE = 0.01
_MIN_SCRIPT_SHARE = 0.05
_UNITS_PER_NAT = 256
_MAX_NATS_PER_WORD = 6
_NO_CANDIDATE = -(1 << 24)
_MODEL_SCHEMA = {
    "place": "int",
    "lang": "string",
    "likelihoods": "binary",
    "writes": "array<boolean>",
}
_RESULT_SCHEMA = "lang_pred string, score double, n_letters bigint, lang_spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class _WordFeatures:
    """Character offsets and features of a batch's words. ``spelling`` maps each word to its row of features."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    spelling: np.ndarray
    script: np.ndarray
    letters: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray


class _FeatureExtractor:
    """Splits texts into words and extracts the n-grams of each distinct word."""

    def __init__(self) -> None:
        self.scripts = unicode.scripts()
        self.lower_case = unicode.lower_case()
        self.is_letter = unicode.character_classes() == LETTER

    def read(self, texts: Texts) -> _WordFeatures:
        characters = texts.characters()
        starts, ends = find_class_runs(
            self.scripts.take(characters.codes), characters.bounds
        )
        bounds = np.searchsorted(starts, characters.bounds)
        words = Words(
            texts.data, characters.offsets[starts], characters.offsets[ends], bounds
        )
        encoded = words.to_arrow().dictionary_encode()
        distinct = Texts.of(encoded.dictionary).characters()
        return _WordFeatures(
            starts,
            ends,
            bounds,
            encoded.indices.to_numpy(),
            self.scripts[distinct.codes[distinct.bounds[:-1]]],
            row_sums(self.is_letter.take(distinct.codes), distinct.bounds, np.int64),
            *_hash_ngrams(self.lower_case.take(distinct.codes), distinct.bounds),
        )


def _hash_ngrams(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams ending at each character or word terminator, and their bounds per word."""
    terminated = np.insert(codes, bounds[1:], 0)
    hashes = np.zeros_like(terminated)
    buckets = np.empty((len(terminated), _MAX_NGRAM_LENGTH), np.int64)
    for i in range(_MAX_NGRAM_LENGTH):
        hashes = (
            np.roll(hashes * (terminated != 0), 1) + terminated * _MAX_NGRAM_LENGTH + i
        ) * _NGRAM_HASH_MULTIPLIER
        buckets[:, i] = hashes >> 32 - _BUCKET_BITS
    return buckets.ravel(), (bounds + np.arange(len(bounds))) * _MAX_NGRAM_LENGTH


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training volume, with log-likelihoods per n-gram bucket and a mask of scripts used."""

    languages: list[str]
    likelihoods: np.ndarray
    writes: np.ndarray


def save_language_model(model: LanguageModel, folder: SharedPath) -> None:
    """Write one Parquet row per language to a new folder, so later crawls can be labelled consistently."""
    columns = (
        model.languages,
        map(np.ndarray.tobytes, model.likelihoods.astype("<i2").T),
        model.writes.T.tolist(),
    )
    rows = zip(range(len(model.languages)), *columns, strict=True)
    df = create_small_df(
        folder.spark,
        [dict(zip(_MODEL_SCHEMA, row, strict=True)) for row in rows],
        _MODEL_SCHEMA,
    )
    df.write.parquet(str(folder))


def load_language_model(folder: SharedPath) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    rows = sorted(
        folder.spark.read.parquet(str(folder)).collect(), key=lambda row: row["place"]
    )
    likelihoods = np.array(
        [np.frombuffer(row["likelihoods"], "<i2") for row in rows], np.int16
    )
    likelihoods = likelihoods.reshape(len(rows), 1 << _BUCKET_BITS)
    script_mask = np.array([row["writes"] for row in rows], bool).reshape(
        len(rows), NUM_SCRIPTS
    )
    return LanguageModel(
        [row["lang"] for row in rows], likelihoods.T.copy(), script_mask.T
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model by counting n-grams and scripts per ``lang`` over the full ``text`` of every row.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. Empty input produces a
    model with no languages.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").isNotNull())
    extractor_bc = broadcast(docs.sparkSession, _FeatureExtractor())
    partial_counts = map_batches(
        labelled.select(
            col("lang").cast("string"), valid_utf8_text()["text"].alias("text")
        ),
        lambda batches: _count_features(batches, extractor_bc.value),
        "lang string, feature int, count bigint",
    )
    totals = partial_counts.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    packed = totals.groupBy("lang").applyInArrow(
        _pack_feature_counts, "lang string, counts binary"
    )
    rows = packed.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    _check_language_count(len(rows))
    counts = {row["lang"]: np.frombuffer(row["counts"], np.float32) for row in rows}
    languages = sorted(counts, key=lambda language: -counts[language].sum())
    matrix = (
        np.array([counts[language] for language in languages])
        .reshape(-1, NUM_SCRIPTS + (1 << _BUCKET_BITS))
        .T
    )
    letter_counts = matrix[:NUM_SCRIPTS]
    ngram_counts = matrix[NUM_SCRIPTS:]
    probs = (1 - _BACKGROUND_SHARE) * ngram_counts / ngram_counts.sum(
        axis=0
    ) + _BACKGROUND_SHARE / len(ngram_counts)
    # N-grams of different lengths are highly correlated, so average their log-likelihoods.
    likelihoods = np.rint(np.log(probs) * _UNITS_PER_NAT / _MAX_NGRAM_LENGTH).astype(
        np.int16, order="C"
    )
    return LanguageModel(
        languages,
        likelihoods,
        letter_counts > _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
    )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} values")


def _count_features(
    batches: Iterator[pa.RecordBatch], extractor: _FeatureExtractor
) -> Iterator[Columns]:
    """Yield a partition's feature counts per language: letters by script, followed by n-grams by bucket."""
    counts_by_language = defaultdict(
        lambda: np.zeros(NUM_SCRIPTS + (1 << _BUCKET_BITS))
    )
    for batch in batches:
        for language in batch["lang"].unique():
            for texts, _ in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                words = extractor.read(texts)
                counts = counts_by_language[language.as_py()]
                word_freqs = np.bincount(words.spelling)
                counts[:NUM_SCRIPTS] += np.bincount(
                    words.script, word_freqs * words.letters, NUM_SCRIPTS
                )
                counts[NUM_SCRIPTS:] += np.bincount(
                    words.grams,
                    word_freqs[bounds_to_row_indices(words.gram_bounds)],
                    1 << _BUCKET_BITS,
                )
            _check_language_count(len(counts_by_language))
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(feature_ids)),
            "feature": feature_ids,
            "count": counts[feature_ids],
        }


def _pack_feature_counts(totals: pa.Table) -> pa.Table:
    counts = np.zeros(NUM_SCRIPTS + (1 << _BUCKET_BITS), np.float32)
    counts[totals["feature"].to_numpy()] = totals["count"].to_numpy()
    return pa.table({"lang": totals["lang"][:1], "counts": [counts.tobytes()]})


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or replace the following columns, computed from each row's full ``text`` only.

    - ``lang_spans``: single-language spans as zero-based, end-exclusive character offsets. A language switch must
      gain ``switch_penalty`` nats; a single word, such as a name, contributes at most 6.
    - ``lang_pred``: the language whose spans have the most letters. Ties go to the one with the most training text.
    - ``score``: that language's fraction of the letters, times its probability on those words. Words in an
      unsupported script count towards no language, so a text with only such words scores 0.
    - ``n_letters``: the number of letters in the text.

    The prediction is ``und`` with a score of 0 if the text is null or has no letters, or the model has no languages.
    """
    model_bc = broadcast(docs.sparkSession, (_FeatureExtractor(), model))
    penalty = round(switch_penalty * _UNITS_PER_NAT)
    chunk_bytes = CHUNK_BYTES * 8 // max(8, len(model.languages))
    return with_computed_columns(
        docs,
        lambda texts, _: _predict_languages(texts, *model_bc.value, penalty),
        _RESULT_SCHEMA,
        valid_utf8_text(),
        chunk_bytes,
    )


def is_identified(model: LanguageModel, min_score: float = 0.3) -> Column:
    """Return a predicate for rows that have letters and reach ``min_score`` (ignored if the model has no languages)."""
    return (col("n_letters") > 0) & (
        col("score") >= (min_score if model.languages else 0)
    )


def _predict_languages(
    texts: Texts, extractor: _FeatureExtractor, model: LanguageModel, penalty: int
) -> Columns:
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED],
            np.zeros((1 << _BUCKET_BITS, 1), np.int16),
            np.zeros((NUM_SCRIPTS, 1), bool),
        )
    words = extractor.read(texts)
    # Fall back to the first language when no language uses a text's scripts.
    candidates = np.union1d(
        [0], np.flatnonzero(model.writes[np.unique(words.script)].any(axis=0))
    )
    scores = (
        _word_scores(words, model).take(candidates, axis=1).take(words.spelling, axis=0)
    )
    spans, labels = decode_spans(scores, words.bounds, penalty)
    span_bounds = np.searchsorted(spans, words.bounds)
    span_rows = bounds_to_row_indices(span_bounds)
    rows = np.arange(len(texts))

    known_letters = words.letters * model.writes.any(axis=1)[words.script]
    lang_letters = np.zeros((len(texts), len(candidates)))
    np.add.at(
        lang_letters,
        (span_rows, labels),
        row_sums(known_letters.take(words.spelling), spans),
    )
    top_lang = lang_letters.argmax(axis=1)
    text_scores = row_sums(
        row_sums(scores, spans, np.int64) * (labels == top_lang[span_rows])[:, None],
        span_bounds,
    )
    odds = np.exp(
        (text_scores - text_scores.max(axis=1, keepdims=True)) / _UNITS_PER_NAT
    )
    n_letters = row_sums(words.letters.take(words.spelling), words.bounds)

    names = pa.array([*(model.languages[index] for index in candidates), UNDETERMINED])
    lang_spans = to_struct_array(
        start=words.starts[spans[:-1]],
        end=words.ends[spans[1:] - 1],
        lang=names.take(labels),
    )
    return {
        "lang_pred": names.take(np.where(n_letters > 0, top_lang, len(candidates))),
        "score": lang_letters[rows, top_lang]
        / np.maximum(n_letters, 1)
        * odds[rows, top_lang]
        / odds.sum(axis=1),
        "n_letters": n_letters,
        "lang_spans": to_list_array(span_bounds, lang_spans),
    }


def _word_scores(words: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Return the log-likelihood per distinct word and language, relative to the word's best candidate language."""
    is_candidate = model.writes[words.script]
    likelihoods = np.zeros(is_candidate.shape, np.int64)
    for start in range(0, len(words.grams), _NGRAM_BATCH_SIZE):
        ngrams = words.grams[start : start + _NGRAM_BATCH_SIZE]
        first, last = np.searchsorted(
            words.gram_bounds, [start, start + len(ngrams) - 1], "right"
        )
        bounds = np.clip(
            words.gram_bounds[first - 1 : last + 1] - start, 0, len(ngrams)
        )
        likelihoods[first - 1 : last] += row_sums(
            model.likelihoods.take(ngrams, axis=0), bounds, np.int64
        )
    best = likelihoods.max(
        axis=1, where=is_candidate, initial=likelihoods.min(initial=0), keepdims=True
    )
    relative = np.maximum(likelihoods - best, -_MAX_NATS_PER_WORD * _UNITS_PER_NAT)
    return (
        np.where(is_candidate, relative, _NO_CANDIDATE)
        * is_candidate.any(axis=1, keepdims=True)
    ).astype(np.int32)
