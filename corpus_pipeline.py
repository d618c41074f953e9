"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns, regardless of their names. See each stage's operator for how it handles null
ids and texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, when

from varve.llm.bpe import Vocabulary, encode
from varve.llm.decontamination import drop_contaminated
from varve.llm.frames import materialize
from varve.llm.jobs import RANKS_FILE, read_table, tokenizer_file
from varve.llm.language import identify_languages, is_identified, train_language_model
from varve.llm.simhash import drop_near_duplicates
from varve.llm.substrings import remove_repeated_passages
from varve.runtime.scratch import run_folder


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language: no letters, an unknown script, or a mix of many languages.

    The model is trained on the input's ``lang`` column. Documents with a null ``lang`` are still classified.
    """
    model = train_language_model(docs)
    return (
        identify_languages(_wrap_rows(docs), model)
        .where(is_identified(model))
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts.
    """
    deduped = remove_repeated_passages(_wrap_rows(docs), window=50)
    changed = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )
    return (
        deduped.where(~changed | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. Null text is treated as empty.
    """
    encoded = encode(
        docs.select("doc_id", "text"),
        Vocabulary.from_file(tokenizer_file(RANKS_FILE)),
        round_trip=True,
    )
    matches = col("decoded") == coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        matches.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("simhash_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage and deleting the previous one."""
    scratch = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir), scratch)
        if previous:
            previous.folder.discard()
        docs, previous = result.rows, result
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the full record in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
