"""Jobs that run each corpus operator on a directory of tables and reduce large outputs to counts and digests.

The tables are ``documents`` (doc_id, text, lang, ...), ``embeddings`` (vec_id, embedding), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). A ``.sql`` file named after a job, if present, defines its expected result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from varve.llm import bpe
from varve.llm.decontamination import find_contamination
from varve.llm.language import identify_languages, train_language_model
from varve.llm.neighbours import nearest_neighbours
from varve.llm.sharding import SlotMaps, read_shards, record_bytes, write_shards
from varve.llm.simhash import near_duplicate_groups
from varve.llm.substrings import remove_repeated_passages
from varve.llm.suffixes import remove_repeated_bytes
from varve.llm.token_files import CachedTokenizer, read_token_files, write_token_files
from varve.llm.toxicity import classify, train_chain
from varve.runtime.scratch import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and span count, training on 75% and flagging the rest as ``held_out``."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    docs = docs.fillna({"held_out": False})
    predictions = identify_languages(
        docs.drop("lang"), train_language_model(docs.where(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("lang_spans").alias("n_spans")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and summarise each document's remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), window=50
    )
    words = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(coalesce(words, lit(""))).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def suffix_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 200-byte substrings that are duplicated in the corpus and summarise each document's remaining bytes."""
    deduped = remove_repeated_bytes(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), length=200
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its connected component's min id (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle=3, distance=2
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_id_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to random-access token files, ending each document with id 0, and summarise the contents."""
    folder = run_folder(spark, "token-files")
    tokenizer = CachedTokenizer(tokenizer_file(TOKENIZER_FILE, tokenizer_dir))
    write_token_files(
        read_table(spark, sf_dir, "documents"), tokenizer, folder, end_id=0
    )
    return read_token_files(folder, packed=True).select(
        "doc_id",
        "start",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a classifier chain: ``spam`` (``quality`` label of 0), then ``toxic``."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", (1 - col("quality")).alias("spam"), "toxic"
    )
    predictions = classify(docs, train_chain(docs, labels, ["spam", "toxic"]))
    return predictions.select("doc_id", "toxic", "toxic_score", "spam", "spam_score")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram and summarise the matching benchmark items."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with a multilingual byte-level vocabulary, then decode the token ids."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_file(RANKS_FILE, tokenizer_dir))
    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        vocabulary,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def slot_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to 8 shards balanced by byte size and list them; ``slot`` is the position in the shard."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "shards")
    write_shards(
        docs, SlotMaps(folder / "maps").create(docs, shards=8), folder / "shards"
    )
    return read_shards(folder / "shards").select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)


JOBS = [
    language_id,
    substring_dedup,
    embedding_neighbours,
    suffix_dedup,
    simhash_dedup,
    token_id_files,
    toxicity_scores,
    benchmark_decontamination,
    bpe_round_trip,
    slot_sharding,
]
