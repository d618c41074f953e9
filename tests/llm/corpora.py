"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "12345 !!! 67",
    "\x00 nul \x1c\x1f \x7f",
    "no break wide\u0085next 　 end ",
    "ÀÉÎ İstanbul ǅ ß ﬁ é́",
    "日本語のテキスト 한국어 😀👍🏽 \U0001f1e9\U0001f1ee",
    "it's they'll 'd ''s 'S don't we've !'re  'm\n\n x",
    "<|endoftext|> a <|endoftext|>b",
]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = [
    *(
        "doc",
        "text_hash",
        "row",
        "salt",
        "uses",
        "start",
        "end",
        "score",
        "rank",
        "ids",
        "kept",
        "removed",
        "file",
    ),
    *(
        "passages",
        "n_words",
        "n_removed",
        "fingerprint",
        "shard",
        "position",
        "offset",
        "toxic",
        "_metadata",
        "a.b",
    ),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang``."""
    row_dicts = [
        dict(zip(("doc_id", "text", "lang"), row, strict=False)) for row in rows
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema)).repartition(
        partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering the edge-case texts, a duplicate row, a duplicate id and null ids."""
    text = " ".join(f"odd{number}" for number in range(70))
    extra = [
        (-5, text),
        (-5, text),
        (-5, text + " more"),
        (None, text + " again"),
        (None, None),
        (2**62, text[9:]),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *extra]


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{rng.randrange(vocab_size)}é"[: rng.choice([9, 9, 5])] for _ in range(count)
    ]


def make_overlapping_texts(
    seed: int, count: int, max_span: int, vocab_size: int = 5000
) -> list[tuple[int, str]]:
    """Generate texts that mix random words with spans copied from one another, with ids in random order."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        doc_words = []
        for _ in range(rng.randrange(1, 5)):
            source = (
                rng.choice([*texts, doc_words])
                if rng.random() < 0.6
                else words(rng, max_span, vocab_size)
            )
            start = rng.randrange(len(source) + 1) * (rng.random() < 0.7)
            doc_words += source[start : start + rng.randrange(max_span)]
        texts.append(doc_words)
    separators = [" "] * 60 + ["\n", "  ", "\t "]
    joined = [
        "".join(word + rng.choice(separators) for word in text)[
            : rng.choice([None, -1])
        ]
        for text in texts
    ]
    return list(zip(rng.sample(range(count * 3), count), joined, strict=True))
