"""Test the corpus pipeline stage by stage on edge-case rows, and end to end on a synthetic corpus."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparing import records, to_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.llm.test_bpe import library_encoding

BENCHMARK_ITEM = "which made up question has exactly these eleven words in it"


@pytest.fixture
def tables(spark, tmp_path):
    documents(spark, [(1, BENCHMARK_ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_filters_and_keeps_clean_documents(spark, tables):
    rng = random.Random(1)
    long_text, passage, unique_text, clean_text = (
        " ".join(words(rng, count)) for count in (3000, 60, 80, 80)
    )
    texts = {
        "original": f"{long_text} {passage}",
        "near copy": f"{long_text} {passage} thanks",
        "quoting": f"{unique_text}\n{passage}",
        "nothing of its own": passage,
        "leaking": f"Look: {BENCHMARK_ITEM.upper()}?",
        "letterless": "123 456",
        "clean": f" {clean_text}\n",
    }
    rows = [(doc_id, text, "xx") for doc_id, text in enumerate(texts.values())] + [
        (9, "ελληνικά μόνο", None)
    ]
    documents(spark, rows).write.parquet(f"{tables}/documents.parquet")
    result = to_sorted_tuples(
        corpus_pipeline.run(spark, tables), "doc_id", "ids", "round_trip"
    )
    assert [
        (doc_id, library_encoding().decode(ids), round_trip)
        for doc_id, ids, round_trip in result
    ] == [
        (0, texts["original"], True),
        (2, unique_text, True),
        (6, texts["clean"], True),
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns(spark, tables, stage):
    rows = [
        (doc_id, text, "xx" if doc_id else None)
        for doc_id, text in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    result = stage(spark, docs, tables)
    assert result.dtypes == docs.dtypes
    actual = records(result)
    assert actual and all(
        row["score"] == row["row"] == row["a.b"] == "mine" for row in actual
    )
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in actual
    )


def test_empty_corpus_returns_no_rows(spark, tables):
    documents(spark, []).write.parquet(f"{tables}/documents.parquet")
    assert records(corpus_pipeline.run(spark, tables)) == []
