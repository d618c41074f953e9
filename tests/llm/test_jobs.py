"""Test the packaged jobs on sample tables against SQL, plain Python, tokenizer libraries or held-out labels."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_matches_sql, to_sorted_tuples
from tests.llm import test_simhash, test_suffixes
from tests.llm.corpora import documents
from tests.llm.test_bpe import library_encoding
from varve.llm import jobs
from varve.llm.__main__ import main
from varve.plans.statements import get_job_sql


@pytest.fixture(scope="module")
def tables(table_folders):
    return table_folders["medium"]


@pytest.fixture(scope="module")
def rows(tables):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "job",
    [jobs.substring_dedup, jobs.embedding_neighbours, jobs.benchmark_decontamination],
)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), get_job_sql(job), tables)


def test_language_id_accuracy_on_held_out_documents(spark, tables):
    labels = dict(
        to_sorted_tuples(jobs.read_table(spark, tables, "documents"), "doc_id", "lang")
    )
    actual = to_sorted_tuples(
        jobs.language_id(spark, tables), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in actual] == [
        (id_, zlib.crc32(str(id_).encode()) % 4 == 2) for id_ in sorted(labels)
    ]
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, held_out, language in actual
                if held_out
            ]
        )
        > 0.99
    )


def test_suffix_dedup_matches_brute_force(spark, tables, rows):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            sha256(deduped),
        )
        for (_, text), (doc_id, deduped, spans) in zip(
            rows, test_suffixes.brute_force(rows, 200), strict=True
        )
    ]
    assert to_sorted_tuples(jobs.suffix_dedup(spark, tables)) == expected


def test_simhash_dedup_matches_brute_force(spark, tables, rows):
    expected = [
        (doc_id, f"{simhash:016x}", min_id)
        for doc_id, simhash, min_id in test_simhash.brute_force(rows)
    ]
    assert to_sorted_tuples(jobs.simhash_dedup(spark, tables)) == expected


def test_token_files_match_reference_tokenizer(spark, tables, rows):
    tokenizer = Tokenizer.from_file(str(jobs.tokenizer_file(jobs.TOKENIZER_FILE)))
    token_ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in rows
    ]
    rows_with_offsets = zip(
        rows, accumulate(map(len, token_ids), initial=0), token_ids, strict=False
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in rows_with_offsets
    ]
    assert to_sorted_tuples(jobs.token_id_files(spark, tables)) == expected


def test_toxicity_precision_and_recall_on_held_out_documents(spark, tables, tmp_path):
    large_sf_dir = tables.replace("sf0.01", "sf0.1")
    labels = jobs.read_table(spark, large_sf_dir, "labels")
    labels.where("doc_id % 4 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_sf_dir}/documents.parquet")
    scores = jobs.toxicity_scores(spark, str(tmp_path))
    predictions = {
        doc_id: flags
        for doc_id, *flags in to_sorted_tuples(scores, "doc_id", "toxic", "spam")
    }
    held_out = to_sorted_tuples(
        labels.where("doc_id % 4 = 0"), "doc_id", "toxic", "quality"
    )
    y_true = np.array([(toxic, 1 - quality) for _, toxic, quality in held_out], bool)
    y_pred = np.array([predictions[row[0]] for row in held_out])
    true_positives = (y_true & y_pred).sum(axis=0)
    assert (true_positives / y_true.sum(axis=0) > 0.85).all() and (
        true_positives / y_pred.sum(axis=0) > 0.9
    ).all()


def test_bpe_round_trip(spark, tables, rows):
    token_ids = library_encoding().encode_ordinary_batch([text for _, text in rows])
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for (doc_id, text), ids in zip(rows, token_ids, strict=True)
    ]
    assert to_sorted_tuples(jobs.bpe_round_trip(spark, tables)) == expected


def test_shards_are_complete_and_balanced(spark, tables, rows):
    actual = to_sorted_tuples(
        jobs.slot_sharding(spark, tables),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    shard_sizes = Counter()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in rows
    ]
    assert [row[:3] for row in actual] == expected
    for _, size, _, shard, _ in actual:
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())
    counts = Counter(row[3] for row in actual)
    assert sorted(row[3:] for row in actual) == [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]


def test_cli_writes_output(spark, tables, rows, tmp_path):
    main(["slot_sharding", tables, "--output", f"{tmp_path}/result"], spark)
    assert pq.read_table(f"{tmp_path}/result").num_rows == len(rows)


def test_all_jobs_handle_null_inputs(spark, tmp_path):
    documents(spark, [(1, None), (None, None)], partitions=1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    schemas = {
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, quality int, toxic int",
        "embeddings": "vec_id long, embedding array<float>",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([{}], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: to_sorted_tuples(job(spark.newSession(), str(tmp_path))),
            jobs.JOBS,
        )
    for job, actual in zip(jobs.JOBS, results, strict=True):
        assert [row[0] for row in actual] == (
            [] if job is jobs.embedding_neighbours else [None, 1]
        ), job.__name__
