"""Test shared operator utilities: salted joins and model serialization for workers without this package."""

import pickle
import subprocess
import sys

from pyspark.sql.functions import count, spark_partition_id

from tests.llm.corpora import documents
from varve.llm import language
from varve.llm.bpe import Vocabulary
from varve.llm.frames import _CloudpickleWrapper, salted_join, materialize
from varve.llm.jobs import TOKENIZER_FILE, tokenizer_file
from varve.llm.token_files import CachedTokenizer
from varve.runtime.session import default_settings


def test_salted_join_balances_skewed_key_across_partitions(
    spark, folder, without_broadcasts
):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup = materialize(df.groupBy("key").agg(count("*").alias("uses")), folder).rows
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        by_partition = salted_join(df, lookup, ["key"]).groupBy(spark_partition_id())
        sizes = [row["count"] for row in by_partition.count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 1.25 * 30_000 / len(sizes)


def test_models_unpickle_without_package_installed(tmp_path):
    byte_vocabulary = Vocabulary({bytes([byte]): byte for byte in range(256)})
    models = (
        language._FeatureExtractor(),
        byte_vocabulary,
        CachedTokenizer(tokenizer_file(TOKENIZER_FILE)),
    )
    command = [
        sys.executable,
        "-c",
        "import pickle, sys; sys.modules['varve'] = None; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command,
        input=pickle.dumps(_CloudpickleWrapper(models)),
        cwd=tmp_path,
        check=True,
    )


def test_filter_on_udf_column_evaluates_udf_once(spark, capsys):
    docs = documents(spark, [(1, "words", "xx")])
    model = language.train_language_model(docs)
    language.identify_languages(docs, model).where(
        language.is_identified(model)
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
