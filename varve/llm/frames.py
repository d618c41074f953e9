"""Shared Spark helpers for corpus operators: document keys, materialization, salted joins and NumPy batch tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.functions.columns import as_column, is_in_integers
from varve.llm.arrays import lengths_to_bounds, batch_slices
from varve.llm.texts import Texts
from varve.runtime.paths import SharedPath
from varve.runtime.session import default_settings

DOC_KEY = ["doc", "text_hash"]
"""Composite document key for intermediate tables. Rows with the same id but different text are distinct documents."""

NULL_ID_SENTINEL = 2**63 - 1
"""The ``doc`` value for rows with a null id, chosen so that they sort last."""

CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 16
_SALT_BUCKETS = 256
_MAX_SALTED_KEYS = 1000
_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Limit batch size: tasks process small chunks anyway, and both the JVM and Python hold each batch in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * CHUNK_BYTES),
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Columns = Mapping[str, Any]
"""A mapping from column names to equal-length NumPy arrays, Arrow arrays or lists."""


def keyed(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``doc_id``, and ``text`` cast to binary."""
    doc, text_hash = doc_key_columns(docs)
    return docs.select(
        doc.alias("doc"),
        text_hash.alias("text_hash"),
        "doc_id",
        docs["text"].cast("binary"),
    )


def doc_key_columns(docs: DataFrame) -> list[Column]:
    """Return the column expressions that compute ``DOC_KEY``."""
    return [
        coalesce(docs["doc_id"].cast("bigint"), lit(NULL_ID_SENTINEL)),
        xxhash64(docs["text"]),
    ]


def join_on_doc_key(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to a table with one row per ``DOC_KEY``. Its non-key columns replace any with the same names."""
    docs = docs.drop(*(name for name in lookup.columns if name not in DOC_KEY))
    join_conditions = [
        key_col == lookup[name]
        for key_col, name in zip(doc_key_columns(docs), DOC_KEY, strict=True)
    ]
    return docs.join(lookup, join_conditions, how).drop(
        *(lookup[name] for name in DOC_KEY)
    )


def collect_sorted_structs(
    df: DataFrame, keys: Sequence[str], **struct_fields: Sequence[str]
) -> DataFrame:
    """Collect distinct structs into sorted arrays per key. Meant for positions in one text, which limits array size."""
    aggs = (
        sort_array(collect_set(struct(*fields))).alias(name)
        for name, fields in struct_fields.items()
    )
    return df.groupBy(*keys).agg(*aggs)


@dataclass(frozen=True)
class MaterializedResult:
    """An intermediate result written to shared storage."""

    rows: DataFrame
    count: int
    folder: SharedPath


def materialize(df: DataFrame, scratch: SharedPath) -> MaterializedResult:
    """Write ``df`` to Parquet and read it back so that it survives executor loss, and clean up its shuffle files."""
    folder = scratch.new_folder("step")
    observation = Observation()
    with default_settings(df.sparkSession, _STEP_SETTINGS):
        df.observe(observation, F.count("*").alias("count")).write.mode(
            "append"
        ).parquet(str(folder))
    return MaterializedResult(
        df.sparkSession.read.schema(df.schema).parquet(str(folder)),
        observation.get["count"],
        folder,
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per key, salting hot keys to spread them across tasks.

    The lookup's ``uses`` column gives the number of rows in ``df`` with each key.
    An unsalted key accounts for under 0.1% of the rows, and adaptive query execution can still split it.
    The salt is a hash of the row's values, so it is deterministic across task retries.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    frequent_keys = lookup.where(col("uses") > _SALT_BUCKETS)
    hot_key_hashes = (
        frequent_keys.orderBy(desc("uses"))
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(key_hash)
        .collect()
    )
    num_salts = when(
        is_in_integers(key_hash, [row[0] for row in hot_key_hashes]), _SALT_BUCKETS
    ).otherwise(1)
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "salt"]).drop("salt")


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object once per Python worker, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches, producing rows that match ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, schema) for columns in compute(batches)
        ),
        schema_ddl,
    )


def map_texts(
    df: DataFrame, compute: Callable[[Texts, pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Map each chunk of rows and its ``text`` column to any number of rows that match ``schema_ddl``."""
    return map_batches(
        df,
        lambda batches: (compute(*chunk) for chunk in split_batches(batches)),
        schema_ddl,
    )


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[[Texts, pa.RecordBatch], Columns],
    schema_ddl: str,
    inputs: Mapping[str, Column],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` using ``compute``. Only ``inputs`` are sent to Python."""
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            map(pa.RecordBatch.from_struct_array, structs), chunk_bytes
        ):
            yield _to_record_batch(compute(*chunk), arrow_schema).to_struct_array()

    result = arrow_udf(compute_batches, spark_schema)(
        struct(*(column.alias(name) for name, column in inputs.items()))
    )
    # Wrap the UDF in a generator (inline) so that it is evaluated once even if a downstream filter references it.
    return docs.select(
        *map(as_column, docs.drop(*spark_schema.names).columns), inline(array(result))
    )


def valid_utf8_text() -> dict[str, Column]:
    """Return the ``text`` input for character-based operators. Invalid UTF-8 becomes replacement characters."""
    return {"text": make_valid_utf8(col("text").cast("string"))}


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Split batches so that task memory scales with ``size`` bytes of ``text``, or the longest text if larger."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in batch_slices(
            lengths_to_bounds(lengths + _BYTES_PER_ROW), size
        ):
            yield Texts.of(batch["text"][row_slice]), batch[row_slice]
    # Release unused Arrow memory, since the Python worker is reused across tasks.
    pa.default_memory_pool().release_unused()


def take_doc_keys(batch: pa.RecordBatch, row_indices: Any) -> Columns:
    """Return the batch's ``DOC_KEY`` columns at the given row indices."""
    return {name: batch[name].take(row_indices) for name in DOC_KEY}


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)
