"""Skew-tolerant joins against a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from varve.functions.columns import as_column, is_in_integers, quoted
from varve.runtime.caching import cached
from varve.runtime.scratch import MaterializedResult
from varve.runtime.tasks import CHUNK_ROWS

BROADCAST_LIMIT_SETTING = "spark.varve.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
MAX_HOT_KEYS = 1000
NUM_SALTS = 512
_BYTES_PER_HASH = 16


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether the measured, uncompressed size in bytes is within the broadcast limit."""
    return size <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def detect_hot_keys(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching the ``MAX_HOT_KEYS`` most frequent keys that have more than ``NUM_SALTS`` rows.

    Keys are counted eagerly, in one pass over the key column. Any other key has under a thousandth of the rows, or at
    most ``NUM_SALTS`` of them.
    """
    key_hash = f"xxhash64({quoted(key)})"
    hot_keys = rows.groupBy(expr(key_hash)).count().where(col("count") > NUM_SALTS)
    return is_in_integers(
        key_hash,
        [
            row[0]
            for row in hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
        ],
    )


@dataclass(frozen=True)
class LookupJoin:
    """Join strategy for a lookup table: a broadcast join if it is small, else a shuffle join with ``hot`` keys salted.

    Every broadcast passes through the driver. To join the same rows in many iterations, use :func:`repeated_join`.
    """

    key: str
    hot: Column | None

    @classmethod
    def plan(cls, rows: DataFrame, key: str, lookup_size: int) -> LookupJoin:
        return cls(
            key,
            (
                None
                if fits_broadcast(rows.sparkSession, lookup_size)
                else detect_hot_keys(rows, key)
            ),
        )

    def __call__(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        drop_copies: bool = False,
    ) -> DataFrame:
        """Apply an inner, left, semi or anti join. Salts are hashes of row values, so they are stable across retries.

        Exact duplicates share a salt. If they do not affect the result, set ``drop_copies`` to deduplicate before a
        shuffle join.
        """
        if self.hot is None:
            return rows.join(broadcast(lookup), self.key, how)
        rows = rows.distinct() if drop_copies else rows
        return (
            _add_salt(rows, self.hot)
            .join(_explode_salts(lookup, self.hot), [self.key, "_salt"], how)
            .drop("_salt")
        )


def _salt_count(is_hot: Column) -> Column:
    return when(is_hot, NUM_SALTS).otherwise(1)


def _add_salt(rows: DataFrame, is_hot: Column) -> DataFrame:
    hashable_cols = [
        as_column(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return rows.withColumn("_salt", pmod(F.hash(*hashable_cols), _salt_count(is_hot)))


def _explode_salts(lookup: DataFrame, is_hot: Column) -> DataFrame:
    return lookup.withColumn(
        "_salt", explode(sequence(lit(0), _salt_count(is_hot) - 1))
    )


def lookup_join(
    rows: DataFrame,
    lookup: MaterializedResult,
    key: str,
    how: str = "inner",
    drop_copies: bool = False,
) -> DataFrame:
    """Plan and apply a :class:`LookupJoin` against a materialized table with one row per key."""
    return LookupJoin.plan(rows, key, lookup.size)(rows, lookup.rows, how, drop_copies)


@contextmanager
def repeated_join(
    rows: MaterializedResult, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function, reusable within the context, that inner-joins the rows to a lookup table without broadcasting.

    The rows are partitioned once, with hot keys salted, and cached, so each join shuffles only its lookup table.
    """
    is_hot = detect_hot_keys(rows.rows, key)
    num_partitions = max(
        rows.rows.sparkSession.sparkContext.defaultParallelism,
        rows.count // CHUNK_ROWS + 1,
    )
    with cached(
        _add_salt(rows.rows, is_hot).repartition(num_partitions, key, "_salt")
    ) as partitioned:
        # Spark only reuses the partitioning of a cached DataFrame once it is fully materialized.
        partitioned.count()
        yield lambda lookup: partitioned.join(
            _explode_salts(lookup, is_hot).hint("shuffle_hash"), [key, "_salt"]
        ).drop("_salt")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], key_count: int
) -> DataFrame:
    """Return a superset of the rows whose key is in ``keys_df``, so that a small batch does not shuffle a large table.

    The keys are broadcast as 64-bit hashes, so the broadcast size depends only on their count. If it exceeds the
    limit, nothing is filtered and the caller's own shuffle does the matching.
    """
    if not fits_broadcast(rows.sparkSession, key_count * _BYTES_PER_HASH):
        return rows
    key_hash = xxhash64(*map(as_column, key))
    return rows.join(
        broadcast(keys_df.select(key_hash.alias("_wanted"))),
        key_hash == col("_wanted"),
        "left_semi",
    )
