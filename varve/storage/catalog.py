"""Register stored tables in the Spark SQL catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from varve.functions.columns import Schema, to_ddl, quoted
from varve.operators.changes import CHANGE_TYPE, DELETE, INSERT, POST_IMAGE, VERSION
from varve.runtime.paths import SharedPath
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import VersionedTable


def sql_string_literal(value: object) -> str:
    """Quote and escape a value as an SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(
    database: str,
    name: str,
    table: VersionedTable | KeyedTable,
    change_feed: bool = False,
) -> None:
    """Register the current rows as the view ``<name>``, over the external tables ``<name>_log`` and ``<name>_base``.

    No data is modified. SQL only sees the versions and columns committed so far, so register again after a load. With
    ``change_feed``, the view ``<name>_changes`` exposes inserts, deletes and the pre- and post-image of each update.
    """
    log = table.log if isinstance(table, KeyedTable) else table
    run_sql = log.spark.sql
    log_table = _qualified_name(database, f"{name}_log")
    base_table = _qualified_name(database, f"{name}_base")
    schema = {**log.schema, VERSION: "bigint"}
    _ensure_external_table(
        log_table, schema, log.log_folder.ensure_folder(), f"PARTITIONED BY ({VERSION})"
    )
    if log.versions():
        run_sql(f"ALTER TABLE {log_table} RECOVER PARTITIONS")
    source_sql = f"SELECT * FROM {log_table}"
    # Read the horizon first: if a compaction commits in between, the view overlaps the base instead of leaving a gap.
    if (horizon := log.horizon()) is not None:
        base_folder = log.base_folder()
        _ensure_external_table(
            base_table, schema, base_folder, "OPTIONS (recursiveFileLookup true)"
        )
        run_sql(
            f"ALTER TABLE {base_table} SET LOCATION {sql_string_literal(base_folder)}"
        )
        source_sql += (
            f" WHERE {VERSION} > {horizon} UNION ALL SELECT * FROM {base_table}"
        )
    _create_or_alter_view(
        log.spark, _qualified_name(database, name), _current_rows_sql(table, source_sql)
    )
    if change_feed:
        _create_or_alter_view(
            log.spark, _qualified_name(database, f"{name}_changes"), source_sql
        )


def register_parquet_table(database: str, name: str, folder: SharedPath) -> None:
    """Point an external table at a fully written Parquet folder. Running queries keep reading the old location."""
    table_name = _qualified_name(database, name)
    _ensure_external_table(
        table_name, dict(folder.spark.read.parquet(str(folder)).dtypes), folder
    )
    folder.spark.sql(
        f"ALTER TABLE {table_name} SET LOCATION {sql_string_literal(folder)}"
    )


def unregister_parquet_table(spark: SparkSession, database: str, name: str) -> None:
    """Drop the table created by :func:`register_parquet_table`, keeping the data files."""
    _drop_if_external(spark, _qualified_name(database, name))


def unregister(spark: SparkSession, database: str, name: str) -> None:
    """Drop the views and tables created by :func:`register`, keeping the data files."""
    for view_name in (name, f"{name}_changes"):
        spark.sql(f"DROP VIEW IF EXISTS {_qualified_name(database, view_name)}")
    for table_name in (f"{name}_log", f"{name}_base"):
        _drop_if_external(spark, _qualified_name(database, table_name))


def _drop_if_external(spark: SparkSession, name: str) -> None:
    """Drop the table only if it is external. A managed table is not ours, and dropping it would delete its files."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")


def _ensure_external_table(
    name: str, schema: Schema, folder: SharedPath, extra_clauses: str = ""
) -> None:
    """Create the external table if missing. Readers may be using it, so recreate it only if its schema changed."""
    spark = folder.spark
    if spark.catalog.tableExists(name) and spark.table(name).dtypes != list(
        schema.items()
    ):
        _drop_if_external(spark, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(schema)}) USING parquet {extra_clauses} LOCATION {sql_string_literal(folder)}"
    )


def _create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    # CREATE OR REPLACE would briefly make the view unavailable to readers.
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _qualified_name(database: str, name: str) -> str:
    return f"{quoted(database)}.{quoted(name)}"


def _current_rows_sql(table: VersionedTable | KeyedTable, source_sql: str) -> str:
    if isinstance(table, VersionedTable):
        return f"SELECT * EXCEPT ({VERSION}) FROM ({source_sql})"
    # The three change types apply in alphabetical order within a version.
    order_by = ", ".join(
        f"{quoted(name)} DESC NULLS LAST"
        for name in [*table.precedence, VERSION, CHANGE_TYPE]
    )
    partition_by = ", ".join(map(quoted, table.key))
    return f"""
        SELECT {", ".join(map(quoted, table.columns))}
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS _position
            FROM ({source_sql})
            WHERE {CHANGE_TYPE} IN ('{DELETE}', '{INSERT}', '{POST_IMAGE}')
        )
        WHERE _position = 1 AND {CHANGE_TYPE} != '{DELETE}'
    """
