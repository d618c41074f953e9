"""Lakehouse setup and teardown for a given base path and database."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from varve.entity import Entity
from varve.functions.columns import quoted
from varve.lakehouse import Lakehouse
from varve.runtime.paths import SharedPath, require_atomic_renames
from varve.storage.catalog import (
    register,
    register_parquet_table,
    sql_string_literal,
    unregister,
    unregister_parquet_table,
)

_CORE_TABLES = ("raw", "quarantine", "clean", "fact")


@dataclass(frozen=True)
class Installation:
    """A lakehouse registered in the catalog. The ``CURRENT`` file in the base path points to its folder.

    Each installation uses a new folder, so a reset never depends on deleting existing data.
    """

    base: SharedPath
    database: str
    entity: Entity

    def open(self, **validator_options: Any) -> Lakehouse:
        """Open the lakehouse under the base path. Raise if it is missing or belongs to another entity."""
        folder = self._folder()
        if folder is None:
            raise FileNotFoundError(f"nothing is set up at {self.base}")
        if (installed_entity := folder.name.rpartition("-")[0]) != self.entity.name:
            raise ValueError(
                f"{self.base} holds {installed_entity}, not {self.entity.name}"
            )
        return Lakehouse(folder, self.entity, **validator_options)

    def set_up(self) -> Lakehouse:
        """Create the database and register all tables. Rerunning preserves data and exposes new versions."""
        require_atomic_renames(self.base)
        if self._folder() is None:
            self._pointer.write_text(self.base.new_folder(self.entity.name).name)
        lakehouse = self.open()
        if not self._owns_database():
            self.base.spark.sql(
                f"CREATE DATABASE {quoted(self.database)} COMMENT {sql_string_literal(self._signature)} "
                f"LOCATION {sql_string_literal(lakehouse.folder / 'database')}"
            )
        for name, table in lakehouse.tables.items():
            register(self.database, name, table, change_feed=table is lakehouse.clean)
        self.register_edition()
        return lakehouse

    def register_edition(self) -> None:
        """Register each table in the latest star schema snapshot, if any, as ``published_<table>``."""
        # Register the fact table last so it never references a member missing from the registered dimensions.
        for name, folder in sorted(
            self.open().editions.tables().items(), key=lambda table: table[0] == "fact"
        ):
            register_parquet_table(self.database, f"published_{name}", folder)

    def verify(self) -> None:
        """Raise ``LookupError`` if any table is missing from the catalog."""
        catalog = self.base.spark.catalog
        if missing := [
            name
            for name in self._table_names
            if not catalog.tableExists(self.qualified(name))
        ]:
            raise LookupError(
                f"the database {self.database} lacks the tables {missing}"
            )

    def tear_down(self) -> SharedPath | None:
        """Drop this installation's tables and database, and clear the pointer to its data and checkpoints.

        The folder is deleted if this process created it. Otherwise it is returned for its owner to delete. If the
        database contains unrelated tables, it is not dropped and an error is raised.
        """
        spark = self.base.spark
        if self._owns_database():
            for name in self._table_names:
                unregister(spark, self.database, name)
                unregister_parquet_table(spark, self.database, f"published_{name}")
            spark.sql(f"DROP DATABASE {quoted(self.database)} RESTRICT")
        folder = self._folder()
        if folder is None:
            return None
        self._pointer.write_text("")
        return None if folder.discard() else folder

    def qualified(self, table_name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(table_name)}"

    @property
    def _table_names(self) -> list[str]:
        return [*_CORE_TABLES, *self.entity.dimensions]

    @property
    def _pointer(self) -> SharedPath:
        return self.base / "CURRENT"

    @property
    def _signature(self) -> str:
        return f"lakehouse at {self.base}"

    def _folder(self) -> SharedPath | None:
        name = self._pointer.read_text() if self._pointer.exists() else ""
        return self.base / name if name else None

    def _owns_database(self) -> bool:
        catalog = self.base.spark.catalog
        name = quoted(self.database)
        return (
            catalog.databaseExists(name)
            and catalog.getDatabase(name).description == self._signature
        )
