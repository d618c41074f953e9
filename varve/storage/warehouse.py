"""Read and write tables by name."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from varve.runtime.paths import SharedPath
from varve.storage.versioned import VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """A folder with one versioned table in each subfolder."""

    folder: SharedPath

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: Literal["append", "overwrite"] = "append",
        add_columns: bool = False,
    ) -> None:
        """Create or append to the table, or overwrite its data and schema. A failed write raises and changes nothing.

        An append rejects columns that are not in the table, unless ``add_columns`` enables schema evolution.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(f"unknown write mode {mode!r}")
        table = VersionedTable(self.folder / name)
        if mode == "overwrite" or table.latest_version() is None:
            table.overwrite(df)
        elif not add_columns and (
            extra_columns := sorted(set(df.columns) - set(table.schema))
        ):
            raise ValueError(f"the table {name} has no columns {extra_columns}")
        else:
            VersionedTable(table.folder, dict(df.dtypes)).append(df)

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table's current rows, unaffected by later writes."""
        return VersionedTable(self.folder / name).rows()
