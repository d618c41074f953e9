"""Entity configuration shared by all lakehouse layers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from varve.functions.columns import Schema, as_column
from varve.functions.parsing import parse_field, parse_flag, parse_utc_seconds
from varve.operators.merge import MergeRule
from varve.quality.rules import Suite

LOAD_TIME = "load_time"
UPDATE_TIME = "update_time"
_TYPE_PARSERS = {"boolean": parse_flag, "timestamp": parse_utc_seconds}


@dataclass(frozen=True)
class DerivedColumn:
    """A fact column computed from the clean row by an SQL expression."""

    data_type: str
    sql: str


@dataclass(frozen=True)
class Entity:
    """Lakehouse configuration for one entity, defined in code or loaded from JSON.

    Attributes:
        name: Prefix for stream names. ``<name>_raw`` identifies the raw table in suites and quarantine records.
        source_schema: Schema of the source data. The raw table adds ``load_time``.
        suite: Initial data quality rules for the batch validator.
        key: Primary key columns of the clean and fact tables.
        event_time: Column used to select the latest row per key.
        tie_breakers: Raw columns, or SQL expressions over them, that break event time ties. The highest value wins.
        merge_rule: Determines when a row in the clean table is updated.
        casts: Target types in the clean table for string source columns.
        raw_only: Columns excluded from the clean table.
        derived: Computed columns added to the fact table.
        fact_columns: Columns of the fact table. If empty, all clean and derived columns are used.
        mirror: Whether deletes and rollbacks propagate to the fact table. If false, it keeps the latest row ever seen.
        dimensions: Mapping from dimension table name to its source column.
    """

    name: str
    source_schema: Schema
    suite: Suite
    key: Sequence[str]
    event_time: str
    tie_breakers: Sequence[str]
    merge_rule: MergeRule
    casts: Schema = field(default_factory=dict)
    raw_only: Sequence[str] = ()
    derived: Mapping[str, DerivedColumn] = field(default_factory=dict)
    fact_columns: Sequence[str] = ()
    mirror: bool = False
    dimensions: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Entity:
        """Parse an entity from a JSON object keyed by attribute name."""
        settings = json.loads(text)
        nested = {
            "suite": Suite.from_json(settings["suite"]),
            "merge_rule": MergeRule(**settings["merge_rule"]),
            "derived": {
                name: DerivedColumn(**column)
                for name, column in settings.get("derived", {}).items()
            },
        }
        return cls(**{**settings, **nested})

    def with_columns(self, schema: Schema) -> Entity:
        """Return a copy with any new columns from ``schema``, which pass through to the fact table unchanged."""
        added = {
            name: data_type
            for name, data_type in schema.items()
            if name not in self.raw_schema
        }
        fact_columns = [*self.fact_columns, *added] if self.fact_columns else ()
        return replace(
            self,
            source_schema={**self.source_schema, **added},
            fact_columns=fact_columns,
        )

    @property
    def raw_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def order(self) -> list[Column]:
        """Ordering columns for deduplication. The latest raw row per key has the highest values."""
        sort_keys = [self.event_time, *self.tie_breakers]
        return [
            as_column(sort_key) if sort_key in self.raw_schema else expr(sort_key)
            for sort_key in sort_keys
        ]

    @property
    def raw_schema(self) -> Schema:
        return {**self.source_schema, LOAD_TIME: "timestamp"}

    @property
    def clean_schema(self) -> Schema:
        typed_schema = {**self.raw_schema, **self.casts, UPDATE_TIME: "timestamp"}
        return {
            name: data_type
            for name, data_type in typed_schema.items()
            if name not in self.raw_only
        }

    @property
    def fact_schema(self) -> Schema:
        available = {
            **self.clean_schema,
            **{name: column.data_type for name, column in self.derived.items()},
        }
        return {
            name: available[name]
            for name in [*(self.fact_columns or available), UPDATE_TIME]
        }

    def typed_columns(self) -> dict[str, Column]:
        """Return a parsing expression for each column in ``casts``. Invalid values become null."""
        return {
            name: (
                _TYPE_PARSERS[data_type](name)
                if data_type in _TYPE_PARSERS
                else parse_field(name, data_type)
            )
            for name, data_type in self.casts.items()
        }

    def derived_columns(self) -> dict[str, Column]:
        return {
            name: expr(column.sql).cast(column.data_type)
            for name, column in self.derived.items()
        }
