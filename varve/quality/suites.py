"""Store rule suites as JSON files so that rules can change without a new release."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from urllib.parse import quote, unquote, unquote_plus

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    format_string,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    url_decode,
    url_encode,
    when,
)

from varve.quality.rules import COLUMNS_MATCH, Rule, Suite
from varve.runtime.paths import SharedPath

RULE_SCHEMA = {
    "rule_type": "string",
    "column_name": "string",
    "value_set": "array<string>",
    "min_value": "double",
    "max_value": "double",
    "time_format": "string",
}
_SUITE_JSON_SCHEMA = """expectations array<struct<type: string, kwargs: struct<
    column: string, column_set: array<string>, value_set: array<string>,
    min_value: double, max_value: double, strftime_format: string
>>>"""


def suite_name(table_name: str) -> str:
    """Return the name the quality gate uses to look up a table's suite."""
    return f"{table_name}_suite"


def rule_from_row(row: Row) -> Rule:
    return Rule(**{name: row[name] for name in RULE_SCHEMA})


@dataclass(frozen=True)
class SuiteStore:
    """A directory with one JSON file per suite."""

    folder: SharedPath

    def names(self) -> list[str]:
        return [
            unquote(name.removesuffix(".json"))
            for name in self.folder.names()
            if name.endswith(".json")
        ]

    def save(self, name: str, suite: Suite) -> None:
        """Save the suite, overwriting any existing suite with the same name."""
        self._file(name).write_text(
            json.dumps({"name": name, **suite.to_json()}, indent=2)
        )

    def load(self, name: str) -> Suite:
        """Load a suite by name, raising ``FileNotFoundError`` if it does not exist."""
        path = self._file(name)
        if not path.exists():
            raise FileNotFoundError(f"there is no suite {name} in {self.folder}")
        return Suite.from_json(json.loads(path.read_text()))

    def load_all(self) -> dict[str, Suite]:
        return {name: self.load(name) for name in self.names()}

    def rules(self) -> DataFrame:
        """Return all stored rules with their ``suite_name`` and 1-based ``position`` in the suite."""
        reader = self.folder.spark.read.schema(_SUITE_JSON_SCHEMA).options(
            multiLine=True, mode="FAILFAST"
        )
        suites_df = reader.json(
            str(self.folder.ensure_folder()), pathGlobFilter="*.json"
        )
        # Spark URI-encodes the already encoded file name, so it must be decoded twice.
        encoded_name = replace(
            regexp_replace("_metadata.file_name", r"\.json\z", ""),
            lit("+"),
            lit("%252B"),
        )
        rules_df = suites_df.select(
            url_decode(url_decode(encoded_name)).alias("name"),
            posexplode("expectations"),
        )
        return rules_df.select("name", "pos", "col.type", "col.kwargs.*").select(
            col("name").alias("suite_name"),
            (col("pos") + 1).alias("position"),
            col("type").alias("rule_type"),
            col("column").alias("column_name"),
            coalesce("value_set", "column_set").alias("value_set"),
            "min_value",
            "max_value",
            col("strftime_format").alias("time_format"),
        )

    def publish(self, rules_df: DataFrame) -> None:
        """Write one suite per table, deduplicating rules and keeping the first occurrence by ``rule_id``.

        Files are staged and then atomically renamed, so a quality gate never reads a partially written suite.
        """
        is_table_level = col("rule_type") == COLUMNS_MATCH
        kwargs = struct(
            col("column_name").alias("column"),
            when(is_table_level, col("value_set")).alias("column_set"),
            when(~is_table_level, col("value_set")).alias("value_set"),
            "min_value",
            "max_value",
            col("time_format").alias("strftime_format"),
        )
        entry = struct(col("rule_type").alias("type"), kwargs.alias("kwargs")).alias(
            "entry"
        )
        suites_df = (
            rules_df.groupBy("table_name", *RULE_SCHEMA)
            .agg(F.min("rule_id").alias("rule_id"))
            .groupBy(format_string(suite_name("%s"), "table_name").alias("name"))
            .agg(
                sort_array(collect_list(struct("rule_id", entry)))["entry"].alias(
                    "expectations"
                )
            )
        )
        with self.folder.temporary_folder("_drafts") as staging_dir:
            json_df = suites_df.select(
                url_encode("name").alias("suite"),
                to_json(struct("*"), {"pretty": "true"}),
            )
            json_df.write.mode("append").partitionBy("suite").text(str(staging_dir))
            for partition in (
                name for name in staging_dir.names() if name.startswith("suite=")
            ):
                (file,) = (staging_dir / partition).names()
                (staging_dir / partition / file).publish_over(
                    self._file(unquote_plus(unquote(partition.partition("=")[2])))
                )

    def _file(self, name: str) -> SharedPath:
        # Spark ignores files whose names start with a dot or an underscore.
        encoded_name = re.sub(
            r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe=" ")
        )
        return self.folder / f"{encoded_name}.json"
