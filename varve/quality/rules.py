"""Declarative validation rules and their translation into column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnan, lit, when

from varve.functions.columns import Schema, any_of, as_column, is_numeric
from varve.functions.strftime import matches_strftime

# Rule type names used in suite files and quarantine messages.
COLUMNS_MATCH = "expect_table_columns_to_match_set"
NOT_NULL = "expect_column_values_to_not_be_null"
TIME_FORMAT = "expect_column_values_to_match_strftime_format"
IN_SET = "expect_column_values_to_be_in_set"
BETWEEN = "expect_column_values_to_be_between"

MESSAGE_SEPARATOR = "; "


class InapplicableRuleError(ValueError):
    """Raised when a rule cannot be applied to a table, as opposed to rows failing validation."""


@dataclass(frozen=True)
class Rule:
    """A validation rule. Arguments unused by the rule type are ``None``; nulls only violate ``NOT_NULL``.

    If ``exact_match`` is false, ``COLUMNS_MATCH`` allows extra columns in addition to the expected ones.
    """

    rule_type: str
    column_name: str | None = None
    value_set: Sequence[str | None] | None = None
    min_value: float | None = None
    max_value: float | None = None
    time_format: str | None = None
    exact_match: bool = True

    @property
    def is_table_level(self) -> bool:
        return self.rule_type == COLUMNS_MATCH

    @property
    def message(self) -> str:
        """The message that identifies this rule in quarantine records."""
        return f"[{self.column_name}] {self.rule_type}"

    @property
    def allowed(self) -> list[str]:
        """The allowed values, or the expected column names."""
        if self.value_set is None:
            raise InapplicableRuleError(f"{self.message} needs a value set")
        return [value for value in self.value_set if value is not None]

    def accepts_columns(self, column_names: set[str]) -> bool:
        """Return whether the column names satisfy this table-level rule."""
        return (
            set(self.allowed) == column_names
            if self.exact_match
            else set(self.allowed) <= column_names
        )

    def broken(self, schema: Schema) -> Column:
        """Return a non-null boolean column flagging rows that violate the rule. Column names must match exactly."""
        if self.column_name not in schema:
            raise InapplicableRuleError(f"{self.message} names no column of the table")
        value = as_column(self.column_name)
        data_type = schema[self.column_name]
        if self.rule_type == NOT_NULL:
            return value.isNull()
        if self.rule_type == IN_SET and data_type == "string":
            return value.isNotNull() & ~value.isin(self.allowed)
        if self.rule_type == BETWEEN and is_numeric(data_type):
            return any_of(
                [isnan(value), value < lit(self.min_value), value > lit(self.max_value)]
            )
        if (
            self.rule_type == TIME_FORMAT
            and data_type == "string"
            and self.time_format is not None
        ):
            try:
                return value.isNotNull() & ~matches_strftime(value, self.time_format)
            except ValueError as error:
                raise InapplicableRuleError(f"{self.message}: {error}") from error
        raise InapplicableRuleError(
            f"{self.message} is unknown, lacks an argument or does not suit a column of {data_type}"
        )

    def to_json(self) -> dict[str, Any]:
        kwargs = {
            "column": self.column_name,
            "column_set" if self.is_table_level else "value_set": self.value_set,
            "min_value": self.min_value,
            "max_value": self.max_value,
            "strftime_format": self.time_format,
            "exact_match": None if self.exact_match else False,
        }
        non_null_kwargs = {
            name: value for name, value in kwargs.items() if value is not None
        }
        return {"type": self.rule_type, "kwargs": non_null_kwargs}

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> Rule:
        """Parse a suite file entry. Unknown arguments are rejected, as ignoring them would change validation results."""
        kwargs = dict(entry.get("kwargs", {}))
        bounds = {name: kwargs.pop(name, None) for name in ("min_value", "max_value")}
        rule = cls(
            rule_type=entry["type"],
            column_name=kwargs.pop("column", None),
            value_set=kwargs.pop("value_set", kwargs.pop("column_set", None)),
            time_format=kwargs.pop("strftime_format", None),
            exact_match=kwargs.pop("exact_match", None) is not False,
            **{
                name: float(bound)
                for name, bound in bounds.items()
                if bound is not None
            },
        )
        if kwargs:
            raise InapplicableRuleError(
                f"{rule.message} has the unknown arguments {sorted(kwargs)}"
            )
        return rule


@dataclass(frozen=True)
class Suite:
    """An ordered collection of validation rules for one table."""

    rules: Sequence[Rule]

    def accepts_columns(self, column_names: Iterable[str]) -> bool:
        """Return whether the set of column names satisfies every table-level rule."""
        actual_columns = set(column_names)
        return all(
            rule.accepts_columns(actual_columns)
            for rule in self.rules
            if rule.is_table_level
        )

    def broken(self, schema: Schema, column_name: str | None = None) -> Column:
        """Flag rows that violate any row-level rule, optionally limited to the rules on ``column_name``."""
        return any_of(
            rule.broken(schema)
            for rule in self._row_rules()
            if column_name in (None, rule.column_name)
        )

    def reasons(self, schema: Schema) -> Column:
        """Concatenate each row's violation messages in suite order. Valid rows get an empty string."""
        messages = [
            when(rule.broken(schema), rule.message) for rule in self._row_rules()
        ]
        return concat_ws(MESSAGE_SEPARATOR, *messages)

    def to_json(self) -> dict[str, Any]:
        return {"expectations": [rule.to_json() for rule in self.rules]}

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> Suite:
        return cls([Rule.from_json(entry) for entry in document["expectations"]])

    def _row_rules(self) -> list[Rule]:
        return [rule for rule in self.rules if not rule.is_table_level]
