"""Suggest a validation suite by profiling a table."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, sort_array, struct, when, xxhash64

from varve.analytics.sketches import (
    frequent_items_sketch,
    merge_group_key,
    most_frequent_items,
)
from varve.functions.columns import as_column, is_numeric, alias_columns
from varve.functions.strftime import matches_strftime
from varve.quality.rules import (
    BETWEEN,
    COLUMNS_MATCH,
    IN_SET,
    NOT_NULL,
    TIME_FORMAT,
    Rule,
    Suite,
)

TOLERANCE = 0.03
MAX_SET_SIZE = 10
TIME_FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d")
# Values clustered just below one of these bounds are assumed to be ratios or percentages.
CANDIDATE_UPPER_BOUNDS = (1.0, 100.0)
_COUNTERS_PER_VALUE = 100


def suggest_suite(
    df: DataFrame, tolerance: float = TOLERANCE, max_set_size: int = MAX_SET_SIZE
) -> Suite:
    """Suggest rules for manual review, allowing a ``tolerance`` fraction of rows to violate them.

    A string column gets an ``IN_SET`` rule if at most ``max_set_size`` values, of any length, cover it. The first pass
    computes per-column counts and a sketch of value hashes; the second resolves the selected hashes to their values.
    """
    schema = dict(df.dtypes)
    partial_aggs = alias_columns(
        {name: _column_stats(name, schema[name], max_set_size) for name in schema}
    )
    partial_df = (
        df.withColumn("_group", merge_group_key()).groupBy("_group").agg(*partial_aggs)
    )
    final_aggs = {
        name: _merged(name, partial_df.schema[name].dataType.names, max_set_size)
        for name in schema
    }
    # Group by a constant so that an empty table produces no profile row.
    profile = partial_df.groupBy(lit(True)).agg(*alias_columns(final_aggs)).first()
    rules = (
        [
            rule
            for name in schema
            for rule in _suggest_column_rules(name, profile[name], tolerance)
        ]
        if profile
        else []
    )
    return Suite(
        [Rule(COLUMNS_MATCH, value_set=list(schema)), *_resolve_value_hashes(rules, df)]
    )


def _column_stats(name: str, data_type: str, max_set_size: int) -> Column:
    value = as_column(name)
    metrics = {"rows": F.count("*"), "present": F.count(value)}
    if data_type == "string":
        starts_with_digit = F.ascii(value).between(ord("0"), ord("9"))
        for i, time_format in enumerate(TIME_FORMATS):
            metrics[f"times_{i}"] = _count_if(
                starts_with_digit & matches_strftime(value, time_format)
            )
        value_hash = when(value.isNotNull(), xxhash64(value))
        metrics["frequent"] = frequent_items_sketch(
            value_hash, _COUNTERS_PER_VALUE * (max_set_size + 1)
        )
    elif is_numeric(data_type):
        metrics["negative"] = _count_if(value < 0)
        for i, bound in enumerate(CANDIDATE_UPPER_BOUNDS):
            metrics[f"above_{i}"] = _count_if(value > bound)
            metrics[f"just_below_{i}"] = _count_if(value.between(0.9 * bound, bound))
    return struct(*alias_columns(metrics))


def _merged(name: str, metric_names: list[str], max_set_size: int) -> Column:
    totals = {metric: F.sum(as_column(name)[metric]) for metric in metric_names}
    if "frequent" in metric_names:
        size_with_null = max_set_size + 1
        top_items = most_frequent_items(
            as_column(name)["frequent"],
            size_with_null,
            _COUNTERS_PER_VALUE * size_with_null,
        )
        totals["frequent"] = F.slice(
            F.filter(top_items, lambda entry: entry["item"].isNotNull()),
            1,
            max_set_size,
        )
    return struct(*alias_columns(totals))


def _resolve_value_hashes(rules: list[Rule], df: DataFrame) -> list[Rule]:
    """Replace the hashes in ``IN_SET`` rules with the original column values."""
    hashes = {
        rule.column_name: rule.value_set for rule in rules if rule.rule_type == IN_SET
    }
    if not hashes:
        return rules
    matches = {
        name: when(xxhash64(as_column(name)).isin(hashes[name]), as_column(name))
        for name in hashes
    }
    values = df.agg(
        *alias_columns(
            {name: sort_array(collect_set(value)) for name, value in matches.items()}
        )
    ).first()
    return [
        (
            replace(rule, value_set=values[rule.column_name])
            if rule.rule_type == IN_SET
            else rule
        )
        for rule in rules
    ]


def _count_if(condition: Column) -> Column:
    # With F.count_if, codegen would put every column's conditions in one method, too large for the JVM to compile.
    return F.count(when(condition, True))


def _suggest_column_rules(name: str, stats: Row, tolerance: float) -> Iterator[Rule]:
    if not stats.present:
        return
    if stats.present >= (1 - tolerance) * stats.rows:
        yield Rule(NOT_NULL, name)
    max_violations = tolerance * stats.present
    if "frequent" in stats and (
        rule := _suggest_text_rule(name, stats, max_violations)
    ):
        yield rule
    if "negative" in stats and stats.negative <= max_violations:
        candidates = (
            (bound, stats[f"above_{i}"], stats[f"just_below_{i}"])
            for i, bound in enumerate(CANDIDATE_UPPER_BOUNDS)
        )
        upper_bound = next(
            (
                bound
                for bound, above, just_below in candidates
                if above <= max_violations < just_below
            ),
            None,
        )
        yield Rule(BETWEEN, name, min_value=0.0, max_value=upper_bound)


def _suggest_text_rule(name: str, stats: Row, max_violations: float) -> Rule | None:
    min_matches = stats.present - max_violations
    for i, time_format in enumerate(TIME_FORMATS):
        if stats[f"times_{i}"] >= min_matches:
            return Rule(TIME_FORMAT, name, time_format=time_format)
    for size, cumulative_count in enumerate(
        accumulate(count for _, count in stats.frequent), 1
    ):
        if cumulative_count >= min_matches:
            return Rule(
                IN_SET,
                name,
                value_set=[value_hash for value_hash, _ in stats.frequent[:size]],
            )
    return None
