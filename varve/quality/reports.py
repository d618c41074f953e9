"""Reports for writing, checking and tuning data quality rules."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from varve.functions.columns import Schema, as_column
from varve.operators.ranking import top_per_key
from varve.operators.reshape import stack
from varve.quality.rules import Suite, InapplicableRuleError
from varve.quality.suites import rule_from_row
from varve.runtime.session import create_small_df

_OUTCOME_SCHEMA = {
    "rule_id": "bigint",
    "table_name": "string",
    "status": "string",
    "rows_checked": "bigint",
    "failing_rows": "bigint",
}


def evaluate_rules(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate each rule against its target table, scanning each table once for all of its rules.

    A rule that cannot be applied gets the status ``error`` and does not stop the others.
    """
    static_results = []
    checks: dict[str, dict[int, Column]] = defaultdict(dict)
    for row in rules_df.collect():
        rule = rule_from_row(row)
        try:
            if row.table_name not in tables:
                raise InapplicableRuleError(f"there is no table {row.table_name}")
            schema = dict(tables[row.table_name].dtypes)
            if rule.is_table_level:
                status = "passed" if Suite([rule]).accepts_columns(schema) else "failed"
                static_results.append({**row.asDict(), "status": status})
            else:
                checks[row.table_name][row.rule_id] = rule.broken(schema)
        except InapplicableRuleError:
            static_results.append({**row.asDict(), "status": "error"})
    result_dfs = [
        count_failures(tables[name], checks[name]).withColumn("table_name", lit(name))
        for name in checks
    ]
    return reduce(
        DataFrame.unionByName,
        result_dfs,
        create_small_df(rules_df.sparkSession, static_results, _OUTCOME_SCHEMA),
    )


def count_failures(
    df: DataFrame, failure_conditions: Mapping[int, Column]
) -> DataFrame:
    """Compute ``rows_checked``, ``failing_rows`` and ``status`` for each rule ID in a single scan."""
    results = [
        struct(
            lit(rule_id).cast("bigint").alias("rule_id"),
            count_if(condition).alias("failing_rows"),
        )
        for rule_id, condition in failure_conditions.items()
    ]
    return (
        df.agg(count("*").alias("rows_checked"), array(*results).alias("results"))
        .select(
            "rows_checked",
            inline(
                col("results").cast(
                    "array<struct<rule_id: bigint, failing_rows: bigint>>"
                )
            ),
        )
        .withColumn(
            "status", when(col("failing_rows") > 0, "failed").otherwise("passed")
        )
    )


def top_invalid_values(
    df: DataFrame, suite: Suite, columns: Sequence[str], id_column: str, top_n: int
) -> DataFrame:
    """Return each column's most frequent invalid values, with their share of its violations and an example row ID.

    Each column's total is included in the ranking as a null value that always sorts first, avoiding a second scan.
    """
    schema = dict(df.dtypes)
    invalid_values = {
        name: {"value": when(suite.broken(schema, name), as_column(name))}
        for name in columns
    }
    frequencies_df = (
        stack(df, [id_column], "column_name", invalid_values)
        .where(col("value").isNotNull())
        .groupingSets(
            [["column_name", "value"], ["column_name"]], "column_name", "value"
        )
        .agg(count("*").alias("row_count"), F.min(id_column).alias("example"))
    )
    return (
        top_per_key(
            frequencies_df,
            ["column_name"],
            [desc("row_count"), asc_nulls_first("value")],
            top_n + 1,
        )
        .select(
            "column_name",
            (col("rank") - 1).alias("rank"),
            "value",
            "row_count",
            (
                col("row_count")
                / F.max("row_count").over(Window.partitionBy("column_name"))
            ).alias("share"),
            col("example").alias(f"example_{id_column}"),
        )
        .where(col("value").isNotNull())
    )


def cast_losses(
    df: DataFrame, suite: Suite, cast_exprs: Mapping[str, Column], batch_column: str
) -> DataFrame:
    """Count failed casts and mismatches between validation and casting, per batch and column."""
    schema = dict(df.dtypes)
    flags_by_column = {
        name: {
            "present": as_column(name).isNotNull(),
            "typable": cast_expr.isNotNull(),
            "refused": suite.broken(schema, name),
        }
        for name, cast_expr in cast_exprs.items()
    }
    cast_failed = col("present") & ~col("typable")
    return (
        stack(df, [batch_column], "column_name", flags_by_column)
        .groupBy(batch_column, "column_name")
        .agg(
            count_if("present").alias("non_null"),
            count_if(cast_failed).alias("lost"),
            count_if(cast_failed & ~col("refused")).alias("lost_after_gate"),
            count_if(col("refused") & col("typable")).alias("refused_but_typable"),
        )
    )


def profile(df: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per column with exact counts, string lengths and the min, max and mean of finite numbers.

    Value frequencies for all columns are computed in one shuffle, and every statistic is derived from them.
    """
    frequencies_df = (
        stack(
            df,
            [],
            "column_name",
            {
                name: _profile_expressions(name, data_type)
                for name, data_type in schema.items()
            },
        )
        .groupBy("column_name", "text", "number", "other")
        .agg(count("*").alias("rows"))
    )
    all_columns_df = df.sparkSession.range(1).select(
        explode(lit(list(schema))).alias("column_name"),
        lit(0).cast("bigint").alias("rows"),
    )
    is_not_null = col("number").isNotNull() | coalesce("text", "other").isNotNull()
    finite_value = when(F.abs("number") < float("inf"), col("number"))
    return (
        frequencies_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(~is_not_null, col("rows"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(when(is_not_null, col("rows")).otherwise(0)).alias("top_count"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            (
                F.sum(finite_value * col("rows"))
                / F.sum(when(finite_value.isNotNull(), col("rows")))
            ).alias("mean_value"),
        )
    )


def _profile_expressions(name: str, data_type: str) -> dict[str, Column]:
    value = as_column(name)
    exprs = {"text": lit(None), "number": lit(None), "other": lit(None)}
    if data_type == "string":
        exprs["text"] = value
    elif data_type in ("tinyint", "smallint", "int", "float", "double"):
        exprs["number"] = value
    elif data_type == "bigint":
        exprs["number"] = exprs["other"] = value
    else:
        exprs["other"] = unix_micros(value) if data_type == "timestamp" else value
    return {
        category: expr.cast("double" if category == "number" else "string")
        for category, expr in exprs.items()
    }


def measure_drift(
    batches_df: DataFrame,
    baseline_df: DataFrame,
    batch_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute the total variation distance from the baseline and the number of new values, per batch and column.

    Both distributions sum to 1, so the distance equals the sum of the positive differences between batch and
    baseline shares. This needs only the batch's own values and avoids cross joining baseline values with batches.
    """
    value_exprs = {name: {"value": as_column(name)} for name in columns}
    batch_counts_df = (
        stack(batches_df, [batch_column], "column_name", value_exprs)
        .groupBy(batch_column, "column_name", "value")
        .count()
    )
    baseline_counts_df = (
        stack(baseline_df, [], "column_name", value_exprs)
        .groupBy("column_name", "value")
        .count()
    )
    baseline_counts_df = baseline_counts_df.toDF(
        "known_column", "known_value", "known_count"
    )
    batch_sizes_df = batch_counts_df.groupBy(batch_column, "column_name").agg(
        F.sum("count").alias("row_count")
    )
    join_condition = (col("column_name") == col("known_column")) & col(
        "value"
    ).eqNullSafe(col("known_value"))
    baseline_share = try_divide(
        coalesce("known_count", lit(0)), baseline_df.agg(count("*")).scalar()
    )
    share_diff = col("count") / col("row_count") - col("known_share")
    return (
        batch_counts_df.join(baseline_counts_df, join_condition, "left")
        .join(batch_sizes_df, [batch_column, "column_name"])
        .withColumn("known_share", baseline_share)
        .groupBy(batch_column, "column_name", "row_count")
        .agg(
            F.sum(when(share_diff < 0, 0.0).otherwise(share_diff)).alias("distance"),
            count_if(col("value").isNotNull() & col("known_count").isNull()).alias(
                "new_values"
            ),
        )
        .withColumn(
            "distance", when(col("distance") > 1, 1.0).otherwise(col("distance"))
        )
    )
