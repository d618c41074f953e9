"""Tests for data quality rules, rule suites, the quality gate and the quarantine table."""

import json
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.by_hand import create_df, is_valid_timestamp, post
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from varve.lakehouse import Lakehouse
from varve.operators.changes import VERSION
from varve.plans.quality import jobs
from varve.posts import POST_SCHEMA, POSTS, ROW_RULES
from varve.quality.files import validate_files
from varve.quality.gate import TABLE_LEVEL_ERROR
from varve.quality.quarantine import reprocess_quarantine
from varve.quality.rules import (
    BETWEEN,
    COLUMNS_MATCH,
    IN_SET,
    NOT_NULL,
    TIME_FORMAT,
    Rule,
    Suite,
    InapplicableRuleError,
)
from varve.quality.suggestions import suggest_suite
from varve.quality.suites import RULE_SCHEMA, SuiteStore, rule_from_row
from varve.sources.exports import read_export
from varve.storage.versioned import Origin

FIRST_BATCH = Origin("stream", 0)


@pytest.fixture
def gate(folder):
    return Lakehouse(folder, POSTS).gate


@pytest.fixture
def mixed_batch(spark):
    return create_df(
        spark,
        POSTS.raw_schema,
        [post("good"), post("bad", title=None, upvote_ratio=1.5)],
    )


def violates_rule(rule: Rule, value: object) -> bool:
    if value is None or rule.rule_type == NOT_NULL:
        return value is None and rule.rule_type == NOT_NULL
    if rule.rule_type == BETWEEN:
        low, high = (
            value if bound is None else bound
            for bound in (rule.min_value, rule.max_value)
        )
        return not low <= value <= high
    return (
        value not in rule.value_set
        if rule.rule_type == IN_SET
        else not is_valid_timestamp(value, rule.time_format)
    )


def test_gate_splits_valid_and_invalid_rows_idempotently(gate, mixed_batch):
    gate(mixed_batch, FIRST_BATCH)
    gate(mixed_batch, FIRST_BATCH)
    assert to_sorted_tuples(gate.accepted.rows(), "post_id") == [("good",)]
    assert to_sorted_tuples(
        gate.quarantine.rows(), "table_name", "batch_id", "violated_rules"
    ) == [("posts_raw", "0", f"[title] {NOT_NULL}; [upvote_ratio] {BETWEEN}")]
    assert gate.accepted.latest_note() == {
        "validated": True,
        "appended": 1,
        "quarantined": 1,
    }


@pytest.mark.parametrize(
    ("with_bad_row", "strict", "appended", "table_errors"),
    [(False, False, 0, 1), (True, False, 1, 0), (True, True, 0, 1)],
)
def test_gate_handles_column_mismatch(
    gate, mixed_batch, with_bad_row, strict, appended, table_errors
):
    batch_df = mixed_batch if with_bad_row else mixed_batch.where("post_id = 'good'")
    replace(gate, strict_columns=strict)(
        batch_df.drop("flair").withColumn("awards", lit(3)), FIRST_BATCH
    )
    assert gate.accepted.rows().count() == appended
    assert (
        gate.quarantine.rows().where(col("violated_rules") == TABLE_LEVEL_ERROR).count()
        == table_errors
    )


def test_validator_error_fails_batch_by_default(gate, mixed_batch):
    with pytest.raises(InapplicableRuleError):
        gate(mixed_batch.withColumnRenamed("title", "Title"), FIRST_BATCH)
    assert gate.accepted.latest_version() is gate.quarantine.latest_version() is None


def test_fail_open_is_recorded_and_not_reverted_by_retry(gate, folder, mixed_batch):
    replace(gate, suites=SuiteStore(folder / "nowhere"), on_error="append")(
        mixed_batch, FIRST_BATCH
    )
    gate(mixed_batch, FIRST_BATCH)
    assert (gate.accepted.rows().count(), gate.quarantine.rows().count()) == (2, 0)
    assert "no suite posts_raw_suite" in gate.accepted.latest_note()["error"]


def test_partially_committed_batch_resumes_and_never_fails_open(
    gate, folder, mixed_batch, monkeypatch
):
    fail_open_gate = replace(gate, on_error="append")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gate.accepted, "commit", lambda *_: 1 / 0)
        fail_open_gate(mixed_batch, FIRST_BATCH)
    with pytest.raises(FileNotFoundError):
        replace(fail_open_gate, suites=SuiteStore(folder / "nowhere"))(
            mixed_batch, FIRST_BATCH
        )
    fail_open_gate(mixed_batch, FIRST_BATCH)
    assert (gate.accepted.rows().count(), gate.quarantine.rows().count()) == (1, 1)


def test_partially_committed_batch_resumes_with_original_rules(
    gate, mixed_batch, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gate.accepted, "commit", lambda *_: 1 / 0)
        gate(mixed_batch, FIRST_BATCH)
    gate.suites.save(
        "posts_raw_suite", Suite([Rule(IN_SET, "post_id", value_set=["bad"])])
    )
    gate(mixed_batch, FIRST_BATCH)
    gate(mixed_batch, Origin("stream", 1))
    assert to_sorted_tuples(gate.accepted.read(), VERSION, "post_id") == [
        (0, "good"),
        (1, "bad"),
    ]
    assert to_sorted_tuples(gate.quarantine.rows(), "batch_id") == [("0",), ("1",)]


def test_reprocess_quarantine_releases_rows_once_and_updates_remaining_violations(
    spark, gate
):
    invalid_rows = [
        post("pardoned", upvote_ratio=1.5, at=1e-9),
        post("untitled", title=None, upvote_ratio=1.5),
    ]
    gate(create_df(spark, POSTS.raw_schema, invalid_rows * 2), FIRST_BATCH)
    for _ in range(2):
        reprocess_quarantine(
            gate.quarantine,
            gate.accepted,
            POST_SCHEMA,
            Suite([Rule(NOT_NULL, "title")]),
        )
        assert to_sorted_tuples(gate.accepted.rows(), *POST_SCHEMA) == to_sorted_tuples(
            create_df(spark, POST_SCHEMA, invalid_rows[:1])
        )
        assert (
            to_sorted_tuples(gate.quarantine.rows(), "violated_rules")
            == [(f"[title] {NOT_NULL}",)] * 2
        )


def test_suite_store_overwrites_and_loads_by_name(folder):
    store = SuiteStore(folder)
    store.save("a/b", Suite([]))
    store.save("a/b", POSTS.suite)
    assert store.load_all() == {"a/b": POSTS.suite}
    with pytest.raises(FileNotFoundError):
        store.load("other")


@pytest.mark.parametrize("tables", ["small", "hostile"])
def test_quarantine_records_list_all_violations_and_round_trip_raw_data(
    spark, table_folders, tables
):
    expected = []
    for row in pq.read_table(
        f"{table_folders[tables]}/post_extracts.parquet"
    ).to_pylist():
        if violations := [
            rule.message
            for rule in ROW_RULES
            if violates_rule(rule, row[rule.column_name])
        ]:
            metadata = {"line_id": row["line_id"], "batch_id": str(row["batch_no"])}
            metadata["violated_rules"] = "; ".join(violations)
            expected.append(
                {**metadata, **{name: row[name] for name in POSTS.raw_schema}}
            )
    parsers = {
        "timestamp": datetime.fromisoformat,
        "double": float,
        "int": int,
        "string": str,
    }
    actual = []
    for record in records(
        jobs.quarantine_rows(spark, table_folders[tables]).drop("table_name")
    ):
        raw = json.loads(record.pop("raw_data"))
        values = {
            name: parsers[dtype](raw[name]) if name in raw else None
            for name, dtype in POSTS.raw_schema.items()
        }
        actual.append(record | values)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["small", "hostile"])
def test_rule_report_matches_row_by_row_validation(spark, table_folders, tables):
    arrow_tables = {
        name: pq.read_table(f"{table_folders[tables]}/{name}.parquet")
        for name in jobs.VALIDATED_TABLES
    }

    def evaluate_rule(rule, table):
        if table is None:
            return "error", None, None
        if rule.rule_type == COLUMNS_MATCH and rule.value_set is not None:
            return (
                (
                    "passed"
                    if set(rule.value_set) - {None} == set(table.column_names)
                    else "failed"
                ),
                None,
                None,
            )
        dtype = (
            str(table[rule.column_name].type)
            if rule.column_name in table.column_names
            else None
        )
        is_applicable = {
            NOT_NULL: dtype is not None,
            IN_SET: dtype == "string" and rule.value_set is not None,
            TIME_FORMAT: dtype == "string" and rule.time_format is not None,
            BETWEEN: dtype in ("int32", "int64", "double"),
        }
        if not is_applicable.get(rule.rule_type):
            return "error", None, None
        failures = sum(
            violates_rule(rule, value) for value in table[rule.column_name].to_pylist()
        )
        return "failed" if failures else "passed", table.num_rows, failures

    rule_rows = pq.read_table(
        f"{table_folders[tables]}/quality_rules.parquet"
    ).to_pylist()
    assert to_sorted_tuples(
        jobs.rule_suite_report(spark, table_folders[tables])
    ) == sorted(
        (
            row["rule_id"],
            row["table_name"],
            *evaluate_rule(rule_from_row(row), arrow_tables.get(row["table_name"])),
        )
        for row in rule_rows
    )


def test_gate_rejects_column_type_mismatch_before_writing(gate, mixed_batch):
    with pytest.raises(ValueError, match="score"):
        gate(mixed_batch.withColumn("score", lit("many")), FIRST_BATCH)
    assert gate.accepted.latest_version() is None


@pytest.mark.parametrize("strict", [False, True])
def test_file_validation_results_match_written_row_counts(
    spark, gate, folder, table_folders, strict
):
    files_df = read_export(spark, table_folders["hostile"], "csv_drops")
    for _ in range(2):
        results = records(
            validate_files(
                files_df, replace(gate, strict_columns=strict), FIRST_BATCH, folder
            )
        )
    quarantined_counts = {
        str(result["drop_id"]): result["quarantined"]
        for result in results
        if result["quarantined"]
    }
    assert (
        dict(to_sorted_tuples(gate.quarantine.rows().groupBy("batch_id").count()))
        == quarantined_counts
    )
    assert gate.accepted.rows().count() == sum(result["appended"] for result in results)
    assert (
        any(result["appended"] and not result["columns_match"] for result in results)
        != strict
    )


def test_suggestions_include_handwritten_rules_and_generalize_to_later_batches(
    spark, table_folders
):
    suggestions = records(jobs.rule_suggestions(spark, table_folders["medium"]))
    suggested_rules, handwritten_rules = (
        {replace(rule, value_set=frozenset(rule.value_set or ())) for rule in rules}
        for rules in (map(rule_from_row, suggestions), POSTS.suite.rules)
    )
    assert handwritten_rules <= suggested_rules
    holdout = pq.read_table(
        f"{table_folders['medium']}/post_extracts.parquet",
        filters=[("batch_no", ">=", 5)],
    )
    for row in (row for row in suggestions if row["column_name"]):
        failures = sum(
            violates_rule(rule_from_row(row), value)
            for value in holdout[row["column_name"]].to_pylist()
        )
        assert (row["rows_checked"], row["failing_rows"]) == (
            holdout.num_rows,
            failures,
        )
        assert failures < 0.05 * holdout.num_rows


@pytest.mark.parametrize("tables", ["hostile", "empty"])
def test_suggestions_exclude_rules_unsupported_by_data(spark, table_folders, tables):
    suggestions = to_sorted_tuples(
        jobs.rule_suggestions(spark, table_folders[tables]), "rule_type", "column_name"
    )
    assert (COLUMNS_MATCH, None) in suggestions
    assert not {
        (NOT_NULL, "title"),
        (TIME_FORMAT, "created_utc"),
        (BETWEEN, "score"),
    } & set(suggestions)


def test_in_set_suggestion_is_limited_by_cardinality_not_value_length(spark):
    values = ["x" * 65, "y" * 100_000, "z"]
    df = spark.createDataFrame([(value,) for value in values * 10], "code string")
    assert Rule(IN_SET, "code", value_set=values) in suggest_suite(df).rules
    assert IN_SET not in [
        rule.rule_type for rule in suggest_suite(df, max_set_size=2).rules
    ]


def test_inexact_column_rule_allows_extra_but_not_missing_columns():
    rule = Rule.from_json(
        {
            "type": COLUMNS_MATCH,
            "kwargs": {"column_set": ["a", "b"], "exact_match": False},
        }
    )
    assert [
        Suite([rule]).accepts_columns(columns) for columns in ("ab", "abc", "ac")
    ] == [True, True, False]
    assert Rule.from_json(rule.to_json()) == rule
    with pytest.raises(InapplicableRuleError, match="mostly"):
        Rule.from_json({"type": NOT_NULL, "kwargs": {"column": "a", "mostly": 0.9}})


def test_publish_overwrites_suites_and_supports_special_characters_in_names(
    spark, folder
):
    table_names = [
        "_hidden",
        ".dot",
        "a/b c+d%20",
        "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
        "",
    ]
    store = SuiteStore(folder)
    rule = Rule(BETWEEN, "score", min_value=0.0, max_value=float("inf"))
    store.save("_hidden_suite", POSTS.suite)
    rule_rows = [
        {"rule_id": 1, "table_name": name, **vars(rule)} for name in table_names
    ]
    for _ in range(2):
        store.publish(
            create_df(
                spark,
                {"rule_id": "bigint", "table_name": "string", **RULE_SCHEMA},
                rule_rows,
            )
        )
    assert store.load_all() == {f"{name}_suite": Suite([rule]) for name in table_names}
    assert to_sorted_tuples(store.rules(), "suite_name", "position") == sorted(
        (f"{name}_suite", 1) for name in table_names
    )
