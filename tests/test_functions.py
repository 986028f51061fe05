"""Tests for column expressions, using hand-written cases."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from touchpoint.events.payloads import extract_payload_paths, with_app_fields
from touchpoint.functions.numbers import parse_metric, flag
from touchpoint.functions.times import (
    truncate_to_hour,
    parse_wall_clock,
    seconds_between,
    time_bucket,
)
from touchpoint.operators.columns import (
    fill_defaults,
    normalize_column_name,
    standard_name_of,
)


def evaluate(spark, column_fn, values, dtype="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_maps(spark, column_fn, cases: dict, dtype="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, dtype))) == cases


def test_parse_int_metric_accepts_only_plain_integers_in_range(spark):
    cases = {
        "12": 12,
        "+3": 3,
        "-2147483648": -(2**31),
        "2147483648": 0,
        "1.0": 0,
        " 1": 0,
    }
    assert_maps(
        spark,
        lambda col: parse_metric(col, "int"),
        cases | {"1,204": 0, "": 0, None: 0},
    )


def test_parse_double_metric_accepts_only_plain_decimal_notation(spark):
    cases = {
        "1.5": 1.5,
        "-.5": -0.5,
        "7": 7.0,
        "1e3": 0,
        "NaN": 0,
        "1d": 0,
        "N/A": 0,
        "1\n": 0,
    }
    assert_maps(spark, lambda col: parse_metric(col, "double"), cases)


def test_flag_accepts_only_true_or_false(spark):
    assert_maps(
        spark, flag, {"TRUE": True, "false": False, "t": None, "1": None, " true": None}
    )


def test_parse_wall_clock_is_strict(spark):
    cases = {
        "2025-03-09 02:30:00.123 UTC": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01T00:00:00",
        "2025-1-1 0:0:0",
    ]
    assert_maps(spark, parse_wall_clock, cases | dict.fromkeys([*invalid, "", None]))


def test_time_arithmetic_ignores_daylight_saving(spark):
    before_dst = datetime(2025, 3, 9, 1, 30, 0, 700_000)
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    times_df = spark.createDataFrame(
        [(before_dst, in_dst_gap)], "a timestamp_ntz, b timestamp_ntz"
    )
    a, b = F.col("a"), F.col("b")
    result_df = times_df.select(
        seconds_between(a, b),
        seconds_between(b, a),
        truncate_to_hour(b),
        time_bucket(b, 1800) - time_bucket(a, 1800),
    )
    assert collect_sorted_rows(result_df) == [(3599, -3600, datetime(2025, 3, 9, 2), 2)]


def test_column_name_normalization_matches_in_python_and_spark_and_is_idempotent(spark):
    headers = ["Adset ID", "Adset Id", " Store Région", "adset_id"]
    names = [normalize_column_name(header) for header in headers]
    assert names == ["adset_id", "adset_id", "_store_région", "adset_id"]
    assert evaluate(spark, standard_name_of, headers + names) == names + names


def test_fill_defaults_fills_only_string_and_numeric_columns(spark):
    df = spark.createDataFrame(
        [(None, None, float("nan"), None, None)],
        "a string, b int, c double, d boolean, e date",
    )
    assert collect_sorted_rows(fill_defaults(df)) == [("", 0, 0.0, None, None)]


def test_user_id_extraction_depends_on_platform(spark):
    nested_payload = {"user_id": "inner"}
    # Synthetic payloads; the last five are intentionally malformed JSON.
    cases = [
        ("ios", '{"user_id": 7, "af_fid": "flat"}', "7"),
        ("pc", '{"user_id": 7, "af_fid": "flat"}', "flat"),
        ("android", json.dumps({"af_content": nested_payload}), "inner"),
        (
            "android",
            json.dumps({"af_fid": None, "af_content": json.dumps(nested_payload)}),
            "inner",
        ),
        ("android", json.dumps({"af_fid": "", "af_content": nested_payload}), ""),
        ("ios", '{"user_id": ' + "9" * 50 + "}", "9" * 50),
        (
            "ios",
            '{"note": "' + "x" * 200_000 + '", "user_id": "\\u00d8 \\"q\\""}',
            'Ø "q"',
        ),
        ("ios", '{"user_id": "1", "cut', ""),
        ("ios", '{"user_id": "1"} trailing', ""),
        ("ios", '{"user_id": "1", "score": NaN}', ""),
        ("ios", '{"user_id": "1",}', ""),
        ("ios", '{"user_id": "1"}]}', ""),
    ]
    events_df = spark.createDataFrame(
        cases, "platform string, event_value string, expected string"
    )
    rows = with_app_fields(events_df, "user_id").collect()
    assert [row.user_id for row in rows] == [row.expected for row in rows]


def test_extracts_arbitrary_payload_paths(spark):
    payload = json.dumps(
        {"a.b": {"C": json.dumps({"d": {"e": 5}}), "c": "low"}, "blank": ""}
    )
    events_df = spark.createDataFrame(
        [(1, payload)], "line_id bigint, event_value string"
    )
    result_df = extract_payload_paths(
        events_df, ["a.b/C/d/e", "a.b/c", "a.b/c", "a.b/c/deeper", "blank", "gone"]
    )
    assert collect_sorted_rows(result_df) == [
        (1, "a.b/C/d/e", "5"),
        (1, "a.b/c", "low"),
    ]
    with pytest.raises(ValueError):
        extract_payload_paths(events_df, [])
