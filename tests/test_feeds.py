"""Tests for feed files, using Python's CSV reader as the reference."""

import csv
import io
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import settings

from tests.brute_force import feed_records, parse_feed_files
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    collect_sorted_rows,
    sample,
)
from touchpoint.quality.feeds import feed_header_catalog, feed_type_drift


@pytest.fixture(params=["sample", "awkward"])
def source(request, awkward_source) -> str:
    return sample("sf0.01") if request.param == "sample" else awkward_source


def make_feed_file(body: str, offset: int = 0) -> dict:
    return dict(
        connector="north",
        feed="visits",
        drop_date=day(offset),
        arrived_at=timestamp_at(1),
        body=body,
    )


def test_header_catalog(spark, source):
    files = [file for file in parse_feed_files(source) if file["header"]]
    occurrences_by_column = defaultdict(list)
    for file in files:
        for name in file["header"]:
            occurrence = (name, file["file_id"], file["drop_date"])
            occurrences_by_column[file["feed"], name.lower().replace(" ", "_")].append(
                occurrence
            )
    files_per_feed = Counter(file["feed"] for file in files)
    expected = []
    for (feed, column), occurrences in occurrences_by_column.items():
        names, file_ids, drop_dates = map(set, zip(*occurrences))
        expected.append(
            (
                feed,
                column,
                sorted(names),
                len(file_ids),
                files_per_feed[feed],
                min(drop_dates),
                max(drop_dates),
            )
        )
    assert_same_rows(collect_sorted_rows(feed_header_catalog(spark, source)), expected)


def infer_expected_type(values: list[str]) -> str:
    formats = {re.sub("[0-9]", "9", value).lower() for value in values}
    patterns = {
        "bigint": "-?9{1,18}",
        "double": r"-?9+(\.9+)?",
        "boolean": "true|false",
        "date": "9999-99-99",
        "timestamp": "9999-99-99 99:99:99",
        "string": "(?s).*",
    }
    return next(
        dtype
        for dtype, pattern in patterns.items()
        if all(re.fullmatch(pattern, fmt) for fmt in formats)
    )


def test_type_drift(spark, source):
    column_values = defaultdict(list)
    for _, _, feed, drop_date, header, values, _ in feed_records(source):
        for name, value in zip(header, values):
            if value:
                column_values[feed, drop_date, name].append(value)
    latest_types, expected = {}, []
    for (feed, drop_date, name), values in sorted(column_values.items()):
        prev_type = latest_types.get((feed, name))
        curr_type = infer_expected_type(values)
        expected.append(
            (
                feed,
                drop_date,
                name,
                len(values),
                curr_type,
                prev_type,
                prev_type not in (None, curr_type),
            )
        )
        latest_types[feed, name] = curr_type
    assert_same_rows(collect_sorted_rows(feed_type_drift(spark, source)), expected)
