"""Test scalar column functions against plain Python reference results."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.functions import csv_text, file_names, marks, text
from rollbook.session import settings_applied
from tests.support import collect_rows


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression on a string column ``value`` and maps each input to its result."""
    return lambda values, expr: dict(
        collect_rows(table("value string", zip(values)).select("value", expr))
    )


def split_fields_reference(record: str) -> list[str] | None:
    fields, field, state = [], "", "start"
    for char in record + ",":
        if state == "quoted":
            state, field = (
                ("closed", field) if char == '"' else ("quoted", field + char)
            )
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == '"' and state != "bare":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif state == "closed" or char in "\r\n":
            return None
        else:
            state, field = "bare", field + char
    return fields if state == "start" else None


def test_split_fields_matches_reference_for_all_short_records(evaluate):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n', repeat=length)
    ]
    assert evaluate(records, csv_text.split_fields(F.col("value"))) == {
        r: split_fields_reference(r) for r in records
    }


def test_split_fields_handles_very_long_and_wide_records(evaluate):
    long_record = '"' + 'ab""' * 100_000 + '"'
    wide_record = ",".join(['"a"'] * 50_000)
    assert evaluate(
        [long_record, wide_record], csv_text.split_fields(F.col("value"))
    ) == {
        long_record: ['ab"' * 100_000],
        wide_record: ["a"] * 50_000,
    }


def test_format_record_and_split_fields_round_trip(evaluate):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('a ,"\n\r\\', repeat=length)
    ]
    round_trip = csv_text.split_fields(
        csv_text.format_record(F.col("value"), F.col("value"))
    )
    assert evaluate(values, round_trip) == {value: [value, value] for value in values}


def test_infers_narrowest_type(evaluate):
    expected = {
        **dict.fromkeys(
            ["0", "+7", "-007", "9223372036854775807", "-9223372036854775808"], "bigint"
        ),
        **dict.fromkeys(["3.0", "-0.50", None], "double"),
        **dict.fromkeys(["true", "FALSE"], "boolean"),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "3.",
                ".5",
                "1e3",
                " 1",
                "1\n",
                "١",
                "tRUE",
                "no",
                "-",
            ],
            "string",
        ),
    }
    assert (
        evaluate(
            expected,
            csv_text.narrowest_type(csv_text.compatible_type_mask(F.col("value"))),
        )
        == expected
    )


def test_attendance_pct_matches_double_precision_rounding(table):
    counts = [
        (present, total)
        for total in (*range(1, 130), 4000)
        for present in range(total + 1)
    ]
    result = table("present_marks long, marks long", counts).select(
        "*", marks.attendance_pct()
    )
    percentages = {
        (present, total): pct for present, total, pct in collect_rows(result)
    }
    assert percentages == {
        (present, total): np.round(100 * present / total, 2)
        for present, total in counts
    }
    assert [percentages[pair] for pair in [(1, 32), (23, 4000), (49, 4000)]] == [
        3.12,
        0.57,
        1.23,
    ]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("bigint", {0: False, 1: True, 2: True, -1: True, None: True}),
        ("double", {0.0: False, 0.5: True, None: True}),
        ("boolean", {False: False, True: True, None: True}),
        ("string", {"0": True, "no": True, "false": True, None: True}),
    ],
)
def test_presence_flag_parsing_depends_on_column_type(table, kind, expected):
    flags = table(f"is_present {kind}", zip(expected))
    assert (
        dict(
            collect_rows(
                flags.select(
                    "*", marks.parse_typed_presence_flag(flags.schema[0].dataType)
                )
            )
        )
        == expected
    )


def test_extracts_folder_and_entity_from_path(evaluate):
    expected = {
        "/a/b/students_1.csv": ["/a/b", "students"],
        "courses_.csv": ["", "courses"],
        "/attendance.csv": ["", None],
        "/a/Courses_1.csv": ["/a", None],
        "/courses_1.csv/notes.csv": ["/courses_1.csv", None],
    }
    assert (
        evaluate(
            expected,
            F.array(
                file_names.extract_folder("value"), file_names.extract_entity("value")
            ),
        )
        == expected
    )


def test_filename_timestamp_is_utc_regardless_of_session_time_zone(spark, evaluate):
    expected = {
        # This time falls in a daylight saving gap, so it does not exist in the session time zone.
        "/a/students_20260308_023000.csv": datetime(
            2026, 3, 8, 2, 30, tzinfo=timezone.utc
        ),
        "/a/students_20260229_000000.csv": None,
        "/a/students_20260301_000060.csv": None,
        "/a/students_20260301_000000_2.csv": None,
    }
    with settings_applied(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(expected, file_names.named_at("value")) == expected


def test_name_normalization_preserves_accents_and_other_whitespace(evaluate):
    expected = {
        " CAFÉ \t\r\nau  Lait ": "café au lait",
        "A B": "a b",
        "ﬁ": "ﬁ",
        None: None,
    }
    assert evaluate(expected, text.normalized_name(F.col("value"))) == expected
