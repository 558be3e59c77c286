"""Tests for JSON paths, entry fields, timestamps and labels. The malformed JSON is synthetic test data."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from promptmeter.functions import fields, text, times
from promptmeter.functions.documents import ExactPath, LowercasePath, parse_json_objects
from promptmeter.functions.fields import PAYLOAD
from promptmeter.session import session_settings
from tests.support.compare import rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on each string, exposed as `value` (raw) and `payload` (parsed)."""

    def evaluate_expression(expression, input_strings):
        df = spark.range(1).select(
            explode(lit(list(input_strings)).cast("array<string>")).alias("value")
        )
        return [
            result
            for (result,) in rows(
                parse_json_objects(df, "value", "payload").select(expression)
            )
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    """Return a helper that checks an expression against a mapping of input strings to expected results."""

    def assert_results(expression, cases, template="%s"):
        input_strings = [None if case is None else template % case for case in cases]
        assert dict(zip(cases, evaluate(expression, input_strings))) == cases

    return assert_results


def test_parses_only_single_well_formed_json_object(check):
    valid = ["{}", ' \n{"a": 1}\t', '{"a": "} ,"}', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        "null",
        "[]",
        '"{}"',
        '{"a": 1',
        '{"a": 1} junk',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    check(
        col("payload").isNotNull(),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_json_path_extracts_only_scalars(check):
    cases = {
        '"[x]"': "[x]",
        r'"{\"b\":1}"': '{"b":1}',
        '""': "",
        "7": "7",
        "true": "true",
    }
    check(
        PAYLOAD.text("a"),
        cases | dict.fromkeys(["null", "{}", '{"b": 1}', "[]", '["x"]']),
        '{"a": %s}',
    )


def test_lowercase_key_takes_precedence_unless_path_specifies_case(evaluate):
    payloads = [
        '{"aB": "camel", "ab": "lower"}',
        '{"aB": "camel", "ab": null}',
        '{"ab": "lower"}',
        '{"AB": "other"}',
    ]
    assert evaluate(PAYLOAD.text("aB"), payloads) == ["lower", "camel", "lower", None]
    assert evaluate(PAYLOAD.text(ExactPath("aB")), payloads) == [
        "camel",
        "camel",
        None,
        None,
    ]
    assert evaluate(PAYLOAD.text(LowercasePath("aB")), payloads) == [
        "lower",
        None,
        "lower",
        None,
    ]


def test_parses_json_integers(check):
    cases = {'"12"': 12, "12": 12, '"-007"': -7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "12.0",
        "1e2",
        '"12.5"',
        '"+1"',
        '" 1"',
        r'"1\n"',
        '""',
        "true",
        "null",
        "[1]",
        str(2**63),
    ]
    check(PAYLOAD.whole_number("a"), cases | dict.fromkeys(invalid), '{"a": %s}')


def test_parses_json_timestamps(check):
    expected = datetime(2024, 1, 2, 1, 30, 0, 123456, UTC)
    valid = ["2024-01-01T23:30:00.123456999-02:00", "2024-01-02t01:30:00.123456z"]
    invalid = ["2024-01-02", "2024-01-02T01:30:00", "2024-02-30T00:00:00Z", "now"]
    check(
        PAYLOAD.instant("a"),
        dict.fromkeys(valid, expected) | dict.fromkeys(invalid),
        '{"a": "%s"}',
    )


def test_extracts_nested_json_and_arrays(check):
    check(
        PAYLOAD.json("a"),
        {'{"b": [1]}': '{"b":[1]}', '"x"': '"x"', '"null"': '"null"', "null": None},
        '{"a": %s}',
    )
    array_cases = {
        '[{"n": "x"}, {}, 3, {"n": []}]': ["x", None, None, None],
        "[]": [],
        '"x"': None,
    }
    check(PAYLOAD.texts("a", "n"), array_cases, '{"a": %s}')


def test_full_prompt_concatenates_parts_and_user_query_returns_first_part(evaluate):
    queries = [
        {"parts": [{"text": "a"}, {"text": None}, {"text": "b"}]},
        {"text": "whole", "parts": [{"text": "part"}]},
        {"text": "whole"},
        {"parts": [{"text": ""}]},
        {"parts": [{"text": None}]},
        {"parts": []},
        "typed",
    ]
    payloads = [json.dumps({"request": {"query": query}}) for query in queries]
    assert evaluate(fields.full_prompt(), payloads) == [
        "a\nb",
        "whole",
        "whole",
        "",
        None,
        None,
        None,
    ]
    assert evaluate(fields.user_query(), payloads) == [
        "a",
        "part",
        None,
        "",
        None,
        None,
        "typed",
    ]


def test_missing_engine_id_falls_back_to_next_resource_name(evaluate):
    payload = {
        "request": {"name": "p/engines/", "parent": "p/engines/parent/x"},
        "response": {"name": "p/engines/made"},
    }
    assert evaluate(fields.engine(), [json.dumps(payload), "{}"]) == ["parent", None]
    assert evaluate(fields.home_engine(), [json.dumps(payload)]) == ["made"]


def test_string_extraction_filtering_and_normalization(check):
    value = col("value")
    check(
        text.last_segment(value),
        {"a/t1": "t1", "t1": "t1", "a/": None, "": None, None: None},
    )
    check(
        text.user_label(value), {"ann@a@b": "ann", "@a": "@a", "robot": "robot", "": ""}
    )
    check(text.user_domain(value), {"ann@a@B": "B", "ann@": "", "robot": None})
    check(
        text.is_reportable(value),
        {None: None, "": False, '{"a":1}': False, "{a}": True, " ": True},
    )
    check(
        text.normalize_text(value),
        {" A\t\r\n b ": "a b", "ΟΔΟΣ İ": "οδος i̇", "a b": "a b"},
    )
    check(
        text.extract_words(value),
        {"Don't 4get Отчёт!": ["don", "t", "get", "отчёт"], "42": []},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kathmandu"])
def test_dates_are_utc_in_any_session_time_zone(spark, check, zone):
    timestamp = times.parse_rfc3339(col("value"))
    sunday = "2025-03-09T02:30:59.9Z"
    before_epoch = "1969-12-31T23:59:59.5Z"
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        check(
            times.utc_date(timestamp),
            {sunday: date(2025, 3, 9), before_epoch: date(1969, 12, 31), None: None},
        )
        check(times.utc_week(timestamp), {sunday: date(2025, 3, 3)})
        check(times.utc_hour(timestamp), {sunday: 2, before_epoch: 23})
        check(
            times.format_time_of_day(times.utc_second_of_day(timestamp)),
            {sunday: "02:30:59", None: None},
        )
