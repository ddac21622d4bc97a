"""Tests for column expressions. The malformed dates, CSV and JSON are synthetic test data."""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, avg, coalesce, col, transform, when

from tallymill.functions.csv_text import (
    split_fields,
    split_lines,
    split_records,
    unquote,
)
from tallymill.functions.dates import (
    ntz_to_instant,
    instant_to_ntz,
    extract_year,
    interval_literal,
    parse_timestamp,
)
from tallymill.functions.json_text import (
    json_number_equals,
    json_kind,
    parse_json,
    parse_json_records,
)
from tallymill.functions.money import average_amounts, sum_amounts
from tallymill.functions.text import ascii_lower, fold

JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


@pytest.fixture
def evaluate(frame):
    """Return a helper that evaluates a column expression on each value, preserving input order."""

    def evaluate_expression(expression, values, value_type="string"):
        df = frame(list(enumerate(values)), f"n int, value {value_type}")
        return (
            df.orderBy("n")
            .select(expression(col("value")))
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


def assert_expression_results(evaluate, expression, expected: dict):
    assert dict(zip(expected, evaluate(expression, expected), strict=True)) == expected


def test_parse_timestamp_accepts_default_formats_regardless_of_session_time_zone(
    evaluate, foreign_session
):
    expected = {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "1/2/2023": datetime(2023, 1, 2),
        "01/02/0001": datetime(1, 1, 2),
        "10/10/1582": datetime(1582, 10, 10),
    }
    assert_expression_results(evaluate, parse_timestamp, expected)


def test_parse_timestamp_returns_null_for_invalid_input(evaluate):
    texts = [
        None,
        "",
        "2/30/2023",
        "4/7/23",
        " 1/1/2023",
        "1/1/2023\n",
        "2023-1-1",
        "0000-01-01",
        "1/1/0000",
    ]
    texts += [
        "13/1/2023",
        "2023-01-01T00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 00:00:60",
        "٢٠٢٣-01-01",
    ]
    assert evaluate(parse_timestamp, texts) == [None] * len(texts)


def test_strict_parse_timestamp_rejects_invalid_input_but_allows_null(evaluate):
    assert evaluate(lambda value: parse_timestamp(value, strict=True), [None]) == [None]
    with pytest.raises(Exception, match="Unreadable date: 'soon'"):
        evaluate(lambda value: parse_timestamp(value, strict=True), ["soon"])


def test_date_functions_accept_typed_columns_and_custom_formats(
    evaluate, foreign_session
):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    assert evaluate(
        lambda value: parse_timestamp(value, strict=True), [timestamp], "timestamp_ntz"
    ) == [timestamp]
    assert evaluate(parse_timestamp, [date(2020, 5, 5)], "date") == [
        datetime(2020, 5, 5)
    ]
    parsed = evaluate(
        lambda value: parse_timestamp(value, ["dd.MM.yyyy HH:mm"]), ["12.03.2023 02:30"]
    )
    assert parsed == [datetime(2023, 3, 12, 2, 30)]
    assert evaluate(
        extract_year, [datetime(2022, 12, 31, 23, 59)], "timestamp_ntz"
    ) == [2022]


def test_time_arithmetic_ignores_daylight_saving(evaluate, foreign_session):
    timestamps = [
        datetime(2023, 3, 12, 2, 30, 0, 1),
        datetime(2023, 11, 5, 1, 30),
        datetime(1, 1, 1),
    ]
    assert (
        evaluate(
            lambda value: instant_to_ntz(ntz_to_instant(value)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )
    day = timedelta(days=1)
    assert evaluate(
        lambda value: value + interval_literal(day), timestamps, "timestamp_ntz"
    ) == [ts + day for ts in timestamps]


@pytest.mark.parametrize("sign", [1, -1])
def test_average_amounts_avoids_double_rounding(spark, sign):
    amount = when(col("id") == 0, Decimal("0.49")).otherwise(Decimal("0.50")) * sign
    amounts = spark.range(100_000).select(amount.cast("decimal(18,2)").alias("amount"))
    actual_avg, builtin_avg = amounts.agg(
        average_amounts("amount").cast("decimal(9,0)"), F.round(avg("amount"))
    ).first()
    assert (actual_avg, builtin_avg) == (0, sign)


def test_money_aggregates_handle_max_decimal_and_null_amounts(frame):
    max_amount = Decimal("9999999999999999.99")
    df = frame(
        [("none", None), ("huge", max_amount), ("huge", max_amount)],
        "key string, amount decimal(18,2)",
    )
    aggregates = (
        df.groupBy("key")
        .agg(average_amounts("amount"), sum_amounts("amount"))
        .orderBy("key")
        .collect()
    )
    assert aggregates == [("huge", max_amount, 2 * max_amount), ("none", None, 0)]


def test_text_normalization(evaluate):
    assert evaluate(fold, [" ÉA b\t "]) == ["éa b\t"]
    assert evaluate(ascii_lower, ["ÉA"]) == ["Éa"]


def test_split_fields_requires_valid_quoting(evaluate):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""", c ,""': ['a,"b"', " c ", ""],
        "": [""],
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
        '"open,c': None,
    }
    assert_expression_results(
        evaluate, lambda line: transform(split_fields(line), unquote), expected
    )


def test_line_and_record_terminators(evaluate):
    assert evaluate(split_lines, ["\ufeffa\r\n\nb\rc\n"]) == [["a", "", "b\rc", ""]]
    expected = {
        'a,"b\nc"\r\nd\re': ['a,"b\nc"', "d\re"],
        "a\n": ["a"],
        "a\n\n": ["a", ""],
        'a\n"b': None,
    }
    assert_expression_results(evaluate, split_records, expected)


def test_large_csv_is_parsed_without_truncation(evaluate):
    line = ",".join(['"' + 'x""' * 50_000 + '"', *["y"] * 50_000])
    assert evaluate(
        lambda value: array_size(split_fields(value)), [line, line + '"']
    ) == [50_001, None]
    assert evaluate(
        lambda value: array_size(split_records(value)), ['"a",b\n' * 100_000]
    ) == [100_000]


@given(
    st.lists(
        st.lists(st.text('ab,"\n\r \\é'), min_size=2, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_stdlib_csv_output_round_trips(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_csv(content):
        return transform(
            split_records(content),
            lambda record: transform(split_fields(record), unquote),
        )

    assert evaluate(parse_csv, [buffer.getvalue()]) == [records]


def test_json_kind_requires_a_single_strictly_valid_value(evaluate):
    valid = {
        ' {"a":1,"a":2}\n': "object",
        "[]": "array",
        '""': "string",
        "9" * 5000: "number",
        "null": "null",
    }
    invalid = [
        "",
        " ",
        "1 2",
        "1,2",
        "1]",
        "1],[2",
        '{"a":1}}',
        '{"a":1} x',
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        "1.",
    ]
    invalid += [
        '"tab\there"',
        '"\\x"',
        "\ufeff{}",
        "/**/1",
        "tru",
        "+1",
        "{a:1}",
        '"open',
        "\x0c1",
        None,
    ]
    invalid += ['1,"a":2', '1,"passed":true}', '1],"passed":true}', '1],"a":[2', '1,"']
    assert_expression_results(
        evaluate, json_kind, valid | {"false": "boolean"} | dict.fromkeys(invalid)
    )


@given(
    st.lists(
        st.tuples(
            JSON_VALUE_STRATEGY,
            st.integers(0, 40),
            st.sampled_from(["", "]", ",", '"', "}"]),
        ),
        min_size=30,
    )
)
def test_json_validation_matches_stdlib(evaluate, cases):
    texts = [json.dumps(value)[:length] + suffix for value, length, suffix in cases]

    def is_valid(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    expected = {text: is_valid(text) for text in texts}
    assert_expression_results(
        evaluate, lambda value: json_kind(value).isNotNull(), expected
    )
    assert_expression_results(
        evaluate,
        lambda value: parse_json_records(value, "a", "n int").isNotNull(),
        expected,
    )


def test_json_kind_handles_deeply_nested_and_large_values(evaluate):
    assert evaluate(
        json_kind, ["[" * 5000 + "]" * 5000, '"' + "x" * 21_000_000 + '"']
    ) == ["array", "string"]


def test_parse_json_nulls_mistyped_fields_and_supports_strict_mode(evaluate):
    schema = "a int, b string"
    expected = {
        '{"a":"x","b":[1, 2]}': {"a": None, "b": "[1,2]"},
        '{"a":1': None,
        None: None,
    }
    assert_expression_results(
        evaluate, lambda value: parse_json(value, schema), expected
    )
    with pytest.raises(Exception, match="Invalid JSON"):
        evaluate(
            lambda value: parse_json(value, schema, strict=True), ['{"a":1} trailing']
        )


def test_schema_mismatch_in_one_json_record_does_not_affect_others(evaluate):
    def extract_numbers(value):
        parsed = parse_json_records(value, "rows", "n int")
        return when(parsed.isNotNull(), coalesce(parsed["rows"]["n"], array()))

    mismatched = [
        "null",
        "7",
        '"text"',
        '""',
        "[]",
        '[{"n":5}]',
        '{"n":"x"}',
        '{"n":[{"n":5}]}',
        json.dumps('{"n":5}'),
    ]
    expected = {
        f'{{"rows":[{{"n":1}},{element},{{"n":3}}]}}': [1, None, 3]
        for element in mismatched
    }
    without_rows = [
        "{}",
        "null",
        "7",
        '[{"rows":[{"n":1}]}]',
        '{"rows":{"n":1}}',
        '{"flaw":"x"}',
    ]
    invalid = [
        "",
        "{},{}",
        '{}],"a":[{}',
        "{}]}",
        "{} x",
        '{"rows":[{"n":1}]',
        '{"a":[{}',
        None,
    ]
    assert_expression_results(
        evaluate,
        extract_numbers,
        expected | dict.fromkeys(without_rows, []) | dict.fromkeys(invalid),
    )


def test_json_numbers_compare_exactly_regardless_of_notation(evaluate):
    equal = ["42", "42.000", "4.2e1", "420E-1", "0.042e+3", "\t42\r\n"]
    not_equal = [
        "42.00000000000000000001",
        "41.99999999999999999999",
        "-42",
        "420",
        '"42"',
        "042",
        "42.",
        "42d",
        "+42",
    ]
    expected = dict.fromkeys(equal, True) | dict.fromkeys(not_equal, False)
    assert_expression_results(
        evaluate, lambda value: json_number_equals(value, 42), expected
    )
