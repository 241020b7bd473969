"""Test scalar column expressions. All malformed values are synthetic."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions import csv_text, dates, numbers
from martlet.functions.values import AMOUNT, INTEGER, MISSING_TOKENS, TEXT, TIMESTAMP
from martlet.operators.frames import from_records
from tests import brute_force
from tests.support import collect_tuples

few_large_examples = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column: Column, texts) -> list:
    df = from_records(spark, [{"raw": text} for text in texts], "raw STRING")
    return [value for (value,) in collect_tuples(df.select(column))]


def assert_parses_to(spark, column: Column, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, column, expected))) == expected


def test_missing_value_tokens_require_exact_match(spark):
    near_matches = ["Null", "NONE", "na", "NAN", " NA", "NA ", "-", " "]
    expected = dict.fromkeys([None, *MISSING_TOKENS]) | dict(
        zip(near_matches, near_matches)
    )
    assert_parses_to(spark, TEXT.read("raw"), expected)


def test_parses_integers_without_precision_loss(spark):
    expected = {
        "01409": 1409,
        "12.0": 12,
        "5.": 5,
        "1e3": 1000,
        "\t+5\r\n": 5,
        "-0.0": 0,
        "0e999999999999": 0,
        "1" + "0" * 60 + "e-59": 10,
        "9007199254740993": 9007199254740993,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    assert_parses_to(spark, INTEGER.read("raw"), expected)
    assert_parses_to(
        spark, INTEGER.fault("raw"), dict.fromkeys([*expected, None, "NaN"])
    )


def test_distinguishes_invalid_integers_from_non_numeric_text(spark):
    invalid_integers = [
        "1.5",
        ".5",
        "1e30",
        "9223372036854775808",
        "Infinity",
        "-inf",
        "1e-999999999",
    ]
    invalid_integers += [
        "1e2147483647",
        "0." + "9" * 19,
        "0." + "9" * 50,
        "1." + "0" * 50 + "1",
    ]
    non_numeric = [
        "x",
        "1d",
        "2f",
        "0x1F",
        "1_000",
        "12,50",
        "1 2",
        "１２",
        ".",
        "e5",
        "\x015",
        "5\u00a0",
    ]
    assert_parses_to(
        spark, INTEGER.read("raw"), dict.fromkeys(invalid_integers + non_numeric)
    )
    errors = dict.fromkeys(invalid_integers, "unfit_integer") | dict.fromkeys(
        non_numeric, "not_a_number"
    )
    assert_parses_to(spark, INTEGER.fault("raw"), errors)


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00" + "4" + "9" * 60: "1.00",
        "6090e-2": "60.90",
        "0.005": "0.01",
        "0e50": "0",
        "1e-999999999": "0",
        "9999999999.994": "9999999999.99",
    }
    assert_parses_to(
        spark,
        AMOUNT.read("raw"),
        {raw: Decimal(value) for raw, value in expected.items()},
    )
    errors = dict.fromkeys(
        ["9999999999.995", "1e15", "1e2147483647"], "amount_too_large"
    )
    errors |= dict.fromkeys(["inf", "$ 7.90", "11.90d"], "not_a_number")
    assert_parses_to(spark, AMOUNT.fault("raw"), errors)


def test_timestamps_use_strict_format_without_time_zone(spark):
    valid = ["0001-01-01 00:00:00", "1582-10-10 12:00:00"]
    valid += ["2023-09-03 00:30:00", "2024-02-29 23:59:59"]
    assert_parses_to(
        spark,
        TIMESTAMP.read("raw"),
        {raw: datetime.fromisoformat(raw) for raw in valid},
    )
    out_of_range = ["2023-02-29 00:00:00", "0000-01-01 00:00:00", "2023-05-03 23:59:60"]
    malformed = [
        "2023-05-03",
        "2023-5-3 1:05:13",
        "2023-05-03T11:05:13",
        "2023-05-03 11:05:13\n",
    ]
    errors = dict.fromkeys(out_of_range, "impossible_time")
    errors |= dict.fromkeys(malformed, "bad_time_format")
    assert_parses_to(spark, TIMESTAMP.fault("raw"), errors)


@pytest.mark.parametrize("kind", [INTEGER, AMOUNT], ids=["integer", "amount"])
@few_large_examples
@given(
    texts=strategies.lists(
        strategies.from_regex(
            r" ?[+-]?[0159]{0,21}(\.[0459]{0,4}0{0,25})?(e-?[012]{1,2})?",
            fullmatch=True,
        ),
        min_size=50,
    )
)
def test_numeric_parsing_matches_decimal_arithmetic(spark, kind, texts):
    assert evaluate(spark, kind.read("raw"), texts) == list(
        map(brute_force.PARSERS[kind], texts)
    )


def parse_csv(spark, texts) -> list:
    records = F.transform(
        csv_text.split_records("raw"),
        lambda line: F.transform(csv_text.split_fields(line), csv_text.unquote),
    )
    return evaluate(spark, F.when(csv_text.has_valid_quoting("raw"), records), texts)


@few_large_examples
@given(texts=strategies.lists(strategies.text('a",\r\n\\', max_size=12), min_size=200))
def test_csv_parsing_matches_reference_parser(spark, texts):
    assert parse_csv(spark, texts) == list(map(brute_force.parse_csv, texts))


def test_parses_large_csv_fields_and_files_without_truncation(spark):
    comment = 'a "quote",\r\n' * 100_000
    large_record = '"' + comment.replace('"', '""') + '",' + "b\r" * 100_000
    assert parse_csv(
        spark, [large_record, "1,2\n" * 100_000, large_record + ',"open']
    ) == [
        [[comment, "b\r" * 100_000]],
        [["1", "2"]] * 100_000,
        None,
    ]


def test_division_rounds_half_to_even_at_any_magnitude(spark):
    totals = [base + offset for base in (0, 2**60, -(2**60)) for offset in range(-7, 8)]
    cases = [
        {"total": Decimal(total), "n": count}
        for total in totals
        for count in (0, 1, 2, 3, 4)
    ]
    df = from_records(spark, cases, "total DECIMAL(30, 0), n BIGINT")
    assert collect_tuples(df.select(numbers.divide_half_even(df.total, df.n))) == [
        (round(Fraction(int(case["total"]), case["n"])) if case["n"] else None,)
        for case in cases
    ]


def test_multiply_divide_avoids_intermediate_overflow(spark):
    small = numbers.multiply_divide(F.lit(-7), F.lit(3), F.lit(2))
    large = numbers.multiply_divide(F.lit(10**17 + 1), F.lit(10**15), F.lit(10**15 + 1))
    assert collect_tuples(spark.range(1).select(small, large)) == [
        (-10, (10**17 + 1) * 10**15 // (10**15 + 1))
    ]


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    before_dst_gap = F.expr("TIMESTAMP_NTZ '2023-09-02 23:30:00'")
    in_dst_gap = F.expr("TIMESTAMP_NTZ '2023-09-03 00:30:00'")
    df = spark.range(1).select(
        dates.hour_start(in_dst_gap),
        dates.month_start(in_dst_gap),
        dates.month_label(F.expr("TIMESTAMP_NTZ '0001-02-03 00:00:00'")),
        dates.elapsed_seconds(before_dst_gap, in_dst_gap),
        dates.elapsed_seconds(in_dst_gap, before_dst_gap),
    )
    assert collect_tuples(df) == [
        (datetime(2023, 9, 3), datetime(2023, 9, 1), "0001-02", 3600, None)
    ]
