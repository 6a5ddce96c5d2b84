"""Tests for the column functions that parse values and assign accounting codes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.making import make_df
from tripledger.functions import coding, descriptions, reading, text


def apply(spark, func, values) -> dict:
    """Apply ``func`` to a ``cell`` column of ``values`` and map each input to its result."""
    return dict(
        make_df(spark, cell=list(values)).select("cell", func("cell")).collect()
    )


def on_column(func):
    return lambda name: func(F.col(name))


def to_decimals(expected: dict) -> dict:
    return {cell: value and Decimal(value) for cell, value in expected.items()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_comma_decimals(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    valid = {
        "12,5": "12.5",
        "1.234": "1.234",
        " -3, ": "-3",
        "+,5": "0.5",
        "1,5E3": "1500",
        "-0,00005": "-0.0001",
        "5e-5": "0.0001",
        "0e999": "0",
        "1e-99999999": "0",
        "0" * 60 + "7": "7",
        "99999999999999,9999": "99999999999999.9999",
    }
    invalid = [
        None,
        "",
        ",",
        "1.234,56",
        "12,5-",
        "1 €",
        "1\n",
        "\t1",
        "١٢",
        "NaN",
        "1d",
        "1e",
    ]
    too_large = ["1e14", "1e99999999999", "9" * 50]
    expected = to_decimals(valid) | dict.fromkeys(invalid + too_large)
    assert apply(session, reading.comma_number, expected) == expected


def test_parses_numbers_with_dot_thousands_separators(spark):
    expected = to_decimals(
        {"-1.234.567,8": "-1234567.8", "12.5": "125", "19": "19", "1,2,3": None}
    )
    assert apply(spark, reading.dotted_number, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals("-1e13", "1e13", places=4), min_size=20))
def test_formatted_amounts_round_trip(spark, amounts):
    expected = {
        f"{amount:,f}".translate(str.maketrans(",.", ".,")): amount
        for amount in amounts
    }
    assert apply(spark, reading.dotted_number, expected) == expected


def test_parses_dates(spark):
    valid = {
        "1.2.2025": date(2025, 2, 1),
        "29.02.2024": date(2024, 2, 29),
        "1.1.0001": date.min,
    }
    invalid = [
        "29.02.2025",
        "2025-02-01",
        "1.2.2025 10:00",
        "1.2.25",
        "1.1.0000",
        "1.2.2025\n",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(spark, reading.day_month_year, expected) == expected


def test_parses_account_codes(spark):
    valid = {"4300": 4300, "4300.0": 4300, " +007. ": 7, "-5": -5}
    expected = valid | dict.fromkeys(["4300.5", "4300,0", "44 00", "", "1" * 15])
    assert apply(spark, reading.integer_code, expected) == expected


def test_strict_parser_allows_nulls_and_raises_on_invalid_values(spark):
    strict_parser = reading.make_strict_parser(reading.integer_code)
    assert apply(spark, strict_parser, [None, "1"]) == {None: None, "1": 1}
    with pytest.raises(SparkRuntimeException, match="Unreadable cell: 'abc'"):
        apply(spark, strict_parser, ["1", "abc"])


def test_trimming_and_normalization_use_same_whitespace_characters(spark):
    padded = f"{text.WHITE_SPACE}Ä{text.WHITE_SPACE}b{text.WHITE_SPACE}"
    assert apply(spark, text.trimmed, [padded]) == {padded: f"Ä{text.WHITE_SPACE}b"}
    expected = {padded: "ä b", text.WHITE_SPACE: None, None: None, "\x1fa": "\x1fa"}
    assert apply(spark, text.folded, expected) == expected


def test_credits_round_half_to_even(spark):
    expected = to_decimals({Decimal("0.125"): "-0.12", Decimal("0.375"): "-0.38"})
    assert (
        apply(spark, lambda name: coding.credit_amount(name, 2), expected) == expected
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            coding.format_project,
            {
                "123456789012345": "123456789012345",
                "1234567890123456": "123456789012-03456",
                "12345678901234567": "12345678901234-567",
                "123456789012345678": "123456789012345678",
            },
        ),
        (
            coding.card_project,
            {None: None, " no\t": "", "NO".ljust(16): "", "NOT": "NOT"},
        ),
        (coding.basic_card_project, {None: None, "NO": "", "no": "no"}),
        (coding.hotel_project, {None: "", "NO": "", "NO ": "NO "}),
        (
            coding.review_project,
            {None: None, "NO": "NO", "P650": "P650 PROJECT NUMBER INC"},
        ),
        (
            coding.hotel_account,
            {None: 6300, " \t": 6300, "NO": 4300, "P650 ": 4300, "P650": 4301},
        ),
        (coding.compact_invoice_no, {" A 1\t": "A1\t", None: None}),
        (coding.tax_code, {19.0: "SP", 7.0: "PL", 7.1: "ZE", None: "ZE"}),
    ],
)
def test_coding_rule(spark, rule, expected):
    assert apply(spark, on_column(rule), expected) == expected


def test_supplied_card_account_takes_precedence_over_project(spark):
    lines = make_df(
        spark, supplied=[4400, None, None, None], project=["P650", "P650", "P1", None]
    )
    accounts = lines.select(coding.card_account(F.col("supplied"), F.col("project")))
    assert [account for (account,) in accounts.collect()] == [4400, 4300, 4301, 4301]


def test_travel_mode_is_case_sensitive_and_prefers_flights(spark):
    lines = make_df(
        spark,
        kind=["FL", "DO", "SO", "SO", "SO", "fl", None],
        service=["Bahn", None, "Bahn+Flug", "SE Bahn", "flug", "Flug", "Flug"],
    )
    modes = lines.select(coding.travel_mode(F.col("kind"), F.col("service")))
    assert [mode for (mode,) in modes.collect()] == [
        100,
        101,
        100,
        101,
        None,
        None,
        None,
    ]


def test_hotel_description_renders_nulls_as_nan_and_omits_missing_columns(spark):
    line = make_df(
        spark, number=["R1"], position_no=["2"], service_description=["Logis "]
    )
    line = line.withColumn("traveller_name", F.lit(None).cast("string"))
    description = descriptions.hotel_description("number", F.lit(["position_no"]))
    assert line.select(description).first()[0] == "R1 nan Logis "
