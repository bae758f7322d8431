"""Tests for column expressions. Malformed numbers, dates and phone numbers are synthetic."""

import csv
import io
import random
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprep.functions import delimited, exact, geo, parsing, text
from lakeprep.functions.names import quoted, text_literal
from lakeprep.operators.reshape import create_literal_df


def evaluate_expression(
    spark, expression: Column, values, data_type: str = "string"
) -> dict:
    """Evaluate an expression over column ``v`` and map each input value to its result."""
    rows = (
        create_literal_df(spark, zip(values), f"v {data_type}")
        .select(expression)
        .collect()
    )
    return {value: row[0] for value, row in zip(values, rows, strict=True)}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parses_integers(any_mode):
    valid = {"7": 7, " 007 ": 7, "+4": 4, "-5": -5, "2147483647": 2147483647}
    invalid = [
        None,
        "",
        " ",
        "1.0",
        "1e2",
        "3 u",
        "\t6",
        "6\n",
        "６",
        "+",
        "2147483648",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(any_mode, parsing.whole("v", "int"), expected) == expected
    )


def test_parses_doubles(any_mode):
    valid = {"1,5": 1.5, "-58,8": -58.8, " 7 ": 7.0, "+0.25": 0.25}
    invalid = [None, "NaN", "Infinity", "1e3", "12d", ".5", "5.", "1.250,00", "$ 12.5"]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(any_mode, parsing.parse_double("v"), expected) == expected
    )


def test_decimal_comma_can_be_disabled(spark):
    expected = {"1,5": None, "1.5": 1.5}
    assert (
        evaluate_expression(spark, parsing.parse_double("v", comma=False), expected)
        == expected
    )


def test_parses_dates(any_mode):
    invalid = [None, "2023-02-29", "2023-1-5", "2023", "31/12/2022", "2023-01-05T10:00"]
    expected = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate_expression(any_mode, parsing.day("v"), expected) == expected


def test_parse_as_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="cannot read v as binary"):
        parsing.parse_as("v", "binary")


def test_nan_is_missing_and_blank_is_not(spark):
    expected = {
        None: True,
        "NaN": True,
        " nAn ": True,
        "": False,
        " ": False,
        "s/d": False,
    }
    assert (
        evaluate_expression(spark, F.expr(parsing.missing_condition("v")), expected)
        == expected
    )


def test_normalizes_case_accents_and_whitespace(spark):
    expected = {
        "  Córdoba ": "CORDOBA",
        "Co\N{COMBINING ACUTE ACCENT}rdoba": "CORDOBA",
        "el   ñandú": "EL NANDU",
        "  ": None,
        None: None,
    }
    assert evaluate_expression(spark, text.normalize_text("v"), expected) == expected


def test_placeholder_phones_normalize_to_null(spark):
    expected = {
        "(555) 01-23": "5550123",
        "12-34": None,
        "000-000-0000": None,
        None: None,
    }
    assert evaluate_expression(spark, text.normalize_phone("v"), expected) == expected


def test_extracts_only_first_non_numeric_sequence(spark):
    expected = {"$ 1,5": "$ ", "-1.5": "", "3 u": " u", "1\n": "\n", "": ""}
    assert (
        evaluate_expression(spark, text.extract_first_non_numeric("v"), expected)
        == expected
    )
    has_match = {value: bool(match) for value, match in expected.items()}
    assert (
        evaluate_expression(spark, text.has_non_numeric_character(F.col("v")), expected)
        == has_match
    )


def test_strings_share_key_iff_edit_distance_is_one(spark):
    def is_one_edit(shorter: str, longer: str) -> bool:
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    alphabet = "a1\N{GRINNING FACE}"
    words = [
        "".join(word) for size in range(1, 5) for word in product(alphabet, repeat=size)
    ]
    results = evaluate_expression(spark, text.one_edit_keys(F.col("v")), words)
    keys = {word: set(map(bytes, results[word])) for word in words}
    for first, second in combinations(words, 2):
        assert bool(keys[first] & keys[second]) == is_one_edit(first, second), (
            first,
            second,
        )


@pytest.mark.parametrize("delimiter", delimited.DELIMITERS)
def test_split_fields_round_trips_csv_writer_output(spark, delimiter):
    rng = random.Random(1)
    expected = {}
    for _ in range(300):
        sizes = [rng.randrange(4) for _ in range(rng.randint(2, 5))]
        fields = ["".join(rng.choices('aé ",;|\\', k=size)) for size in sizes]
        line = io.StringIO()
        csv.writer(line, delimiter=delimiter, lineterminator="").writerow(fields)
        expected[line.getvalue()] = fields
    split_expr = delimited.split_fields(F.col("v"), F.lit(delimiter))
    assert evaluate_expression(spark, split_expr, expected) == expected


@pytest.mark.parametrize("delimiter", delimited.DELIMITERS)
def test_count_fields_matches_split_fields(spark, delimiter):
    lines = [
        "".join(chars) for size in range(5) for chars in product('é",;|', repeat=size)
    ]
    args = F.col("v"), F.lit(delimiter)
    expected = evaluate_expression(spark, F.size(delimited.split_fields(*args)), lines)
    assert evaluate_expression(spark, delimited.count_fields(*args), lines) == expected


def test_long_quoted_field_is_not_truncated(spark):
    expected = {'1,"' + 'a,""' * 50_000 + '"': ["1", 'a,"' * 50_000]}
    assert (
        evaluate_expression(
            spark, delimited.split_fields(F.col("v"), F.lit(",")), expected
        )
        == expected
    )


def test_delimiter_detection_prefers_comma(spark):
    expected = {"a;b,c": ",", "a|b;c": ";", "a|b": "|", "a\tb": None}
    assert (
        evaluate_expression(spark, delimited.detect_delimiter(F.col("v")), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("weights", "places", "mean"),
    [
        ({1.0: 1, 1.01: 1}, 2, 1.01),
        ({-1.0: 1, -1.01: 1}, 2, -1.01),
        ({2.0: 1, 3.0: 1}, 0, 3.0),
        ({2.0: 10**11 + 1, 3.0: 10**11}, 0, 2.0),
        ({1e20: 1, 3e20: 1}, 2, 2e20),
        ({0.0049999999999: 1}, 2, 0.0),
        ({1e14: 1, -1e14: 1, 3.015: 1}, 2, 1.01),
        ({7.0: 1, -2.0000000000002: 1}, 0, 2.0),
        ({1e300: 1, 1.0: 1}, 2, 5e299),
        ({None: 3}, 2, None),
    ],
)
def test_means_round_half_away_from_zero(spark, weights, places, mean):
    df = create_literal_df(spark, weights.items(), "v double, weight bigint")
    assert df.agg(exact.rounded_mean("v", "weight", places)).first()[0] == mean


def test_to_cents_rounds_floats_by_decimal_value(spark):
    expected = {0.1: 10, 684.04: 68404, -0.125: -13, 2.0**100: 100 * 2.0**100}
    assert (
        evaluate_expression(spark, exact.to_cents("v"), expected, "float") == expected
    )


def test_one_degree_of_latitude_is_111_km(spark):
    points_df = spark.range(1).select(
        geo.unit_vector(F.lit(-60), F.lit(-30)).alias("a"),
        geo.unit_vector(F.lit(-60), F.lit(-31)).alias("b"),
    )
    assert points_df.select(geo.chord_to_km(geo.chord("a", "b"))).first()[
        0
    ] == pytest.approx(111.19493)


def test_sql_identifiers_and_literals_are_escaped(spark):
    special_chars = "a.b `c` 'd' \\"
    row = spark.sql(
        f"SELECT {text_literal(special_chars)} AS {quoted(special_chars)}"
    ).first()
    assert row.asDict() == {special_chars: special_chars}
