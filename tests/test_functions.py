"""Test string cleaning, type conversion and key splitting. The malformed values are synthetic."""

import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelbook.functions.conversion import get_conversion_error, convert
from keelbook.functions.keys import split_boat_key, split_key
from keelbook.functions.text import WHITE_SPACE, clean_text, equals_ignore_case

CONVERSION_CASES = {
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
        **dict.fromkeys(["2023-02-29", "0000-01-01"], "bad_type"),
        **dict.fromkeys(["2024", "2024-1-1", "2024-01-01\n"], "bad_type"),
    },
    "int": {
        "-2147483648": -(2**31),
        "+" + "0" * 40 + "7": 7,
        "2147483648": "overflow",
        **dict.fromkeys(["", "1.0", " 1", "\N{ARABIC-INDIC DIGIT ONE}"], "bad_type"),
    },
    "decimal(5,2)": {
        "999.994": Decimal("999.99"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 50: Decimal(0),
        **dict.fromkeys(["999.995", "1" * 50], "overflow"),
        **dict.fromkeys(["1e2", ".5", "5.", "NaN"], "bad_type"),
    },
    "boolean": {
        "tRuE": True,
        "false": False,
        **dict.fromkeys(["t", "1", "true "], "bad_type"),
    },
}


def evaluate_columns(spark, texts, *columns) -> list[tuple]:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [tuple(row) for row in df.select(*columns).collect()]


def test_whitespace_matches_unicode_definition():
    assert set(WHITE_SPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))


def test_clean_text_trims_only_leading_and_trailing_whitespace(spark):
    texts = [
        None,
        WHITE_SPACE,
        f"{WHITE_SPACE}a \tb{WHITE_SPACE}",
        "\N{ZERO WIDTH SPACE}à",
    ]
    assert evaluate_columns(spark, texts, clean_text("text")) == [
        ((text or "").strip(),) for text in texts
    ]


def test_equals_ignore_case_allows_surrounding_whitespace(spark):
    texts = [
        "",
        "add",
        "AdD\n",
        f"{WHITE_SPACE}ADD{WHITE_SPACE}",
        "a dd",
        "added",
        "x\nadd",
    ]
    texts += ["àdd", *(f"{chr(code)}add" for code in range(0x3002))]
    expected = [(text.strip().lower() == "add",) for text in texts]
    assert (
        evaluate_columns(spark, texts, F.expr(equals_ignore_case("text", "add")))
        == expected
    )


@pytest.mark.parametrize("data_type", CONVERSION_CASES)
def test_conversion_returns_value_or_error(spark, data_type):
    cases = {**CONVERSION_CASES[data_type], None: None}
    columns = (convert("text", data_type), get_conversion_error("text", data_type))
    expected = [(None, v) if isinstance(v, str) else (v, None) for v in cases.values()]
    assert evaluate_columns(spark, cases, *columns) == expected


def test_keys_split_from_the_left(spark):
    cases = {
        "a|||b": (["a", "|b"], ["a", "|b"]),
        "a || b": (["a", "b"], ["a ", " b"]),
        "a||b||c": (None, ["a", "b||c"]),
        "a|| ": (None, ["a", " "]),
        "||": (None, ["", ""]),
        "a|b": (None, None),
    }
    actual = evaluate_columns(
        spark, cases, split_key("text", 2), split_boat_key("text")
    )
    assert actual == list(cases.values())
