import struct
from datetime import date

import pytest

from basketweave.functions.dates import (
    day_of,
    recency,
    sales_month,
    shorten_date,
    year_of,
)
from basketweave.functions.hashing import string_bucket
from basketweave.functions.numbers import finite, significant
from basketweave.functions.text import strip_leading_zeros, strip_quotes


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(function("x")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (strip_quotes, {'"a""b"': "ab", "'a'": "'a'", None: None}),
        (
            strip_leading_zeros,
            {
                "007": "7",
                "000": "000",
                "0A0": "A0",
                "100": "100",
                " 07": " 07",
                "0\n": "\n",
                "": "",
            },
        ),
        (
            shorten_date,
            {
                "11/1/2000": "11/1/00",
                "01/02/2001": "01/02/01",
                "1/2/5": "1/2/5",
                "1/200/30": "1/200/30",
            },
        ),
        (
            sales_month,
            {"1/2/20-12": "20-01", "11/2/5-a/1-b": "5-11", "123/4/19-7": "19-123"},
        ),
        (
            year_of,
            {
                "2018-02-30": 2018,
                "2018": 2018,
                "2018 x": 2018,
                "20180": None,
                "3/4/2018": None,
                "2018\n": None,
            },
        ),
        (
            day_of,
            {
                "2020-02-29 x": date(2020, 2, 29),
                "2019-02-29": None,
                "2019-2-1": None,
                "2019": None,
                "": None,
            },
        ),
        (recency, {"2018-x": "2018-x", "2018": "", "yesterday": "", None: ""}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


@pytest.mark.parametrize("n_buckets", [2, 7, 32])
def test_string_bucket_matches_java_hash_code(spark, n_buckets):
    def java_hash(text):
        h = 0
        for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
            h = (31 * h + code_unit + 2**31) % 2**32 - 2**31
        return h

    texts = [
        "",
        "a",
        "11/1/00-12",
        "Südfeld",
        "\U0001f35cx\U00010000",
        "\0\n",
        "long " * 500,
    ]
    expected = [java_hash(text) % n_buckets for text in texts]
    assert evaluate(spark, lambda c: string_bucket(c, n_buckets), [*texts, None]) == [
        *expected,
        0,
    ]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, finite, values, "double") == [1.5, None, None, None, None]


def test_rounding_to_significant_digits_preserves_ties(spark):
    rounding_boundary = 123.45703125
    pairs = [
        (0.1 + 0.2, 0.3),
        (9.99999999999999, 10.0),
        (rounding_boundary - 1e-13, rounding_boundary + 1e-13),
        (0.0, 0.0),
    ]
    rounded_left, rounded_right = (
        evaluate(spark, significant, values, "double") for values in zip(*pairs)
    )
    assert rounded_left == rounded_right
    assert evaluate(spark, significant, [1.0000000014, -12345678904.0], "double") == [
        1.000000001,
        -12345678900.0,
    ]
