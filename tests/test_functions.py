import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cropledger.functions import numbers, text


def _apply(spark, function, values: list, dtype: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


# Synthetic cell values, many of them deliberately malformed.
TEXT_CASES = {
    text.strip: {
        "\t\xa0a b\N{IDEOGRAPHIC SPACE}\n": "a b",
        "\x1fa\N{ZERO WIDTH SPACE}": "\x1fa\N{ZERO WIDTH SPACE}",
        " ": "",
        None: None,
    },
    text.number_of: {
        **{
            "12": 12.0,
            "+7": 7.0,
            "-.5": -0.5,
            "5.": 5.0,
            "\xa01.5E+02\n": 150.0,
            "1" + "0" * 40: 1e40,
        },
        **dict.fromkeys(
            [
                "",
                ".",
                "NaN",
                "inf",
                "1,5",
                "12f",
                "12d",
                "0x1p3",
                "1e999",
                "1 2",
                "٣",
                None,
            ]
        ),
    },
    text.year_of: {
        **{"1994": 1994, "1994.0": 1994, "1994/95": 1994, "00071": 7},
        **dict.fromkeys([" 1994", "199", "199\n", "-199", "١٩٩٤", "", None]),
    },
    text.snake_name: {
        "Other \nMilds": "other_milds",
        "Other\nMilds": "othermilds",
        " É  b": "_é__b",
    },
    text.harvest_group: {"April group": "April", None: None},
    text.dataset_name: {
        "1e - Exports - crop year.xlsx": "exports_crop_year",
        "5b - Non-member re-exports.xlsx": "non_member_re_exports",
        "Türkiye (2).xlsx": "türkiye_2_",
        "Copy of 1e - A.xlsx": "copy_of_1e_a",
    },
}


@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, _apply(spark, function, list(cases)))) == cases


def test_round_balance_matches_numpy(spark):
    values = [thousandths / 1000 for thousandths in range(-5000, 5001)]
    assert _apply(spark, numbers.round_balance, values, "double") == list(
        np.round(values, 2)
    )


def test_unit_conversion_applies_factors_sequentially(spark):
    rng = random.Random(0)
    bags = [rng.uniform(0, 1e5) for _ in range(500)]
    assert _apply(spark, numbers.to_lb, bags, "double") == [
        x * 1000 * 60 * 2.20462262185 for x in bags
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.surplus, [2.0, 0.0, 0.0, 0.0]),
        (numbers.shortfall, [0.0, 0.0, 4.0, 0.0]),
        (lambda divisor: numbers.ratio(lit(1), divisor), [0.5, None, None, None]),
    ],
)
def test_numeric_functions_handle_signs_and_nulls(spark, function, expected):
    assert _apply(spark, function, [2.0, 0.0, -4.0, None], "double") == expected
