"""Time series operations on yearly facts.

A year has four digits, so a series has at most 10,000 facts and always fits in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lag, lit, struct

from cropledger.keys import SERIES


def with_previous_fact(facts: DataFrame) -> DataFrame:
    """Add ``previous_year`` and ``previous_amount`` from the preceding fact in the series."""
    series_window = Window.partitionBy(*SERIES).orderBy("period_year")
    return facts.withColumns(
        {
            "previous_year": lag("period_year").over(series_window),
            "previous_amount": lag("amount").over(series_window),
        }
    )


def interpolate(facts: DataFrame) -> DataFrame:
    """Return one row per missing year within a series, with a linearly interpolated ``estimate``."""
    return (
        with_previous_fact(facts)
        .filter("period_year - previous_year > 1")
        .withColumnsRenamed(
            {"previous_year": "year_before", "period_year": "year_after"}
        )
        .selectExpr(
            "*", "explode(sequence(year_before + 1, year_after - 1)) AS period_year"
        )
        .selectExpr(
            *SERIES,
            "period_year",
            "year_before",
            "year_after",
            """(previous_amount * (year_after - period_year) + amount * (period_year - year_before))
               / (year_after - year_before) AS estimate""",
        )
    )


def with_run_id(df: DataFrame, keys: Sequence[str], year_col: str) -> DataFrame:
    """Add a ``run_id`` for each run of consecutive years (gaps and islands). Years must be distinct per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(year_col))
    return df.withColumn("run_id", col(year_col) - row_number)


def smooth_exponentially(amounts: Column, alpha: Column) -> Column:
    """Apply simple exponential smoothing to an array, returning a struct of ``level`` and ``squared_error``."""

    def make_state(level: Column, squared_error: Column) -> Column:
        return struct(level.alias("level"), squared_error.alias("squared_error"))

    def update_state(acc: Column, amount: Column) -> Column:
        error = amount - acc["level"]
        return make_state(
            acc["level"] + alpha * error, acc["squared_error"] + error * error
        )

    return aggregate(amounts, make_state(get(amounts, 0), lit(0.0)), update_state)
