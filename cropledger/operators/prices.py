"""Parse the indicator and retail price sheets, which don't use the standard year-by-country layout.

The indicator sheet has one column per indicator, and each year row is followed by its month rows. Annual
prices always come from the year row and are never averaged from the months. The retail sheet has footnotes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    get,
    lag,
    lit,
    min_by,
    regexp_extract,
    when,
)

from cropledger.datasets import INDICATOR_PRICES, RETAIL_PRICES
from cropledger.functions.text import snake_name, strip
from cropledger.keys import INDICATOR, RELEASE, REPORT
from cropledger.operators.facts import last_in_sheet_order
from cropledger.operators.measures import attach_measures, left_join_by_window
from cropledger.operators.sheets import has_numeric_cell, unpivot, unpivot_years

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_INDICATOR_YEAR = (*INDICATOR, "calendar_year")


def indicator_cells(sheets: DataFrame) -> DataFrame:
    """Unpivot each year or month row into one row per indicator, with ``calendar_year`` and ``amount``."""
    body = sheets.filter(
        f"dataset = '{INDICATOR_PRICES}' AND row_role IN ('year', 'month')"
    )
    return unpivot(
        body.withColumn("first_cell", get("cells", 0)), "header_names", "indicator_name"
    ).selectExpr(
        *REPORT,
        "row_no",
        "col_no",
        "row_role",
        "label",
        "first_cell",
        "cell_text",
        "amount",
        "block_year AS calendar_year",
        "indicator_name",
    )


def months_with_annual_price(sheets: DataFrame) -> DataFrame:
    """Join each monthly price (``month_cents``) to every matching year-row price (``annual_cents``)."""
    measures = {"annual_cents": "row_role = 'year'"}
    months = attach_measures(
        indicator_cells(sheets),
        _INDICATOR_YEAR,
        "row_role = 'month'",
        measures,
        "amount",
    )
    return months.selectExpr(
        *_INDICATOR_YEAR,
        "first_cell AS calendar_month",
        "amount AS month_cents",
        "annual_cents",
    )


def _filter_year_and_january_rows(sheets: DataFrame) -> DataFrame:
    return sheets.filter("row_role = 'year' OR get(cells, 0) = 'January'")


def january_benchmarks(sheets: DataFrame) -> DataFrame:
    """Return the ``annual_cents`` joined to each January row as the benchmark for that year.

    A year without a January row has no benchmark, and duplicate rows or columns produce several.
    """
    return months_with_annual_price(_filter_year_and_january_rows(sheets)).select(
        *_INDICATOR_YEAR, "annual_cents"
    )


def annual_prices(sheets: DataFrame, *, require_january: bool = False) -> DataFrame:
    """Return the last positive year-row price per release, indicator and year as ``annual_cents``."""
    if require_january:
        year_window = Window.partitionBy(*REPORT, "block_year")
        has_january = expr("bool_or(row_role = 'month')").over(year_window)
        sheets = (
            _filter_year_and_january_rows(sheets)
            .withColumn("dated", has_january)
            .filter("dated")
        )
    cells = indicator_cells(sheets.filter("row_role = 'year'"))
    last_prices = last_in_sheet_order(cells, _INDICATOR_YEAR, "amount", "amount > 0")
    return last_prices.withColumnRenamed("amount", "annual_cents")


def extract_monthly_quotes(sheets: DataFrame) -> DataFrame:
    """Return the last positive price per release, indicator, year and ``month_no`` as ``price_cents``."""
    month_rows = sheets.filter(col("label").isin(*MONTHS)).filter(
        "block_year IS NOT NULL"
    )
    month_no = (
        array_position(lit(list(MONTHS)), col("label")).cast("int").alias("month_no")
    )
    last_prices = last_in_sheet_order(
        indicator_cells(month_rows),
        [*_INDICATOR_YEAR, month_no],
        "amount",
        "amount > 0",
    )
    return last_prices.withColumnRenamed("amount", "price_cents")


def with_previous_month(quotes: DataFrame) -> DataFrame:
    """Add ``month_index`` (a sequential month number across years), ``previous_cents`` and ``log_return``.

    The last two are null if the immediately preceding month has no quote.
    """
    month_window = Window.partitionBy(*INDICATOR).orderBy("month_index")
    is_consecutive = lag("month_index").over(month_window) == col("month_index") - 1
    return (
        quotes.withColumn("month_index", expr("calendar_year * 12 + month_no - 1"))
        .withColumn(
            "previous_cents",
            when(is_consecutive, lag("price_cents").over(month_window)),
        )
        .withColumn("log_return", expr("ln(price_cents / previous_cents)"))
    )


def attach_annual_price(grower_facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join ``annual_cents`` for the coffee type named by each fact's section."""
    keyed_facts = grower_facts.withColumnRenamed(
        "period_year", "calendar_year"
    ).withColumn("indicator_name", snake_name("section"))
    return left_join_by_window(keyed_facts, prices, _INDICATOR_YEAR)


def retail_cells(sheets: DataFrame) -> DataFrame:
    """Unpivot each retail row that has a price into one row per year column, resolving its footnote.

    A label such as ``Malta 1`` refers to the first row that starts with ``1 `` and has no prices.
    """
    year_cells = expr(
        "filter(cells, (cell, at) -> at > 0 AND get(header_years, at) IS NOT NULL)"
    )
    footnote_marker = when(
        col("priced"), regexp_extract("label", r" ([0-9])\z", 1)
    ).otherwise(regexp_extract("label", r"\A([0-9]) ", 1))
    first_footnote = min_by(
        strip(expr("substring(label, 3)")),
        expr("if(priced OR mark = '', NULL, row_no)"),
    )
    footnote_window = Window.partitionBy(
        *REPORT, "mark", expr("if(mark = '', row_no, NULL)")
    )
    priced_rows = (
        sheets.filter(
            f"dataset = '{RETAIL_PRICES}' AND row_role = 'entry' AND label != ''"
        )
        .withColumn("priced", has_numeric_cell(year_cells))
        .withColumn("mark", footnote_marker)
        .withColumn("footnote", first_footnote.over(footnote_window))
        .filter("priced")
        .withColumn("country", strip(expr("left(label, length(label) - length(mark))")))
    )
    return unpivot_years(priced_rows).selectExpr(
        *RELEASE,
        "row_no",
        "col_no",
        "country",
        "period_year AS calendar_year",
        "amount AS retail_dollars_per_lb",
        "footnote",
    )


def retail_prices(sheets: DataFrame) -> DataFrame:
    """Return the last positive ``retail_dollars_per_lb`` per release, country and year."""
    return last_in_sheet_order(
        retail_cells(sheets),
        [*RELEASE, "country", "calendar_year"],
        "retail_dollars_per_lb",
        "retail_dollars_per_lb > 0",
    )
