"""Tidy tables for each sheet type: one row per country and period, one column per unit."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from cropledger import datasets
from cropledger.execution import broadcast_if_small, union_copartitioned
from cropledger.functions.numbers import MASS_UNITS, mass_columns, price_columns
from cropledger.functions.text import harvest_group, snake_name
from cropledger.keys import RELEASE, REPORT
from cropledger.operators.apportion import apportion_combined, split_off_pairs
from cropledger.operators.prices import months_with_annual_price
from cropledger.operators.sheets import figures
from cropledger.sources.tables import Lookups

TRADE_KEYS = ("region", "country", "ico_member", "calendar_year")


def crop_year_columns() -> list[Column]:
    """Return the key columns for a producer's crop year, derived from the output of ``figures``."""
    return [
        col("country"),
        harvest_group("section").alias("harvest_group"),
        expr("header_text AS crop_year"),
        expr("period_year AS crop_year_beg"),
        expr("period_year + 1 AS crop_year_end"),
    ]


def crop_year_amounts(sheets: DataFrame) -> DataFrame:
    """Return stocks, production, consumption and exports by crop year and harvest group."""
    return figures(sheets, *datasets.CROP_YEAR).select(
        *REPORT, *crop_year_columns(), *mass_columns("amount", col("amount"))
    )


def calendar_year_exports(sheets: DataFrame) -> DataFrame:
    return figures(sheets, datasets.CALENDAR_EXPORTS).select(
        *RELEASE,
        "country",
        expr("period_year AS calendar_year"),
        *mass_columns("exports", col("amount")),
    )


def _select_trade_columns(
    trade_figures: DataFrame, region_col: str, membership: str
) -> DataFrame:
    return trade_figures.select(
        *REPORT,
        col(region_col).alias("region"),
        "country",
        lit(membership).alias("ico_member"),
        expr("period_year AS calendar_year"),
        *mass_columns("amount", col("amount")),
    )


def member_trade(sheets: DataFrame, lookups: Lookups) -> DataFrame:
    """Return members' imports and re-exports, apportioning combined series and joining the region lookup."""
    combined_series = lookups.combined_series
    paired, unpaired = (
        figures(rows, *datasets.MEMBER_TRADE)
        for rows in split_off_pairs(sheets, combined_series)
    )
    apportioned = apportion_combined(paired, combined_series)
    country_figures = union_copartitioned(
        unpaired.select(apportioned.columns), apportioned
    )
    with_regions = country_figures.join(
        broadcast_if_small(lookups.country_regions), "country", "left"
    )
    return _select_trade_columns(with_regions, "region_name", "member")


def non_member_trade(sheets: DataFrame) -> DataFrame:
    """Return non-members' imports and re-exports, using each country's sheet section as its region."""
    return _select_trade_columns(
        figures(sheets, *datasets.NON_MEMBER_TRADE), "section", "non-member"
    )


def indicator_prices(sheets: DataFrame) -> DataFrame:
    """Return monthly indicator prices with the corresponding published annual price."""
    return months_with_annual_price(sheets).select(
        *RELEASE,
        "calendar_year",
        "calendar_month",
        "indicator_name",
        *price_columns("indicator_price", col("month_cents")),
        *price_columns("indicator_price", col("annual_cents"), "_ann"),
    )


def grower_prices(sheets: DataFrame) -> DataFrame:
    """Prices paid to growers by coffee type; a country may grow several."""
    return figures(sheets, datasets.GROWER_PRICES).select(
        *RELEASE,
        "country",
        snake_name("section").alias("indicator_name"),
        expr("period_year AS calendar_year"),
        *price_columns("price_paid", col("amount")),
    )


def measure_names(layouts: DataFrame, dataset_names: Sequence[str]) -> dict[str, str]:
    """Map each dataset to its amount column prefix, defaulting to ``amount`` if it has no layout."""
    layout_measures = layouts.filter(col("dataset").isin(*dataset_names)).select(
        "dataset", "measure_name"
    )
    return dict.fromkeys(dataset_names, "amount") | dict(layout_measures.collect())


def amount_names(measure: str) -> dict[str, str]:
    """Map each ``amount_<unit>`` column to its name in the interim table for ``measure``."""
    return {f"amount_{unit}": f"{measure}_{unit}" for unit in MASS_UNITS}


def split_by_dataset(
    amounts: DataFrame, measures: Iterable[tuple[str, str]]
) -> dict[str, DataFrame]:
    """Return one table per ``(dataset, measure)``, with its amount columns named after the measure."""
    return {
        dataset: amounts.filter(col("dataset") == dataset)
        .drop("dataset")
        .withColumnsRenamed(amount_names(measure))
        for dataset, measure in measures
    }


def interim_tables(sheets: DataFrame, lookups: Lookups) -> dict[str, DataFrame]:
    """Build the eleven interim tables, keyed by dataset name."""
    tables = {
        datasets.CALENDAR_EXPORTS: calendar_year_exports(sheets),
        datasets.INDICATOR_PRICES: indicator_prices(sheets),
        datasets.GROWER_PRICES: grower_prices(sheets),
    }
    measures = measure_names(lookups.sheet_layouts, datasets.CROP_YEAR + datasets.TRADE)
    for amounts, dataset_names in (
        (crop_year_amounts(sheets), datasets.CROP_YEAR),
        (member_trade(sheets, lookups), datasets.MEMBER_TRADE),
        (non_member_trade(sheets), datasets.NON_MEMBER_TRADE),
    ):
        tables |= split_by_dataset(
            amounts, [(name, measures[name]) for name in dataset_names]
        )
    return tables
