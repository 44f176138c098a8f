"""Output tables for the dashboard. Each release is processed independently."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from cropledger import datasets
from cropledger.execution import run_concurrently, spread, union_copartitioned
from cropledger.functions.numbers import MASS_UNITS, mass_columns, price_columns
from cropledger.keys import INDICATOR, RELEASE
from cropledger.operators import ledger
from cropledger.operators.measures import (
    attach_measures,
    left_join_by_window,
    pair_measures,
)
from cropledger.operators.population import (
    COUNTS,
    IMPORTERS,
    PRODUCERS,
    attach_population,
    resolve_aliases,
)
from cropledger.operators.prices import january_benchmarks
from cropledger.operators.sheets import SHEET_POSITION, figures
from cropledger.operators.structure import Skew
from cropledger.plans import interim
from cropledger.sources.tables import Lookups

WATERFALL_POINTS = 20


def stock_ledger(sheets: DataFrame, units: Sequence[str] = ("1k_bags",)) -> DataFrame:
    """Return one row per opening stock figure, with that crop year's flows and the resulting balance.

    Flows with no opening stock for their country and crop year are excluded.
    """
    measure_filters = {
        name: f"dataset = '{dataset}'"
        for name, dataset in datasets.LEDGER_INPUTS.items()
    }
    is_opening_stock = measure_filters.pop("openstock")
    figure_expr = f"struct({SHEET_POSITION} AS position, amount)"
    aligned = attach_measures(
        figures(sheets, *datasets.CROP_YEAR),
        [*RELEASE, "country", "section", "header_text"],
        is_opening_stock,
        measure_filters,
        figure_expr,
    ).withColumn("openstock", expr(figure_expr))
    flows = aligned.select(
        *RELEASE,
        *interim.crop_year_columns(),
        *[expr(f"{name}.position AS {name}_position") for name in ledger.INPUTS],
        *[
            column
            for name in ledger.INPUTS
            for column in mass_columns(name, col(f"{name}.amount"), units)
        ],
    )
    order_cols = ["crop_year_beg", *[f"{name}_position" for name in ledger.INPUTS]]
    balances = ledger.roll_forward(
        flows, by=RELEASE, entity="country", order=order_cols, units=units
    )
    return balances.select(
        *RELEASE,
        "country",
        "harvest_group",
        "crop_year",
        "crop_year_beg",
        "crop_year_end",
        *[
            f"{name}_{unit}"
            for name in ledger.INPUTS + ledger.RESULTS
            for unit in units
        ],
    )


def trade_flows(sheets: DataFrame, lookups: Lookups) -> DataFrame:
    """Pair imports with re-exports for members and non-members. A missing measure is null."""
    amounts = union_copartitioned(
        interim.member_trade(sheets, lookups), interim.non_member_trade(sheets)
    )
    is_import = f"dataset IN ('{datasets.IMPORTS}', '{datasets.NON_MEMBER_IMPORTS}')"
    keys = [*RELEASE, *interim.TRADE_KEYS]
    return pair_measures(amounts, keys, is_import, "amount_1k_bags").select(
        *keys,
        *mass_columns("imports", col("first")),
        *mass_columns("re_exports", col("second")),
    )


def _with_calendar_population(
    df: DataFrame, population: DataFrame, lookups: Lookups, alias_set: str
) -> DataFrame:
    resolved_df = resolve_aliases(df, lookups.country_aliases, alias_set)
    return attach_population(resolved_df, population, "calendar_year").select(
        *df.columns, *COUNTS
    )


def producer_cropyear(
    sheets: DataFrame, population: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the stock ledger in three units, with the population at each year's start, middle and end."""
    balances = stock_ledger(sheets, MASS_UNITS)
    df = resolve_aliases(balances, lookups.country_aliases, PRODUCERS)
    start_year_cols = {
        "population_boy": "population_beg",
        "population_mid": "population_mid",
    }
    end_year_cols = {"population_boy": "population_end"}
    df = attach_population(df, population, "crop_year_beg", start_year_cols)
    df = attach_population(df, population, "crop_year_end", end_year_cols)
    return df.select(
        *balances.columns, *start_year_cols.values(), *end_year_cols.values()
    )


def sort_within_releases(df: DataFrame, skew: Skew) -> DataFrame:
    """Cluster rows by release and sort each release by country and year.

    A release normally occupies a single partition already and is sorted within it. Oversized
    releases use a range-partitioned sort, which splits them across consecutive files.
    """
    order_cols = [*RELEASE, asc_nulls_last("country"), "crop_year_beg"]
    if skew is Skew.OVERSIZED:
        return df.orderBy(*order_cols)
    return spread(df, RELEASE).sortWithinPartitions(*order_cols)


def exports_calyear(
    sheets: DataFrame, population: DataFrame, lookups: Lookups
) -> DataFrame:
    exports = interim.calendar_year_exports(sheets)
    return _with_calendar_population(exports, population, lookups, PRODUCERS)


def imports_re_exports(
    sheets: DataFrame, population: DataFrame, lookups: Lookups
) -> DataFrame:
    return _with_calendar_population(
        trade_flows(sheets, lookups), population, lookups, IMPORTERS
    )


def grower_vs_indicator(sheets: DataFrame) -> DataFrame:
    """Prices paid to growers beside the annual benchmark of the same coffee type and year."""
    prices = interim.grower_prices(sheets)
    return left_join_by_window(
        prices, january_benchmarks(sheets), [*INDICATOR, "calendar_year"]
    ).select(
        *prices.columns, *price_columns("indicator_price", col("annual_cents"), "_ann")
    )


def waterfall_points(
    releases: DataFrame, num_points: int = WATERFALL_POINTS
) -> DataFrame:
    """Generate points 1 to ``num_points`` per release for the dashboard's waterfall chart."""
    return releases.selectExpr(
        *RELEASE, f"explode(sequence(1L, {num_points})) AS point"
    )


TABLES: dict[str, Callable[[DataFrame, DataFrame, Lookups], DataFrame]] = {
    "producer_cropyear": producer_cropyear,
    "exports_calyear": exports_calyear,
    "imports_re_exports": imports_re_exports,
    "grower_vs_indicator": lambda sheets, _population, _lookups: grower_vs_indicator(
        sheets
    ),
}


def all_tables(
    sheets: DataFrame,
    population: DataFrame,
    lookups: Lookups,
    releases: DataFrame,
    skew: Skew,
) -> dict[str, DataFrame]:
    """Build the five output tables for ``releases``. ``sheets`` must contain only those releases."""
    plans = [
        partial(build_table, sheets, population, lookups)
        for build_table in TABLES.values()
    ]
    tables = dict(zip(TABLES, run_concurrently(sheets.sparkSession, plans)))
    ledger_table = sort_within_releases(tables["producer_cropyear"], skew)
    return tables | {
        "producer_cropyear": ledger_table,
        "tableau_waterfall": waterfall_points(releases),
    }
