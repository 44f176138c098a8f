"""Impute a sheet's missing values as the product of a series factor and a year factor.

Series factors (``size``) and year factors (``levels``) are fitted alternately to a report's positive facts,
with year factors initialised to 1 (iterative proportional fitting). A (series, year) pair is imputed if
both have a factor but the pair has no fact, whether positive, zero or negative.

A report's series are hash-partitioned into blocks, whose number depends on its fact count. Most reports fit
in one block and run all iterations locally, with no shuffle between them. For larger reports, each iteration
joins the year factors to every block and aggregates a sum per year. Years have four digits, which bounds the
per-year arrays, so a report can have any number of rows and columns.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    row_number,
    size,
    try_divide,
    zip_with,
)

from cropledger.execution import (
    broadcast_if_small,
    build_key_filter,
    register_pickle_by_value,
    spread,
)
from cropledger.keys import REPORT, SERIES
from cropledger.storage.scratch import materialize

FACTS_PER_BLOCK = 1 << 18
_ITERATIONS_PER_PLAN = 5
_YEAR_COUNT = 10_000
_FITTED_SCHEMA = (
    "publisher_id bigint, release_id bigint, dataset string, names array<struct<section: string, country: string>>, "
    "places array<array<int>>, sizes array<double>, years array<int>, last array<double>"
)


def _eligible_years(facts: DataFrame) -> DataFrame:
    """Return each report's years with positive facts, with a 0-based index (``place``), ``total`` and block count."""
    report_window = Window.partitionBy(*REPORT)
    return (
        facts.filter("amount > 0")
        .groupBy(*REPORT, "period_year")
        .agg(F.sum("amount").alias("total"), count("*").alias("facts"))
        .withColumn(
            "place", row_number().over(report_window.orderBy("period_year")) - 1
        )
        .withColumn(
            "blocks", ceil(F.sum("facts").over(report_window) / FACTS_PER_BLOCK)
        )
    )


def _eligible_series(facts: DataFrame, years: DataFrame) -> DataFrame:
    """Return series with positive facts, with year indices for all facts (``reported``) and positives (``counted``)."""
    return (
        facts.join(years.drop("total", "facts"), [*REPORT, "period_year"])
        .groupBy(*SERIES, expr("pmod(xxhash64(section, country), blocks) AS block"))
        .agg(
            expr("sum(if(amount > 0, amount, NULL)) AS total"),
            expr("sort_array(collect_list(if(amount > 0, place, NULL))) AS counted"),
            collect_list("place").alias("reported"),
        )
        .filter("total IS NOT NULL")
    )


def _collect_by_year_index(value: str) -> str:
    return f"sort_array(collect_list(struct(place, {value} AS value))).value"


def _with_series_factors(series: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each series to its report and compute its factor (``size``) from the year factors (``levels``)."""
    report_blocks = reports.withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    series_factor = expr(
        "try_divide(total, aggregate(counted, 0D, (sum, place) -> sum + levels[place]))"
    )
    return series.join(report_blocks.hint("merge"), [*REPORT, "block"]).withColumn(
        "size", series_factor
    )


def _with_year_factors(reports: DataFrame, fitted_series: DataFrame) -> DataFrame:
    """Add each report's year factors (``levels``), computed from its series factors."""
    weights = (
        fitted_series.select(*REPORT, "size", explode("counted").alias("place"))
        .groupBy(*REPORT, "place")
        .agg(F.sum("size").alias("weight"))
        .groupBy(*REPORT)
        .agg(expr(f"{_collect_by_year_index('weight')} AS weights"))
    )
    year_factors = zip_with("totals", "weights", try_divide)
    return (
        reports.join(weights.hint("merge"), list(REPORT))
        .withColumn("levels", year_factors)
        .drop("weights")
    )


def _estimate_missing_years(fitted_series: DataFrame) -> DataFrame:
    """Estimate each unreported year as the series factor (``size``) times the final year factor (``last``)."""
    missing_index_expr = (
        "explode(array_except(sequence(0, size(years) - 1), reported)) AS place"
    )
    return fitted_series.selectExpr("*", missing_index_expr).selectExpr(
        *SERIES, "years[place] AS period_year", "size * last[place] AS estimate"
    )


def _fit_across_blocks(facts: DataFrame, iterations: int) -> DataFrame:
    """Fit the series of reports of any size, shuffling on every iteration."""
    years = materialize(_eligible_years(facts))
    series = materialize(_eligible_series(facts, years))
    reports = materialize(
        years.groupBy(*REPORT, "blocks").agg(
            expr(f"{_collect_by_year_index('period_year')} AS years"),
            expr(f"{_collect_by_year_index('total')} AS totals"),
        )
    )
    fitted = reports.withColumn("levels", expr("array_repeat(1D, size(years))"))
    for remaining in reversed(range(iterations - 1)):
        fitted = _with_year_factors(reports, _with_series_factors(series, fitted))
        if remaining % _ITERATIONS_PER_PLAN == 0:
            fitted = materialize(fitted)
    final_factors = _with_year_factors(
        reports, _with_series_factors(series, fitted)
    ).selectExpr(*REPORT, "levels AS last")
    return _with_series_factors(series, fitted.join(final_factors, list(REPORT)))


def _factors(
    series_idx: np.ndarray, years: np.ndarray, amounts: np.ndarray, iterations: int
) -> tuple[pa.Array, pa.Array]:
    """Fit series and year factors, given each fact's 0-based series and year index. Division by zero yields null."""
    series_totals = np.bincount(series_idx, amounts)
    year_totals = np.bincount(years, amounts)
    year_factors = np.ones(len(year_totals))
    year_null_mask = np.zeros(len(year_totals), bool)
    with np.errstate(all="ignore"):
        for _ in range(iterations):
            series_weights = np.bincount(series_idx, year_factors[years])
            series_null_mask = series_weights == 0
            series_null_mask[series_idx[year_null_mask[years]]] = True
            series_factors = np.where(
                series_null_mask, 0, series_totals / series_weights
            )
            year_weights = np.bincount(years, series_factors[series_idx])
            year_factors, year_null_mask = year_totals / year_weights, year_weights == 0
    return pa.array(series_factors, mask=series_null_mask), pa.array(
        year_factors, mask=year_null_mask
    )


def _fit_batch(reports: pa.RecordBatch, iterations: int) -> pa.RecordBatch:
    """Fit a batch of reports at once. Their series and year indices are disjoint, so the fits are independent."""
    series_years = reports["years"].flatten()
    amounts = reports["amounts"].flatten().flatten().to_numpy()
    series_counts, fact_counts = (
        lists.value_lengths().to_numpy() for lists in (reports["years"], series_years)
    )
    series_idx = np.repeat(np.arange(len(fact_counts)), fact_counts)
    report_idx = np.repeat(np.arange(len(reports)), series_counts)[series_idx]
    report_year = report_idx * _YEAR_COUNT + series_years.flatten().to_numpy()

    is_positive = amounts > 0
    fitted_years = np.unique(report_year[is_positive])
    year_idx = np.searchsorted(fitted_years, report_year)
    series_factors, year_factors = _factors(
        series_idx[is_positive], year_idx[is_positive], amounts[is_positive], iterations
    )

    year_offsets = np.searchsorted(
        fitted_years, np.arange(len(reports) + 1) * _YEAR_COUNT
    )
    local_year_idx = np.where(
        fitted_years.take(year_idx, mode="clip") == report_year,
        year_idx - year_offsets[report_idx],
        -1,
    )
    series_offsets, fact_offsets = (
        np.append(0, counts.cumsum()) for counts in (series_counts, fact_counts)
    )
    to_list_array = pa.ListArray.from_arrays
    return (
        reports.select([*REPORT, "names"])
        .append_column(
            "places",
            to_list_array(
                series_offsets,
                to_list_array(fact_offsets, local_year_idx.astype(np.int32)),
            ),
        )
        .append_column("sizes", to_list_array(series_offsets, series_factors))
        .append_column(
            "years",
            to_list_array(year_offsets, (fitted_years % _YEAR_COUNT).astype(np.int32)),
        )
        .append_column("last", to_list_array(year_offsets, year_factors))
    )


def _fit_within_blocks(series: DataFrame, iterations: int) -> DataFrame:
    """Fit the series of single-block reports, using one shuffle for all iterations."""

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_fit_batch(batch, iterations) for batch in batches if len(batch))

    register_pickle_by_value(fit_partition)
    reports = (
        spread(series.filter("counted > 0"), REPORT)
        .groupBy(*REPORT)
        .agg(
            expr(
                "sort_array(collect_list(struct(struct(section, country) AS name, years, amounts))) AS series"
            )
        )
        .selectExpr(
            *REPORT,
            "series.name AS names",
            "series.years AS years",
            "series.amounts AS amounts",
        )
    )
    return (
        reports.mapInArrow(fit_partition, _FITTED_SCHEMA)
        .selectExpr("*", "posexplode(names) AS (offset, name)")
        .selectExpr(
            *REPORT,
            "name.*",
            "places[offset] AS reported",
            "sizes[offset] AS size",
            "years",
            "last",
        )
    )


def fill_gaps(facts: DataFrame, iterations: int) -> DataFrame:
    """Return one row per imputed value, with its series key, ``period_year`` and ``estimate``."""
    series = materialize(
        facts.groupBy(*SERIES)
        .agg(
            expr("sort_array(collect_list(struct(period_year, amount))) AS facts"),
            expr("count_if(amount > 0) AS counted"),
        )
        .selectExpr(
            *SERIES, "facts.period_year AS years", "facts.amount AS amounts", "counted"
        )
    )
    fact_counts = series.groupBy(*REPORT).agg(F.sum(size("years")).alias("facts"))
    large_report_keys = materialize(
        fact_counts.filter(col("facts") > FACTS_PER_BLOCK).select(*REPORT)
    )
    if large_report_keys.isEmpty():
        return _estimate_missing_years(_fit_within_blocks(series, iterations))
    small_report_series = series.join(
        broadcast_if_small(large_report_keys), list(REPORT), "left_anti"
    )
    large_report_facts = build_key_filter(large_report_keys)(series).selectExpr(
        *SERIES, "inline(arrays_zip(years, amounts)) AS (period_year, amount)"
    )
    large_report_fits = _fit_across_blocks(materialize(large_report_facts), iterations)
    return _estimate_missing_years(
        _fit_within_blocks(small_report_series, iterations)
    ).union(_estimate_missing_years(large_report_fits))
