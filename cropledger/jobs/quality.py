"""Data quality checks for records that transformations would otherwise silently drop or duplicate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    median,
    transform,
    when,
)

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.execution import broadcast_if_small
from cropledger.functions.numbers import ratio
from cropledger.functions.text import number_of, strip, year_of
from cropledger.keys import RELEASE, REPORT, SERIES, SHEET
from cropledger.operators.layouts import audit_layouts
from cropledger.operators.releases import row_block, row_mask, with_missing_datasets
from cropledger.operators.series import with_previous_fact
from cropledger.operators.sheets import (
    cut_rows,
    filter_entry_rows,
    has_numeric_cell,
    unpivot,
    unpivot_years,
    filter_year_by_country,
)
from cropledger.operators.structure import HEADER_ROW, classify_stored_rows
from cropledger.plans.published import stock_ledger
from cropledger.storage.store import TableStore, publish

GRAND_TOTAL = "Total"

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


class BadCellsError(ValueError):
    """Raised when value cells contain non-numeric text."""


def release_completeness(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each release has every required dataset, and write incomplete releases to ``hold_list``."""
    archive = Archive(spark, tables_dir)
    blocks = (
        archive.rows()
        .groupBy(*SHEET, row_block())
        .agg(count("*").alias("stored"), row_mask())
    )
    report_stats = blocks.groupBy(*REPORT).agg(
        expr("count(DISTINCT file_name) - 1 AS superseded"),
        expr("sum(stored - bit_count(row_mask)) AS replayed"),
    )
    completeness = with_missing_datasets(
        report_stats,
        archive.layouts,
        expr("count_if(is_required IS NULL) AS unclaimed_datasets"),
        F.sum("superseded").alias("superseded_sheets"),
        F.sum("replayed").alias("replayed_rows"),
    ).selectExpr(
        *RELEASE,
        "CAST(size(present) AS bigint) AS required_present",
        "array_join(missing, ',') AS missing_datasets",
        "size(missing) = 0 AS is_complete",
        "unclaimed_datasets",
        "superseded_sheets",
        "replayed_rows",
    )
    with TableStore(spark, output_dir).transaction() as txn:
        written = txn.replace("release_completeness", completeness)
        incomplete = written.filter("NOT is_complete").select(
            *RELEASE, "missing_datasets"
        )
        txn.replace("hold_list", incomplete)
    return written


def sheet_layout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find sheets that violate their expected layout and would lose or misplace data."""
    return audit_layouts(Archive(spark, tables_dir).sheets())


def bad_cell_quarantine(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine non-numeric value cells, which parse to null, in ``bad_cells``.

    With ``strict``, raise ``BadCellsError`` after writing them, if there are any.
    """
    value_rows = (
        Archive(spark, tables_dir)
        .sheets()
        .filter("row_role IN ('year', 'month') OR (row_role = 'entry' AND has_layout)")
    )
    reason = (
        when(strip("cell_text") == "", "blank")
        .when(col("cell_text").rlike("[0-9]"), "malformed")
        .otherwise("placeholder")
    )
    bad_cells = (
        unpivot(value_rows, "header", "heading")
        .filter("cell_text IS NOT NULL AND amount IS NULL")
        .filter((col("row_role") != "entry") | year_of("heading").isNotNull())
        .select(
            *REPORT, "row_no", "col_no", "label", "cell_text", reason.alias("reason")
        )
    )
    written = publish(bad_cells, "bad_cells", output_dir)
    if strict and (example := written.first()):
        raise BadCellsError(
            f"{written.count()} cells are not numbers, such as {example.asDict()}"
        )
    return written


def repeated_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate keys within a sheet, which cause fan-out when measures are joined."""
    return (
        Archive(spark, tables_dir)
        .figures()
        .fillna("", ["section", "country"])
        .groupBy(*SERIES, "period_year", "amount")
        .count()
        .groupBy(*SERIES, "period_year")
        .agg(
            F.sum("count").alias("copies"),
            count("amount").alias("distinct_amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter("copies > 1")
    )


def subtotal_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile published section subtotals and grand totals against the country rows they cover."""
    body_rows = filter_year_by_country(Archive(spark, tables_dir).sheets()).filter(
        f"row_role IN ('entry', 'marker') OR (row_role = 'dropped' AND label = '{GRAND_TOTAL}')"
    )
    is_total = f"row_role = 'marker' OR label = '{GRAND_TOTAL}'"
    # Aggregate entries to one row per section and column, keeping each total as a separate row.
    aggregated = (
        unpivot_years(body_rows)
        .groupBy(
            *REPORT,
            "col_no",
            "period_year",
            "marker_row",
            expr(f"if({is_total}, row_no, NULL) AS row_no"),
            expr(f"if({is_total}, label, NULL) AS label"),
        )
        .agg(
            F.max("amount").alias("reported"),
            expr("count(if(row_role = 'entry', amount, NULL)) AS amounts"),
            expr("sum(if(row_role = 'entry', amount, NULL)) AS amount"),
        )
    )
    column_window = Window.partitionBy(*REPORT, "col_no")
    section_window = Window.partitionBy(*REPORT, "col_no", "marker_row")
    is_marker = expr("row_no = marker_row")
    entry_count, computed_total = (
        when(is_marker, F.sum(name).over(section_window)).otherwise(
            F.sum(name).over(column_window)
        )
        for name in ("amounts", "amount")
    )
    return (
        aggregated.withColumns(
            {"entry_count": entry_count, "computed": coalesce(computed_total, lit(0.0))}
        )
        .filter("row_no IS NOT NULL AND reported IS NOT NULL")
        .selectExpr(
            *REPORT,
            "row_no",
            "col_no",
            "label",
            "period_year",
            "reported",
            "entry_count",
            "computed",
            "abs(reported - computed) <= 0.01D + 0.001D * abs(reported) AS agrees",
        )
    )


def ledger_dropped_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report flows dropped from the stock ledger because their join key is missing from opening stocks."""
    key_window = Window.partitionBy(*RELEASE, "country", "section", "header_text")
    has_opening = bool_or(col("dataset") == datasets.OPENING_STOCKS).over(key_window)
    return (
        Archive(spark, tables_dir)
        .figures(*datasets.CROP_YEAR)
        .withColumn("has_opening", has_opening)
        .filter("NOT has_opening AND amount IS NOT NULL")
        .fillna("", "country")
        .groupBy(*REPORT, "country")
        .agg(
            count("*").alias("lost_figures"),
            F.sum("amount").alias("lost_1k_bags"),
            F.min("period_year").alias("first_year"),
            F.max("period_year").alias("last_year"),
        )
    )


def incomplete_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ledger rows whose closing stock is 0 only because an input is missing.

    The published ledger does not distinguish these from depleted stocks, and it records the entire
    next opening stock as an adjustment.
    """
    missing_inputs = ", ".join(
        f"if({name}_1k_bags IS NULL, '{name}', NULL)" for name in datasets.LEDGER_INPUTS
    )
    return (
        stock_ledger(Archive(spark, tables_dir).sheets(*datasets.CROP_YEAR))
        .selectExpr(
            *RELEASE,
            "country",
            "harvest_group",
            "crop_year",
            f"concat_ws(',', {missing_inputs}) AS missing_inputs",
            "stock_adj_1k_bags",
        )
        .filter("missing_inputs != ''")
    )


def harvest_group_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find producers whose flows are listed under a harvest group in which they have no opening stocks.

    This is the usual reason the ledger drops flows: a marker row is missing or misspelt.
    """
    producer_key = [*RELEASE, "country"]
    sections = (
        filter_entry_rows(Archive(spark, tables_dir).sheets(*datasets.CROP_YEAR))
        .filter("label != ''")
        .filter(has_numeric_cell())
        .selectExpr(*REPORT, "label AS country", "coalesce(section, '') AS section")
        .distinct()
    )
    stock_section = when(col("dataset") == datasets.OPENING_STOCKS, col("section"))
    return (
        sections.withColumn(
            "stocked",
            collect_set(stock_section).over(Window.partitionBy(*producer_key)),
        )
        .filter("size(stocked) > 0 AND NOT array_contains(stocked, section)")
        .selectExpr(*sections.columns, "array_min(stocked) AS stock_section")
    )


def _numbers_by_status(sheets: DataFrame, combined_series: DataFrame) -> DataFrame:
    """Stack each row's ``numbers`` into three rows by status (the ``fate`` column).

    One row holds them all as ``superseded``. The other two split them by their status in a current sheet.
    """
    combined_names = combined_series.selectExpr(
        "combined_name AS label", "true AS is_combined"
    ).distinct()
    numbers = transform(
        "cells",
        lambda cell, i: when((i > 0) & (col("row_no") > HEADER_ROW), number_of(cell)),
    )
    heading = f"if(dataset = '{datasets.INDICATOR_PRICES}', get(header, at), string(get(header_years, at)))"
    is_unused = f"has_layout IS TRUE AND row_role != 'footer' AND {heading} IS NULL"
    row_status = f"""CASE WHEN has_layout IS NOT TRUE THEN 'unclaimed'
                           WHEN row_role = 'footer' THEN 'cut'
                           WHEN row_role IN ('marker', 'dropped') THEN 'subtotal'
                           WHEN is_combined AND dataset IN {datasets.MEMBER_TRADE} THEN 'combined'
                           ELSE 'kept' END"""
    return (
        sheets.join(broadcast_if_small(combined_names), "label", "left")
        .withColumn("parsed", numbers)
        .selectExpr(
            *SHEET,
            f"""stack(3, 'superseded', filter(parsed, x -> x IS NOT NULL),
                         'unused_column', filter(parsed, (x, at) -> x IS NOT NULL AND {is_unused}),
                         {row_status}, filter(parsed, (x, at) -> x IS NOT NULL AND NOT ({is_unused})))
                AS (fate, numbers)""",
        )
    )


def source_number_reconciliation(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile every numeric cell below each sheet's header as either kept or excluded, with the reason.

    A cell's status (``fate``) is the first match among ``superseded``, ``unclaimed``, ``cut`` (below the body),
    ``unused_column``, ``subtotal``, ``combined`` and ``kept``. Rows with a ``cut`` value are written to ``cut_rows``.
    """
    archive = Archive(spark, tables_dir)
    publish(cut_rows(archive.sheets()), "cut_rows", output_dir)
    sheets = classify_stored_rows(
        archive.rows(), archive.layouts, keep_superseded=True, skew=archive.skew()
    )
    is_superseded = col("file_name") < F.max("file_name").over(
        Window.partitionBy(*REPORT)
    )
    return (
        _numbers_by_status(sheets, archive.table("combined_series"))
        .groupBy(*SHEET, "fate")
        .agg(
            expr("sum(size(numbers)) AS cell_count"),
            expr("count_if(size(numbers) > 0) AS row_count"),
            expr("sum(aggregate(numbers, 0D, (sum, x) -> sum + abs(x))) AS value_sum"),
        )
        .withColumn("applies", is_superseded == (col("fate") == "superseded"))
        .filter("applies AND cell_count > 0")
        .drop("applies")
    )


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the year coverage and gaps of each country's series."""
    return (
        with_previous_fact(Archive(spark, tables_dir).facts())
        .withColumn("gap", expr("coalesce(period_year - previous_year - 1L, 0L)"))
        .groupBy(*SERIES)
        .agg(
            F.min("period_year").alias("first_year"),
            F.max("period_year").alias("last_year"),
            count("*").alias("years_present"),
            F.sum("gap").alias("years_missing"),
            expr("count_if(gap > 0) AS gap_count"),
            F.max("gap").alias("longest_gap"),
        )
    )


def figure_outliers(
    spark: SparkSession, tables_dir: str, min_facts: int = 8, max_score: float = 6.0
) -> DataFrame:
    """Flag facts far from their series median as likely data entry or unit errors.

    Uses a robust z-score based on the median absolute deviation, which outliers do not inflate.
    """
    series_window = Window.partitionBy(*SERIES)
    deviation = expr("amount - series_median")
    return (
        Archive(spark, tables_dir)
        .facts()
        .withColumns(
            {
                "facts": count("*").over(series_window),
                "series_median": median("amount").over(series_window),
            }
        )
        .filter(col("facts") >= min_facts)
        .withColumn("spread", median(F.abs(deviation)).over(series_window))
        .withColumn("score", ratio(deviation, _MAD_TO_SIGMA * col("spread")))
        .filter(F.abs("score") > max_score)
        .select(*SERIES, "period_year", "amount", "series_median", "score")
    )
