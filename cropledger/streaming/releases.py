"""Streaming jobs for tables built from several sheets of a release, which may arrive years apart.

A late-arriving header changes how earlier rows are interpreted, and a new file replaces an entire
sheet, so earlier output has to be retracted. Stream-stream joins don't support retractions, so these
jobs persist their input rows and rebuild only the releases affected by each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.keys import RELEASE, SHEET
from cropledger.operators.facts import facts
from cropledger.operators.prices import annual_prices, attach_annual_price
from cropledger.operators.sheets import figures
from cropledger.operators.structure import classify_stored_rows
from cropledger.plans.published import stock_ledger
from cropledger.sources import workbooks
from cropledger.storage.store import TableStore, Transaction
from cropledger.streaming.runner import (
    append_and_read_affected,
    apply_batches,
    table_stream,
)

STOCK_LEDGER = "stock_ledger"
GROWER_BENCHMARK = "grower_benchmark"


def _rebuild_affected_releases(
    txn: Transaction,
    rows: DataFrame,
    layouts: DataFrame,
    table_name: str,
    build_table: Callable[[DataFrame], DataFrame],
) -> None:
    affected_releases, release_rows = append_and_read_affected(
        txn, f"{table_name}_inputs", rows.select(*SHEET, "row_no", "cells"), RELEASE
    )
    txn.replace_groups(
        table_name,
        build_table(classify_stored_rows(release_rows, layouts)),
        affected_releases,
    )


def _crop_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("dataset").isin(*datasets.CROP_YEAR))


def _build_ledger(sheets: DataFrame) -> DataFrame:
    return stock_ledger(sheets).drop("crop_year_end")


def maintain_stock_ledger(
    rows: DataFrame,
    layouts: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``stock_ledger`` to reflect all report rows received so far."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _rebuild_affected_releases(txn, batch_df, layouts, STOCK_LEDGER, _build_ledger)

    return apply_batches(
        STOCK_LEDGER, _crop_rows(rows), store, process_batch, trigger_interval
    )


def stream_stock_ledger(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream report rows into the stock ledger, handling late, partial and replacement sheets."""
    source_tables = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    rows = table_stream(source_tables, "report_rows", store, _crop_rows)
    maintain_stock_ledger(rows, source_tables.layouts, store)
    return store.read(STOCK_LEDGER)


def _price_workbooks(files: DataFrame) -> DataFrame:
    is_price_sheet = col("dataset").isin(
        datasets.GROWER_PRICES, datasets.INDICATOR_PRICES
    )
    return workbooks.workbooks_among(files).filter(is_price_sheet)


def _build_grower_benchmark(sheets: DataFrame) -> DataFrame:
    grower_prices = facts(figures(sheets, datasets.GROWER_PRICES))
    return attach_annual_price(
        grower_prices, annual_prices(sheets, require_january=True)
    ).selectExpr(
        *RELEASE,
        "section",
        "country",
        "calendar_year",
        "indicator_name",
        "amount AS paid_cents",
        "annual_cents AS benchmark_cents",
    )


def maintain_grower_benchmark(
    files: DataFrame,
    layouts: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write grower prices to ``grower_benchmark`` immediately, and backfill the benchmark when it arrives."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        rows = workbooks.sheet_rows(workbooks.decode_workbooks(batch_df))
        _rebuild_affected_releases(
            txn, rows, layouts, GROWER_BENCHMARK, _build_grower_benchmark
        )

    return apply_batches(
        GROWER_BENCHMARK,
        _price_workbooks(files),
        store,
        process_batch,
        trigger_interval,
    )


def stream_grower_benchmark(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join grower prices to their release's benchmark as the two workbooks arrive, in either order."""
    source_tables = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    files = table_stream(source_tables, "workbook_files", store, _price_workbooks)
    maintain_grower_benchmark(files, source_tables.layouts, store)
    return store.read(GROWER_BENCHMARK)
