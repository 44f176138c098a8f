"""Announce each release once all inputs required to build it have arrived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when
from pyspark.sql.streaming import StreamingQuery

from cropledger.archive import Archive
from cropledger.keys import RELEASE
from cropledger.operators.sheets import filter_rows_with_layout
from cropledger.sources import workbooks
from cropledger.sources.csv_files import check_population_headers
from cropledger.storage.store import TableStore, Transaction
from cropledger.streaming.runner import (
    append_and_read_affected,
    apply_batches,
    table_stream,
)

LANDINGS = "landings"
READINESS = "release_readiness"
ANNOUNCEMENTS = "announcements"


def _first_landing_times(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the earliest landing time per release and required input. A null ``input`` means any file."""
    workbook_files = filter_rows_with_layout(
        workbooks.workbooks_among(files.filter("file_bytes IS NOT NULL")), layouts
    )
    valid_workbooks = workbooks.check_workbooks(workbook_files).filter(
        "problem IS NULL"
    )
    valid_population_files = check_population_headers(
        files.filter("csv_text IS NOT NULL")
    ).filter("problem IS NULL")
    return (
        valid_workbooks.selectExpr(
            *RELEASE, "'workbook ' || dataset AS input", "landed_at"
        )
        .union(valid_population_files.selectExpr(*RELEASE, "'population'", "landed_at"))
        .union(files.selectExpr(*RELEASE, "NULL", "landed_at"))
        .groupBy(*RELEASE, "input")
        .agg(F.min("landed_at").alias("landed_at"))
    )


def _compute_readiness(landings: DataFrame, required_input_count: int) -> DataFrame:
    last_input_landed_at = expr("max(if(input IS NULL, NULL, landed_at))")
    return (
        landings.groupBy(*RELEASE, "input")
        .agg(F.min("landed_at").alias("landed_at"))
        .groupBy(*RELEASE)
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            count("input").alias("inputs_met"),
            when(count("input") == required_input_count, last_input_landed_at).alias(
                "ready_at"
            ),
        )
    )


def maintain_release_readiness(
    workbook_files: DataFrame,
    population_files: DataFrame,
    layouts: DataFrame,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track each release's inputs in ``release_readiness`` and append ready releases to ``announcements``.

    A release is ready when it has a readable workbook for every layout and a valid population file.
    Each release is announced only once.
    """
    required_input_count = layouts.count() + 1

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        _, landings = append_and_read_affected(
            txn, LANDINGS, _first_landing_times(batch_df, layouts), RELEASE
        )
        updated = txn.upsert(
            READINESS, _compute_readiness(landings, required_input_count), RELEASE
        )
        ready = updated.filter("ready_at IS NOT NULL").select(*RELEASE, "ready_at")
        announced = store.read_related(ANNOUNCEMENTS, ready, RELEASE)
        txn.append(ANNOUNCEMENTS, ready.join(announced, list(RELEASE), "left_anti"))

    files = workbook_files.unionByName(population_files, allowMissingColumns=True)
    return apply_batches(READINESS, files, store, process_batch, trigger_interval)


def stream_release_readiness(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream workbooks and population files, and announce each release that is ready to build."""
    source_tables = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    streams = [
        table_stream(source_tables, name, store)
        for name in ("workbook_files", "population_files")
    ]
    maintain_release_readiness(*streams, source_tables.layouts, store)
    return store.read(READINESS)
