"""Incremental jobs that update stored tables as releases arrive.

Each step writes only the changed rows and commits them atomically, so it can be interrupted or rerun
at any point.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, struct

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.execution import (
    cached,
    range_partition_and_sort,
    build_key_filter,
    run_concurrently,
)
from cropledger.keys import FACT_KEY, RELEASE
from cropledger.operators.facts import latest_facts, filter_new_or_updated, sheet_facts
from cropledger.operators.population import COUNTS
from cropledger.operators.releases import complete_releases
from cropledger.operators.sheets import filter_rows_with_layout
from cropledger.operators.structure import classify_stored_rows, measure_skew
from cropledger.plans import published
from cropledger.sources import workbooks
from cropledger.sources.csv_files import parse_population_files, population_records
from cropledger.storage.scratch import materialize
from cropledger.storage.store import TableStore

FINISHED_RELEASES = "finished_releases"
CURRENT_RELEASES = "current_releases"
LATEST_FIGURES = "latest_figures"
POPULATION = "population"

_LOG_SCHEMA = "publisher_id bigint, release_id bigint, table_name string, row_count bigint, run_no int"
_POPULATION_KEY = ("country", "calendar_year")


def arrived_before(cutoff_date: date) -> Column:
    """Return whether a complete release's last row arrived before the start of ``cutoff_date``, in UTC."""
    return col("arrived_at") < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def _write_published(
    archive: Archive, releases: DataFrame, write: Callable[[str, DataFrame], object]
) -> None:
    """Call ``write`` with the name and DataFrame of each published table, filtered to ``releases``.

    The tables share one scan and one shuffle of the report rows.
    """
    release_filter = build_key_filter(releases.select(*RELEASE))

    def filter_input(df: DataFrame) -> DataFrame:
        return filter_rows_with_layout(df, archive.layouts).transform(release_filter)

    rows = filter_input(archive.rows())
    sheets = classify_stored_rows(
        rows, archive.layouts, skew=archive.skew_of(rows, filter_input)
    )
    population = archive.shared_population
    lookups = archive.lookups

    def write_table(name: str) -> None:
        write(name, published.TABLES[name](sheets, population, lookups))

    with cached(sheets):
        run_concurrently(
            archive.spark, [partial(write_table, name) for name in published.TABLES]
        )


def publish_pending(
    archive: Archive, store: TableStore, releases: DataFrame, run_no: int | None = None
) -> bool:
    """Append the ``releases`` not yet published to ``store``. Return False if there are none.

    The rows and the log of finished releases are committed in one transaction. An interrupted run
    leaves nothing visible, and the next run rebuilds its releases. The log identifies the run by
    ``run_no``, which by default counts the runs that published data.
    """
    if FINISHED_RELEASES in store.tables:
        releases = releases.join(
            store.read(FINISHED_RELEASES), list(RELEASE), "left_anti"
        )
    pending = materialize(
        releases.select(*RELEASE, lit(run_no or store.commit_no + 1).alias("run_no"))
    )
    if pending.isEmpty():
        return False
    with store.transaction() as txn:
        _write_published(archive, pending, txn.append)
        txn.append(FINISHED_RELEASES, pending)
    return True


def publication_log(store: TableStore) -> DataFrame:
    """Return the stored row count and publishing run number for each finished release and table."""
    if FINISHED_RELEASES not in store.tables:
        return store.spark.createDataFrame([], _LOG_SCHEMA)
    table_name = explode(lit(list(published.TABLES))).alias("table_name")
    rows = store.read(FINISHED_RELEASES).select(
        *RELEASE, table_name, lit(0).alias("stored"), "run_no"
    )
    for name in published.TABLES:
        stored = store.read(name).selectExpr(
            *RELEASE, f"'{name}' AS table_name", "1 AS stored"
        )
        rows = rows.unionByName(stored, allowMissingColumns=True)
    return rows.groupBy(*RELEASE, "table_name").agg(
        F.sum("stored").alias("row_count"), F.max("run_no").alias("run_no")
    )


def publish_releases(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish any complete, unpublished releases and return the full publication log.

    Incomplete releases are held back until their missing sheets arrive.
    """
    archive = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    publish_pending(archive, store, complete_releases(archive.rows(), archive.layouts))
    return publication_log(store)


def replace_with_newer(
    archive: Archive, store: TableStore, releases: DataFrame
) -> bool:
    """Overwrite a publisher's rows in all tables if ``releases`` has a newer release than the stored one.

    Other publishers' rows are not rewritten. Returns False if nothing is newer.
    """
    latest_releases = releases.groupBy("publisher_id").agg(
        F.max("release_id").alias("release_id")
    )
    is_initial_load = CURRENT_RELEASES not in store.tables
    if not is_initial_load:
        latest_releases = filter_new_or_updated(
            latest_releases, store.read(CURRENT_RELEASES), ["publisher_id"]
        )
    new_releases = materialize(latest_releases.select(*RELEASE))
    if not is_initial_load and new_releases.isEmpty():
        return False
    with store.transaction() as txn:
        replace_publishers = partial(
            txn.replace_groups, groups=new_releases.select("publisher_id")
        )
        _write_published(archive, new_releases, replace_publishers)
        txn.upsert(CURRENT_RELEASES, new_releases, ["publisher_id"])
    return True


def replace_current_release(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    backlog_before: date = date(2009, 1, 1),
) -> DataFrame:
    """Update the dashboard tables to each publisher's latest complete release.

    The backlog is loaded and committed first, then the later arrivals. Returns the stored
    ``exports_calyear`` table.
    """
    archive = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    # The initial load spans the archive. Incremental loads are small and find their releases without reading cells.
    source_rows = (
        archive.rows() if CURRENT_RELEASES in store.tables else archive.inventory
    )
    complete = materialize(complete_releases(source_rows, archive.layouts))
    in_backlog = arrived_before(backlog_before)
    for batch in (complete.filter(in_backlog), complete.filter(~in_backlog)):
        replace_with_newer(archive, store, batch)
    return store.read("exports_calyear")


def _decode_landed_workbooks(archive: Archive) -> DataFrame:
    """Decode the landed workbooks that can contain figures and return their sheet rows."""
    files = filter_rows_with_layout(
        workbooks.workbooks_among(archive.table("workbook_files")), archive.layouts
    )
    decoded = workbooks.decode_workbooks(
        files.filter(col("dataset") != datasets.INDICATOR_PRICES)
    )
    return materialize(workbooks.sheet_rows(decoded))


def merge_latest_figures(store: TableStore, incoming: DataFrame) -> None:
    """Upsert ``incoming`` facts, updating existing keys only from a newer release.

    Rows are written sorted by key, so a merge can skip most data from unrelated publishers.
    """
    incoming = materialize(incoming)
    existing = store.read_related(LATEST_FIGURES, incoming, ["publisher_id"])
    changes = filter_new_or_updated(incoming, existing, FACT_KEY).selectExpr(
        *incoming.columns, "if(is_stored, 'updated', 'inserted') AS action"
    )
    with store.transaction() as txn:
        txn.upsert(
            LATEST_FIGURES,
            range_partition_and_sort(changes, FACT_KEY, like=incoming),
            FACT_KEY,
        )


def upsert_latest_figures(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed workbooks into the stored table of each publisher's latest figures.

    A new table is initialized from the stored report rows. Nothing is deleted, so neither an empty
    cell nor a late-arriving older release erases a newer value.
    """
    archive = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)

    def initialize_table() -> None:
        if LATEST_FIGURES not in store.tables:
            initial_facts = archive.latest_facts().withColumn("action", lit("kept"))
            with store.transaction() as txn:
                txn.replace(
                    LATEST_FIGURES, range_partition_and_sort(initial_facts, FACT_KEY)
                )

    _, landed_rows = run_concurrently(
        spark, [initialize_table, partial(_decode_landed_workbooks, archive)]
    )
    skew = measure_skew(landed_rows)
    sheets = classify_stored_rows(landed_rows, archive.layouts, skew=skew)
    merge_latest_figures(store, latest_facts(sheet_facts(sheets, skew)))
    return store.read(LATEST_FIGURES)


def merge_population(store: TableStore, records: DataFrame) -> None:
    """Upsert the latest record per country and year. Null counts do not overwrite stored values."""
    latest_record = F.max(
        struct("release_id", "publisher_id", "line_no", *COUNTS)
    ).alias("newest")
    changes = (
        records.groupBy(*_POPULATION_KEY)
        .agg(latest_record)
        .join(store.read(POPULATION), list(_POPULATION_KEY), "left")
        .filter("source_release_id IS NULL OR newest.release_id >= source_release_id")
        .selectExpr(
            *_POPULATION_KEY,
            *[
                f"coalesce(newest.{count_col}, {count_col}) AS {count_col}"
                for count_col in COUNTS
            ],
            "newest.release_id AS source_release_id",
        )
    )
    with store.transaction() as txn:
        txn.upsert(POPULATION, changes, _POPULATION_KEY)


def upsert_population(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed population files into the stored population table.

    A new table is initialized from the stored population source. Locations that share a name are
    deduplicated by keeping the lowest ID.
    """
    archive = Archive(spark, tables_dir)
    store = TableStore(spark, output_dir)
    if POPULATION not in store.tables:
        initial_population = (
            archive.locations()
            .groupBy("country", col("year").alias("calendar_year"))
            .agg(
                *[min_by(count_col, "loc_id").alias(count_col) for count_col in COUNTS]
            )
            .withColumn("source_release_id", lit(None).cast("bigint"))
        )
        with store.transaction() as txn:
            txn.replace(POPULATION, initial_population)
    lines = parse_population_files(archive.table("population_files"))
    merge_population(store, population_records(lines))
    return store.read(POPULATION)
