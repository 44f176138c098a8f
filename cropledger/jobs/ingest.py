"""Jobs that ingest landed files and export sheets that have no layout."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, length, when

from cropledger.archive import Archive
from cropledger.execution import broadcast_if_small, cached, run_concurrently
from cropledger.functions.text import dataset_name, is_workbook_name
from cropledger.keys import FILE, RELEASE, REPORT
from cropledger.operators.sheets import explode_cells, unclaimed
from cropledger.operators.structure import classify_stored_rows
from cropledger.sources import workbooks
from cropledger.sources.csv_files import parse_population_files, population_records
from cropledger.sources.landing import read_population_files, read_workbook_files
from cropledger.sources.tables import table_path
from cropledger.storage.exports import csv_export
from cropledger.storage.raw_sheets import (
    UNCLAIMED_SHEETS,
    read_raw_sheets,
    write_raw_sheets,
)
from cropledger.storage.store import TableStore


def _upsert_by_file(
    output_dir: str | None, file_keys: DataFrame, tables: dict[str, DataFrame]
) -> list[DataFrame]:
    """Replace the rows matching ``file_keys`` in each table, leaving other rows unchanged."""
    spark = file_keys.sparkSession
    with TableStore(spark, output_dir).transaction() as txn:
        return run_concurrently(
            spark,
            [
                partial(txn.replace_groups, name, df, file_keys)
                for name, df in tables.items()
            ],
        )


def load_workbooks(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the workbooks in a directory or table and return their rows.

    Writes to the ``report_rows`` and ``quarantined_workbooks`` tables. Reloading a file replaces
    its existing rows.
    """
    decoded = workbooks.decode_workbooks(
        workbooks.workbooks_among(read_workbook_files(spark, source))
    )
    tables = {
        "report_rows": workbooks.sheet_rows(decoded),
        "quarantined_workbooks": workbooks.unreadable(decoded),
    }
    with cached(decoded):
        return _upsert_by_file(
            output_dir, decoded.filter("row_no = 1").select(*FILE), tables
        )[0]


def load_population(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the population CSV files in a directory or table and return their records.

    Writes to the ``population_records``, ``quarantined_files`` and ``quarantined_lines`` tables.
    Reloading a release replaces its existing rows.
    """
    lines = parse_population_files(read_population_files(spark, source))
    rejected = lines.filter("problem IS NOT NULL").withColumnRenamed(
        "problem", "reason"
    )
    tables = {
        "population_records": population_records(lines),
        "quarantined_files": rejected.filter("line_no = 0").select(*FILE, "reason"),
        "quarantined_lines": rejected.filter("line_no > 0").drop("calendar_year"),
    }
    with cached(lines):
        return _upsert_by_file(
            output_dir, lines.filter("line_no = 0").select(*RELEASE), tables
        )[0]


def ingest_workbooks(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode and store every landed workbook, and return the stored cells with their positions."""
    rows = load_workbooks(spark, table_path(tables_dir, "workbook_files"), output_dir)
    return explode_cells(rows, *FILE, "dataset")


def ingest_population_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the records of every landed population file, resolving columns by name."""
    return load_population(
        spark, table_path(tables_dir, "population_files"), output_dir
    )


def workbook_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each landed file, the dataset parsed from its name, and whether a build uses it."""
    archive = Archive(spark, tables_dir)
    is_workbook = is_workbook_name(col("file_name"))
    files = archive.table("workbook_files").select(
        *FILE,
        when(is_workbook, dataset_name("file_name")).alias("dataset"),
        length("file_bytes").cast("bigint").alias("size_bytes"),
        when(is_workbook, col("file_bytes")).otherwise(b"").alias("file_bytes"),
    )
    current_file = expr("max(if(problem IS NULL, file_name, NULL))").over(
        Window.partitionBy(*REPORT)
    )
    layouts = broadcast_if_small(
        archive.layouts.selectExpr("dataset", "true AS has_layout")
    )
    return (
        workbooks.check_workbooks(files)
        .withColumn("current_file", current_file)
        .join(layouts, "dataset", "left")
        .selectExpr(
            *FILE,
            "dataset",
            "size_bytes",
            """CASE WHEN dataset IS NULL THEN 'ignored'
                    WHEN problem IS NOT NULL THEN 'unreadable'
                    WHEN file_name < current_file THEN 'superseded'
                    WHEN has_layout THEN 'used'
                    ELSE 'unclaimed' END AS status""",
        )
    )


def export_unclaimed_sheets(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each sheet that has no layout to CSV as is, and return the exported cells."""
    archive = Archive(spark, tables_dir)
    sheets = classify_stored_rows(unclaimed(archive.rows(), archive.layouts), None)
    with csv_export(spark, output_dir) as export:
        write_raw_sheets(sheets, export)
    return explode_cells(
        read_raw_sheets(spark, f"{export.folder}/{UNCLAIMED_SHEETS}"), *REPORT
    )
