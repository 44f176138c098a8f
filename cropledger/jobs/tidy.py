"""Jobs that reshape each type of sheet into a tidy interim table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.execution import cached
from cropledger.keys import REPORT, SHEET
from cropledger.operators.prices import retail_cells
from cropledger.plans import interim
from cropledger.storage.exports import csv_export, export_csv
from cropledger.storage.store import publish


def _publish_by_dataset(
    tables: Archive,
    amounts: DataFrame,
    dataset_names: Sequence[str],
    output_dir: str | None,
) -> DataFrame:
    """Write one CSV table per dataset in a single pass, and return their union in long format."""
    measures = interim.measure_names(tables.layouts, dataset_names)
    with cached(amounts), csv_export(tables.spark, output_dir) as export:
        export.write_all(interim.split_by_dataset(amounts, measures.items()))
    common_columns = [column for column in amounts.columns if column != "dataset"]
    written = [
        export.read(name).toDF(*common_columns).withColumn("dataset", lit(name))
        for name in dataset_names
    ]
    return reduce(DataFrame.union, written).select(amounts.columns)


def tidy_producer_crop_year(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the four crop-year sheets into rows by country, harvest group and crop year."""
    tables = Archive(spark, tables_dir)
    amounts = interim.crop_year_amounts(tables.sheets(*datasets.CROP_YEAR))
    return _publish_by_dataset(tables, amounts, datasets.CROP_YEAR, output_dir)


def tidy_producer_calendar_year(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the calendar-year export sheet into rows by country and year."""
    sheets = Archive(spark, tables_dir).sheets(datasets.CALENDAR_EXPORTS)
    exports = interim.calendar_year_exports(sheets)
    return export_csv(exports, datasets.CALENDAR_EXPORTS, output_dir)


def tidy_member_trade(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot member trade sheets, add regions and fill missing values from combined series."""
    tables = Archive(spark, tables_dir)
    amounts = interim.member_trade(
        tables.sheets(*datasets.MEMBER_TRADE), tables.lookups
    )
    return _publish_by_dataset(tables, amounts, datasets.MEMBER_TRADE, output_dir)


def tidy_nonmember_trade(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot non-member trade sheets, deriving each country's region from its section."""
    tables = Archive(spark, tables_dir)
    amounts = interim.non_member_trade(tables.sheets(*datasets.NON_MEMBER_TRADE))
    return _publish_by_dataset(tables, amounts, datasets.NON_MEMBER_TRADE, output_dir)


def tidy_indicator_prices(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape interleaved year and month rows into monthly prices, each with its annual price."""
    prices = interim.indicator_prices(Archive(spark, tables_dir).indicator_sheets())
    return export_csv(prices, datasets.INDICATOR_PRICES, output_dir)


def tidy_grower_prices(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tidy prices paid to growers into rows of country, coffee type and year."""
    prices = interim.grower_prices(
        Archive(spark, tables_dir).sheets(datasets.GROWER_PRICES)
    )
    return export_csv(prices, datasets.GROWER_PRICES, output_dir)


def tidy_retail_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot retail prices, stripping footnote markers from names and attaching the footnotes."""
    return retail_cells(Archive(spark, tables_dir).retail_sheets())


def tidy_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot every year-by-country sheet into one long-format table with cell-level lineage.

    The job is driven entirely by the layout table, so ingesting a new dataset only requires a new layout row.
    """
    long_table = (
        Archive(spark, tables_dir)
        .figures()
        .select(
            *SHEET,
            "row_no",
            "col_no",
            "section",
            "country",
            "header_text",
            "period_year",
            "cell_text",
            "amount",
        )
    )
    return publish(long_table, "figures", output_dir)


def classify_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the role, label and section assigned to each row of the current sheets."""
    sheets = Archive(spark, tables_dir).sheets()
    section_sql = (
        "if(row_role IN ('marker', 'dropped', 'entry'), section, NULL) AS section"
    )
    return sheets.selectExpr(*REPORT, "row_no", "row_role", "label", section_sql)


def population_dimension(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the population dimension by country and year, with former states as sums of their members."""
    return export_csv(
        Archive(spark, tables_dir).population(), "population_data", output_dir
    )
