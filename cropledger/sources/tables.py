"""Schemas and readers for the Parquet tables in an archive folder."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from cropledger.storage import files
from cropledger.storage.store import TableStore

SCHEMAS = {
    "report_rows": (
        "publisher_id bigint, release_id bigint, dataset string, file_name string, "
        "row_no bigint, cells array<string>, landed_at timestamp_ntz"
    ),
    "workbook_files": (
        "publisher_id bigint, release_id bigint, file_name string, "
        "published_at timestamp_ntz, landed_at timestamp_ntz, file_bytes binary"
    ),
    "population_files": (
        "publisher_id bigint, release_id bigint, file_name string, "
        "landed_at timestamp_ntz, csv_text string"
    ),
    "population_rows": (
        "loc_id bigint, parent_id bigint, loc_type string, location_name string, time_year int, "
        "tpopulation1jan double, tpopulation1july double, notes string"
    ),
    "sheet_layouts": (
        "dataset string, measure_name string, last_row int, "
        "markers array<string>, drop_labels array<string>"
    ),
    "country_aliases": "alias_set string, country string, country_pop string",
    "country_regions": "country string, region_name string",
    "composite_members": "composite_name string, member_name string",
    "combined_series": (
        "combined_name string, first_country string, second_country string, since_year int"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to the committed ``TableStore`` table in ``folder``.

    An explicit schema avoids a schema inference job.
    """
    path = table_path(folder, name)
    if files.exists(spark, path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    store = TableStore(spark, str(folder))
    if name not in store.tables:
        raise FileNotFoundError(f"No table {name} in {folder}")
    return store.read(name)


@dataclass(frozen=True)
class Lookups:
    """Manually maintained lookup tables for parsing sheets and reconciling names."""

    sheet_layouts: DataFrame
    country_aliases: DataFrame
    country_regions: DataFrame
    composite_members: DataFrame
    combined_series: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Lookups":
        return cls(
            **{
                field.name: read_table(spark, folder, field.name)
                for field in fields(cls)
            }
        )
