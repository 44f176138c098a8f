"""Jobs that impute missing sheet values."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide

from cropledger.archive import Archive
from cropledger.datasets import MEMBER_TRADE
from cropledger.keys import FACT_KEY, REPORT
from cropledger.operators import apportion
from cropledger.operators.proportional import fill_gaps
from cropledger.operators.series import interpolate
from cropledger.operators.sheets import SHEET_POSITION


def pooled_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the country shares of each combined pair from the years in which both report separately."""
    archive = Archive(spark, tables_dir)
    return apportion.pooled_shares(
        archive.figures(*MEMBER_TRADE), archive.table("combined_series")
    )


def yearly_pair_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot each combined pair's amounts to one row per year to show how stable the country shares are."""
    archive = Archive(spark, tables_dir)
    return (
        apportion.pair_rows(
            archive.facts(*MEMBER_TRADE), archive.table("combined_series")
        )
        .groupBy(
            *REPORT,
            "section",
            "combined_name",
            col("period_year").alias("calendar_year"),
        )
        .agg(
            expr("max(if(part = 'first', amount, NULL)) AS first_amount"),
            expr("max(if(part = 'second', amount, NULL)) AS second_amount"),
        )
        .filter("first_amount IS NOT NULL")
        .withColumn("pair_total", expr("first_amount + second_amount"))
        .withColumn("year_share", try_divide("first_amount", "pair_total"))
    )


def split_combined_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each combined value into two country estimates and flag those that fill a missing value."""
    archive = Archive(spark, tables_dir)
    trade = archive.figures(*MEMBER_TRADE)
    join_keys = [*REPORT, "country", "period_year"]
    gaps = (
        trade.filter("amount IS NULL")
        .selectExpr(*join_keys, "true AS is_gap")
        .distinct()
    )
    return (
        apportion.split_by_share(trade, archive.table("combined_series"))
        .join(gaps, join_keys, "left")
        .selectExpr(
            *REPORT,
            "row_no",
            "col_no",
            "side",
            "country",
            "period_year AS calendar_year",
            "estimate",
            "estimate IS NOT NULL AND is_gap IS NOT NULL AS fills_gap",
        )
    )


def patch_missing_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill a release's missing values from the same publisher's earlier releases.

    The window is partitioned by fact key, which spreads a large publisher over thousands of groups to avoid skew.
    """
    prior_releases_window = (
        Window.partitionBy(*FACT_KEY)
        .orderBy("release_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    reported = expr(
        f"if(amount IS NULL, NULL, struct(release_id, {SHEET_POSITION}, amount))"
    )
    return (
        Archive(spark, tables_dir)
        .figures()
        .filter("country != ''")
        .fillna("", "section")
        .withColumn(
            "source", coalesce(reported, F.max(reported).over(prior_releases_window))
        )
        .selectExpr(
            *REPORT,
            "row_no",
            "col_no",
            "country",
            "period_year",
            "source.amount AS amount",
            "source.release_id AS source_release_id",
        )
    )


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolate missing years within each series from the nearest reported years before and after."""
    return interpolate(Archive(spark, tables_dir).facts())


def proportional_gap_fill(
    spark: SparkSession, tables_dir: str, iterations: int = 20
) -> DataFrame:
    """Impute each sheet's missing values by iterative proportional fitting of country and year factors."""
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    return fill_gaps(Archive(spark, tables_dir).facts(), iterations)
