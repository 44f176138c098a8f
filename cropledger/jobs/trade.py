"""Reports on exports, imports and re-exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    desc,
    expr,
    lit,
    map_from_arrays,
    min_by,
    row_number,
    try_element_at,
)

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.execution import broadcast_if_small, union_copartitioned
from cropledger.functions.numbers import ratio, to_lb, total
from cropledger.functions.text import harvest_group
from cropledger.keys import RELEASE
from cropledger.operators.graph import ancestors
from cropledger.operators.measures import left_join_by_window, with_subtotal_labels
from cropledger.operators.population import PRODUCERS, resolve_aliases
from cropledger.operators.prices import annual_prices, attach_annual_price
from cropledger.operators.series import with_previous_fact
from cropledger.plans import published
from cropledger.plans.interim import TRADE_KEYS

# Fraction of each harvest group's crop year that falls in its starting calendar year.
FIRST_YEAR_SHARE = {"April group": 0.75, "July group": 0.5, "October group": 0.25}

_YEAR = (*RELEASE, "calendar_year")
_COUNTRY_YEAR = (*RELEASE, "country", "calendar_year")


def _calendar_exports(tables: Archive) -> DataFrame:
    return tables.facts(datasets.CALENDAR_EXPORTS).withColumnRenamed(
        "period_year", "calendar_year"
    )


def _trade_flows(tables: Archive) -> DataFrame:
    return published.trade_flows(tables.sheets(*datasets.TRADE), tables.lookups)


def net_imports_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each importer's net imports (imports minus re-exports), in total and per capita."""
    tables = Archive(spark, tables_dir)
    sheets = tables.sheets(*datasets.TRADE)
    net_kg = expr("imports_kg - coalesce(re_exports_kg, 0D)")
    return (
        published.imports_re_exports(sheets, tables.population(), tables.lookups)
        .filter("imports_kg IS NOT NULL")
        .select(
            *RELEASE,
            *TRADE_KEYS,
            net_kg.alias("net_kg"),
            ratio(col("re_exports_kg"), col("imports_kg")).alias("re_export_share"),
            ratio(net_kg, col("population_mid")).alias("net_kg_per_person"),
        )
    )


def regional_trade_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate imports and re-exports by region, by membership, by both and overall."""
    grand_total = expr(
        "max(if(region = 'all' AND ico_member = 'all', imports_1k_bags, NULL))"
    )
    return (
        with_subtotal_labels(
            _trade_flows(Archive(spark, tables_dir)), "region", "ico_member"
        )
        .groupBy(*_YEAR, "region", "ico_member")
        .agg(
            countDistinct("country").alias("country_count"),
            total("imports_1k_bags").alias("imports_1k_bags"),
            total("re_exports_1k_bags").alias("re_exports_1k_bags"),
        )
        .withColumn(
            "import_share",
            ratio(col("imports_1k_bags"), grand_total.over(Window.partitionBy(*_YEAR))),
        )
    )


def world_trade_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare reported world exports and re-exports with reported world imports, per year."""
    tables = Archive(spark, tables_dir)
    exports = tables.figures(datasets.CALENDAR_EXPORTS).selectExpr(
        *RELEASE, "period_year AS calendar_year", "amount AS exports_1k_bags"
    )
    flow_columns = ("exports_1k_bags", "re_exports_1k_bags", "imports_1k_bags")
    total_exports = expr("exports_1k_bags + re_exports_1k_bags")
    return (
        union_copartitioned(exports, _trade_flows(tables))
        .groupBy(*_YEAR)
        .agg(*[total(column).alias(column) for column in flow_columns])
        .withColumn("received_ratio", ratio(col("imports_1k_bags"), total_exports))
    )


def export_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each year's export concentration across countries (Herfindahl index)."""
    rank_window = Window.partitionBy(*_YEAR).orderBy(desc("amount"), "country")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _calendar_exports(Archive(spark, tables_dir))
        .filter("amount > 0")
        .groupBy(*_COUNTRY_YEAR)
        .agg(F.sum("amount").alias("amount"))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "share": col("amount") / F.sum("amount").over(unbounded_window),
            }
        )
        .groupBy(*_YEAR)
        .agg(
            count("*").alias("exporter_count"),
            expr("sum(share * share) AS hhi"),
            expr("sum(if(place <= 3, share, NULL)) AS top3_share"),
            min_by("country", "place").alias("top_country"),
        )
    )


def export_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value each producer's exports at grower prices and at benchmark prices.

    Volumes by coffee type are unavailable, so a country's coffee types are weighted equally.
    """
    tables = Archive(spark, tables_dir)
    benchmark_prices = annual_prices(tables.indicator_sheets())
    prices = (
        attach_annual_price(tables.facts(datasets.GROWER_PRICES), benchmark_prices)
        .groupBy(*_COUNTRY_YEAR)
        .agg(
            count("*").alias("types"),
            avg("amount").alias("paid_cents"),
            avg("annual_cents").alias("benchmark_cents"),
        )
    )
    exports = (
        _calendar_exports(tables)
        .groupBy(*_COUNTRY_YEAR)
        .agg(F.sum(to_lb(col("amount"))).alias("exports_lb"))
    )
    return left_join_by_window(exports, prices, _COUNTRY_YEAR).selectExpr(
        *_COUNTRY_YEAR,
        "exports_lb",
        "coalesce(types, 0L) AS type_count",
        "exports_lb * paid_cents / 100 AS grower_value_dollars",
        "exports_lb * benchmark_cents / 100 AS benchmark_value_dollars",
    )


def crop_to_calendar_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prorate crop-year exports across calendar years and compare them with reported calendar-year exports."""
    tables = Archive(spark, tables_dir)
    first_year_shares = map_from_arrays(
        lit(list(FIRST_YEAR_SHARE)), lit(list(FIRST_YEAR_SHARE.values()))
    )
    reported_exports = (
        _calendar_exports(tables)
        .groupBy(*_COUNTRY_YEAR)
        .agg(expr("sum(amount) AS reported"))
    )
    prorated_amount = expr("part * amount + (1 - part) * previous_amount")
    crop_year_exports = (
        with_previous_fact(tables.facts(datasets.CROP_EXPORTS))
        .withColumn("part", try_element_at(first_year_shares, "section"))
        .filter("part IS NOT NULL AND previous_year = period_year - 1")
        .withColumnRenamed("period_year", "calendar_year")
    )
    return left_join_by_window(
        crop_year_exports, reported_exports, _COUNTRY_YEAR
    ).select(
        *RELEASE,
        "country",
        harvest_group("section").alias("harvest_group"),
        "calendar_year",
        prorated_amount.alias("spread_1k_bags"),
        col("reported").alias("reported_1k_bags"),
        ratio(prorated_amount, col("reported")).alias("ratio"),
    )


def composite_trade_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the trade of each former state's members, alongside the amount reported for the state itself."""
    tables = Archive(spark, tables_dir)
    composite_lookup = (
        tables.table("composite_members")
        .selectExpr(
            "composite_name",
            "stack(2, member_name, true, composite_name, false) AS (country, is_member)",
        )
        .distinct()
    )
    return (
        tables.facts(*datasets.TRADE)
        .join(broadcast_if_small(composite_lookup), "country")
        .groupBy(
            *RELEASE,
            expr("replace(dataset, 'non_member_', '') AS flow"),
            "composite_name",
            col("period_year").alias("calendar_year"),
        )
        .agg(
            expr("count(DISTINCT if(is_member, country, NULL)) AS members_reporting"),
            expr("sum(if(is_member, amount, NULL)) AS members_1k_bags"),
            expr("sum(if(is_member, NULL, amount)) AS reported_1k_bags"),
        )
        .filter("members_reporting > 0")
    )


def location_tree_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up each publisher's latest exports through the population source's location hierarchy."""
    tables = Archive(spark, tables_dir)
    locations = tables.locations().withColumnRenamed("year", "period_year")
    location_ids = locations.groupBy(
        col("country").alias("population_name"), "period_year"
    ).agg(F.min("loc_id").alias("loc_id"))
    location_names = locations.selectExpr(
        "period_year", "loc_id AS ancestor", "country AS location_name"
    )
    location_ancestors = ancestors(locations, "loc_id", "parent_id", by=["period_year"])
    exports = tables.latest_facts(datasets.CALENDAR_EXPORTS)
    return (
        resolve_aliases(exports, tables.table("country_aliases"), PRODUCERS)
        .join(broadcast_if_small(location_ids), ["population_name", "period_year"])
        .join(broadcast_if_small(location_ancestors), ["period_year", "loc_id"])
        .groupBy("publisher_id", "period_year", "ancestor")
        .agg(count("*").alias("fact_count"), F.sum("amount").alias("exports_1k_bags"))
        .join(broadcast_if_small(location_names), ["period_year", "ancestor"])
        .selectExpr(
            "publisher_id",
            "period_year AS calendar_year",
            "ancestor AS loc_id",
            "location_name",
            "fact_count",
            "exports_1k_bags",
        )
    )
