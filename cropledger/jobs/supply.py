"""Reports on production, stocks and consumption in producing countries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    countDistinct,
    desc,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.execution import spread
from cropledger.functions.numbers import ratio, to_kg, total
from cropledger.keys import RELEASE, REPORT, SERIES
from cropledger.operators.learning import cluster
from cropledger.operators.ledger import INPUTS, chain_stocks
from cropledger.operators.measures import with_subtotal_labels
from cropledger.operators.population import (
    PRODUCERS,
    attach_population,
    resolve_aliases,
)
from cropledger.operators.series import with_previous_fact, with_run_id
from cropledger.plans.published import stock_ledger

_CROP_YEAR = (*RELEASE, "crop_year_beg")

# Waterfall chart steps in display order, mapped to the SQL expression summed over the ledger rows.
WATERFALL_STEPS = {
    "openstock": "openstock_1k_bags",
    "production": "production_1k_bags",
    "imports": "imports_1k_bags",
    "adjusted_up": "greatest(stock_adj_1k_bags, 0D)",
    "consumption": "-consumption_1k_bags",
    "exports": "-exports_1k_bags",
    "adjusted_down": "least(stock_adj_1k_bags, 0D)",
}


def _load_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_ledger(Archive(spark, tables_dir).sheets(*datasets.CROP_YEAR))


def per_capita_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute production, consumption, exports and stocks in kg per capita, and rank countries."""
    tables = Archive(spark, tables_dir)
    population = (
        tables.population()
        .groupBy("country", "year")
        .agg(F.max("population_mid").alias("population_mid"))
    )
    facts = tables.facts(*datasets.CROP_YEAR).withColumnRenamed(
        "period_year", "crop_year_beg"
    )
    resolved_facts = resolve_aliases(facts, tables.table("country_aliases"), PRODUCERS)
    kg_per_person = col("kg_per_person")
    rank = F.rank().over(
        Window.partitionBy(*REPORT, "crop_year_beg").orderBy(kg_per_person.desc())
    )
    return (
        attach_population(
            resolved_facts,
            population,
            "crop_year_beg",
            {"population_mid": "population_mid"},
        )
        .withColumn("kg_per_person", ratio(to_kg(col("amount")), col("population_mid")))
        .select(
            *SERIES,
            "crop_year_beg",
            "population_mid",
            "kg_per_person",
            when(kg_per_person.isNotNull(), rank).alias("per_person_rank"),
        )
    )


def world_supply_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up the stock ledger to harvest group and world totals, with the stocks-to-use ratio."""
    measures = ("production", "consumption", "exports", "closestock", "imports")
    return (
        with_subtotal_labels(_load_stock_ledger(spark, tables_dir), "harvest_group")
        .groupBy(*_CROP_YEAR, "harvest_group")
        .agg(
            countDistinct("country").alias("country_count"),
            *[total(f"{measure}_1k_bags").alias(measure) for measure in measures],
        )
        .withColumn(
            "stocks_to_use", ratio(col("closestock"), expr("consumption + exports"))
        )
    )


def top_producers(spark: SparkSession, tables_dir: str, count: int = 10) -> DataFrame:
    """Rank the largest producers of each crop year, with their share of world output."""
    rank_window = Window.partitionBy(*_CROP_YEAR).orderBy(
        desc("amount"), "country", "section"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    world_output = F.sum("amount").over(unbounded_window)
    return (
        Archive(spark, tables_dir)
        .facts(datasets.PRODUCTION)
        .filter("amount > 0")
        .withColumnRenamed("period_year", "crop_year_beg")
        .select(
            *_CROP_YEAR,
            row_number().over(rank_window).alias("producer_rank"),
            "country",
            "section",
            col("amount").alias("production_1k_bags"),
            (col("amount") / world_output).alias("world_share"),
            (F.sum("amount").over(cumulative_window) / world_output).alias(
                "running_share"
            ),
        )
        .filter(col("producer_rank") <= count)
    )


def production_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each producer's year-over-year growth and five-year rolling mean, and flag record harvests."""
    year_window = Window.partitionBy(*SERIES).orderBy("period_year")
    five_year_window = year_window.rangeBetween(-4, 0)
    previous_max = F.max("amount").over(
        year_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_year_amount = expr(
        "if(previous_year = period_year - 1, previous_amount, NULL)"
    )
    return with_previous_fact(
        Archive(spark, tables_dir).facts(datasets.PRODUCTION)
    ).select(
        *RELEASE,
        "section",
        "country",
        col("period_year").alias("crop_year_beg"),
        col("amount").alias("production_1k_bags"),
        (ratio(col("amount"), previous_year_amount) - 1).alias("growth"),
        avg("amount").over(five_year_window).alias("mean_5y"),
        F.count("*").over(five_year_window).alias("years_in_mean"),
        coalesce(col("amount") > previous_max, lit(False)).alias("is_record"),
    )


def stock_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the waterfall chart steps that reconcile world opening stock with the next year's.

    Only ledger rows with all inputs and a following year are included, so that the bars add up.
    """

    def build_step(step_no: int, name: str) -> Column:
        return expr(
            f"struct({step_no} AS step_no, '{name}' AS step_name, {name} AS step_amount)"
        )

    preceding_window = (
        Window.partitionBy(*_CROP_YEAR)
        .orderBy("step_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    steps = [
        build_step(step_no, name)
        for step_no, name in enumerate(WATERFALL_STEPS, start=1)
    ]
    return (
        _load_stock_ledger(spark, tables_dir)
        .dropna(subset=[f"{measure}_1k_bags" for measure in (*INPUTS, "stock_adj")])
        .groupBy(*_CROP_YEAR)
        .agg(
            *[
                expr(f"sum({amount_sql}) AS {name}")
                for name, amount_sql in WATERFALL_STEPS.items()
            ]
        )
        .select(*_CROP_YEAR, inline(array(*steps)))
        .withColumn(
            "bar_start", coalesce(F.sum("step_amount").over(preceding_window), lit(0.0))
        )
        .withColumn("bar_end", expr("bar_start + step_amount"))
    )


def shortfall_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each producer's runs of consecutive crop years with implied imports (gaps and islands)."""
    producer_keys = [*RELEASE, "country"]
    shortfall_years = (
        _load_stock_ledger(spark, tables_dir)
        .filter("country IS NOT NULL AND imports_1k_bags > 0")
        .groupBy(*producer_keys, "crop_year_beg")
        .agg(
            F.sum("imports_1k_bags").alias("imports"),
            F.max("imports_1k_bags").alias("peak"),
        )
    )
    return (
        with_run_id(shortfall_years, producer_keys, "crop_year_beg")
        .groupBy(*producer_keys, "run_id")
        .agg(
            F.min("crop_year_beg").alias("first_year"),
            F.max("crop_year_beg").alias("last_year"),
            F.count("*").alias("year_count"),
            F.sum("imports").alias("total_imports"),
            F.max("peak").alias("peak_imports"),
        )
        .drop("run_id")
    )


def chained_stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll stocks forward from only the first opening stock, and compute the drift of reported stocks."""
    producer_keys = [*RELEASE, "section", "country"]
    flows = (
        Archive(spark, tables_dir)
        .facts(*datasets.CROP_YEAR)
        .groupBy(*producer_keys, col("period_year").alias("crop_year_beg"))
        .agg(
            *[
                expr(f"max(if(dataset = '{dataset}', amount, NULL)) AS {name}")
                for name, dataset in datasets.LEDGER_INPUTS.items()
            ]
        )
    )
    return chain_stocks(flows, producer_keys, "crop_year_beg")


def producer_segments(
    spark: SparkSession, tables_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster producers by production volume and by their consumption and export ratios."""
    flow_datasets = {
        name: datasets.LEDGER_INPUTS[name]
        for name in ("production", "consumption", "exports")
    }
    features = {
        "log_production": expr("ln(production)"),
        "log_home_ratio": expr("ln(consumption / production)"),
        "log_export_ratio": expr("ln(exports / production)"),
    }
    producer_keys = ["publisher_id", "country"]
    positive_facts = (
        Archive(spark, tables_dir)
        .latest_facts(*flow_datasets.values())
        .filter("amount > 0")
    )
    producers = (
        spread(positive_facts, producer_keys)
        .groupBy(*producer_keys)
        .agg(
            *[
                expr(f"median(if(dataset = '{dataset}', amount, NULL)) AS {name}")
                for name, dataset in flow_datasets.items()
            ]
        )
        .dropna()
        .withColumns(features)
        .drop(*flow_datasets)
    )
    return cluster(producers, producer_keys, list(features), segments)
