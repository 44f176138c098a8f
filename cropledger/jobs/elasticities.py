"""Log-log regression models of price pass-through and demand elasticity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, ln, median, when

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.functions.numbers import from_log, snap_to_zero
from cropledger.keys import INDICATOR, RELEASE
from cropledger.operators.measures import left_join_by_window
from cropledger.operators.prices import (
    annual_prices,
    attach_annual_price,
    retail_prices,
)
from cropledger.operators.regression import (
    fit_lines,
    solve_two_slopes,
    within_group_moments,
)

_GROWER = (*RELEASE, "section", "country", "indicator_name")

# Weight of the prior that pass-through is 1, expressed as a sum of squared log benchmark deviations.
_FULL_PASS_THROUGH_PRIOR_WEIGHT = 0.05
# A price is an outlier if its log ratio to the benchmark differs from the series median by more than this.
_MAX_LOG_DEVIATION = 1.0


def _positive_grower_prices(archive: Archive) -> DataFrame:
    return archive.facts(datasets.GROWER_PRICES).filter("amount > 0")


def price_pass_through(
    spark: SparkSession, tables_dir: str, min_years: int = 5
) -> DataFrame:
    """Estimate the pass-through of benchmark price changes to each country's grower prices."""
    archive = Archive(spark, tables_dir)
    price_pairs = attach_annual_price(
        _positive_grower_prices(archive), annual_prices(archive.indicator_sheets())
    )
    return (
        fit_lines(price_pairs, _GROWER, x=ln("annual_cents"), y=ln("amount"))
        .filter(col("point_count") >= min_years)
        .select(
            *_GROWER,
            col("point_count").alias("year_count"),
            snap_to_zero(col("slope")).alias("elasticity"),
            "r_squared",
        )
    )


def import_demand_model(
    spark: SparkSession, tables_dir: str, min_observations: int = 30
) -> DataFrame:
    """Estimate the retail price elasticity of member imports for each release.

    The model includes country fixed effects and a common time trend.
    """
    archive = Archive(spark, tables_dir)
    imports = (
        archive.facts(datasets.IMPORTS)
        .filter("amount > 0")
        .withColumnRenamed("period_year", "calendar_year")
    )
    observations = left_join_by_window(
        imports,
        retail_prices(archive.retail_sheets()),
        [*RELEASE, "country", "calendar_year"],
    )
    moments = within_group_moments(
        observations.filter("retail_dollars_per_lb IS NOT NULL"),
        RELEASE,
        "country",
        a=ln("retail_dollars_per_lb"),
        b=col("calendar_year"),
        y=ln("amount"),
    )
    elasticity, trend = solve_two_slopes()
    return moments.filter(col("point_count") >= min_observations).select(
        *RELEASE,
        col("point_count").alias("observation_count"),
        col("group_count").alias("country_count"),
        elasticity.alias("price_elasticity"),
        trend.alias("yearly_trend"),
    )


def impute_grower_prices(
    spark: SparkSession, tables_dir: str, holdout_interval: int = 5, min_years: int = 4
) -> DataFrame:
    """Impute missing grower prices from the benchmark and validate on holdout years.

    Years divisible by ``holdout_interval`` are excluded from the fit and imputed like missing years,
    so their ``actual`` can be used to compare ``estimate`` with ``baseline``, the series' geometric mean.
    Each series has its own ratio to the benchmark and its own pass-through coefficient, which is
    shrunk towards 1 when the data is uninformative.
    """
    archive = Archive(spark, tables_dir)
    benchmark_prices = annual_prices(archive.indicator_sheets())
    log_ratio = expr("y - ln(annual_cents)")
    is_inlier = (
        F.abs(log_ratio - median(log_ratio).over(Window.partitionBy(*_GROWER)))
        <= _MAX_LOG_DEVIATION
    )
    prior_weight = _FULL_PASS_THROUGH_PRIOR_WEIGHT
    models = (
        attach_annual_price(_positive_grower_prices(archive), benchmark_prices)
        .withColumn(
            "y", when(col("calendar_year") % holdout_interval != 0, ln("amount"))
        )
        .withColumn("x", when(is_inlier, ln("annual_cents")))
        .groupBy(*_GROWER)
        .agg(
            count("y").alias("known_years"),
            expr("exp(avg(y)) AS baseline"),
            expr("regr_avgx(y, x) AS mean_x"),
            expr("regr_avgy(y, x) AS mean_y"),
            expr(
                f"(regr_sxy(y, x) + {prior_weight}D) / (regr_sxx(y, x) + {prior_weight}D) AS pass_through"
            ),
            expr(
                "map_from_entries(collect_list(struct(calendar_year, amount))) AS reported"
            ),
        )
        .filter(col("known_years") >= min_years)
    )
    return (
        left_join_by_window(models, benchmark_prices, INDICATOR)
        .filter("annual_cents IS NOT NULL")
        .withColumn("actual", expr("try_element_at(reported, calendar_year)"))
        .filter(col("actual").isNull() | (col("calendar_year") % holdout_interval == 0))
        .select(
            *RELEASE,
            "section",
            "country",
            "calendar_year",
            "indicator_name",
            "actual",
            "baseline",
            coalesce(
                from_log(expr("mean_y + pass_through * (ln(annual_cents) - mean_x)")),
                "baseline",
            ).alias("estimate"),
        )
    )
