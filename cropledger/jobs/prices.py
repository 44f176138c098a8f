"""Reports on benchmark, grower and retail prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    expr,
    rank,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cropledger.archive import Archive
from cropledger.datasets import GROWER_PRICES
from cropledger.keys import INDICATOR, RELEASE
from cropledger.operators.measures import left_join_by_window
from cropledger.operators.prices import (
    annual_prices,
    attach_annual_price,
    extract_monthly_quotes,
    retail_prices,
    with_previous_month,
)

COMPOSITE_INDICATOR = "composite_indicator"

_INDICATOR_YEAR = (*INDICATOR, "calendar_year")


def _load_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_monthly_quotes(Archive(spark, tables_dir).indicator_sheets())


def annual_indicator_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the published annual prices and whether each matches its twelve-month mean within 0.5%."""
    sheets = Archive(spark, tables_dir).indicator_sheets()
    monthly_stats = (
        extract_monthly_quotes(sheets)
        .groupBy(*_INDICATOR_YEAR)
        .agg(
            count("*").alias("months"),
            avg("price_cents").alias("monthly_mean_cents"),
            F.min("month_no").alias("first_month"),
        )
    )
    within_tolerance = "abs(monthly_mean_cents - annual_cents) <= 0.005D * annual_cents"
    return left_join_by_window(
        annual_prices(sheets), monthly_stats, _INDICATOR_YEAR
    ).selectExpr(
        *_INDICATOR_YEAR,
        "annual_cents",
        "coalesce(months, 0L) AS month_count",
        "monthly_mean_cents",
        "first_month <=> 1 AS has_january",
        f"if(months = 12, {within_tolerance}, NULL) AS agrees",
    )


def grower_price_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute grower prices as a share of the benchmark, and rank countries within each coffee type."""
    archive = Archive(spark, tables_dir)
    grower_prices = attach_annual_price(
        archive.facts(GROWER_PRICES), annual_prices(archive.indicator_sheets())
    )
    rank_window = Window.partitionBy(*_INDICATOR_YEAR).orderBy(desc("paid_cents"))
    benchmarked = grower_prices.filter("annual_cents IS NOT NULL")
    return benchmarked.selectExpr(
        *RELEASE,
        "section",
        "country",
        "calendar_year",
        "indicator_name",
        "amount AS paid_cents",
        "annual_cents AS benchmark_cents",
        "annual_cents - amount AS spread_cents",
        "amount / annual_cents AS grower_share",
    ).withColumn("price_rank", rank().over(rank_window))


def retail_markup(
    spark: SparkSession, tables_dir: str, benchmark: str = COMPOSITE_INDICATOR
) -> DataFrame:
    """Compare retail prices with the benchmark (composite by default), without adjusting for roasting loss."""
    archive = Archive(spark, tables_dir)
    benchmarks = (
        annual_prices(archive.indicator_sheets())
        .filter(col("indicator_name") == benchmark)
        .selectExpr(
            *RELEASE, "calendar_year", "annual_cents / 100 AS benchmark_dollars_per_lb"
        )
    )
    return left_join_by_window(
        retail_prices(archive.retail_sheets()), benchmarks, [*RELEASE, "calendar_year"]
    ).selectExpr(
        *RELEASE,
        "country",
        "calendar_year",
        "retail_dollars_per_lb",
        "benchmark_dollars_per_lb",
        "retail_dollars_per_lb - benchmark_dollars_per_lb AS margin_dollars_per_lb",
        "try_divide(retail_dollars_per_lb, benchmark_dollars_per_lb) AS markup",
    )


def price_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each indicator's monthly seasonal index, using only years with all twelve months."""
    year_window = Window.partitionBy(*_INDICATOR_YEAR)
    return (
        _load_quotes(spark, tables_dir)
        .withColumns(
            {
                "months": count("*").over(year_window),
                "ratio": col("price_cents") / avg("price_cents").over(year_window),
            }
        )
        .filter("months = 12")
        .groupBy(*INDICATOR, "month_no")
        .agg(
            count("*").alias("year_count"),
            avg("ratio").alias("seasonal_index"),
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
        )
    )


def price_volatility(
    spark: SparkSession, tables_dir: str, min_returns: int = 6
) -> DataFrame:
    """Compute each indicator's monthly log return, rolling twelve-month volatility and drawdown."""
    indicator_window = Window.partitionBy(*INDICATOR).orderBy("month_index")
    rolling_window = indicator_window.rangeBetween(-11, 0)
    has_min_returns = count("log_return").over(rolling_window) >= min_returns
    return with_previous_month(_load_quotes(spark, tables_dir)).select(
        *_INDICATOR_YEAR,
        "month_no",
        "price_cents",
        "log_return",
        when(has_min_returns, stddev_samp("log_return").over(rolling_window)).alias(
            "volatility_12m"
        ),
        (1 - col("price_cents") / F.max("price_cents").over(indicator_window)).alias(
            "drawdown"
        ),
    )


def indicator_correlations(
    spark: SparkSession, tables_dir: str, min_months: int = 12
) -> DataFrame:
    """Compute the log return correlation and mean price ratio for each pair of indicators.

    Pairs come from the few price columns of a single sheet and define the output grain. They are
    generated and aggregated within the task that holds the sheet, so they are never shuffled.
    """
    quote = struct("indicator_name", "price_cents", "log_return")
    both_have_variance = expr(
        "min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)"
    )
    correlation = try_divide(
        covar_pop("a.log_return", "b.log_return"),
        stddev_pop("a.log_return") * stddev_pop("b.log_return"),
    )
    return (
        with_previous_month(_load_quotes(spark, tables_dir))
        .filter("previous_cents IS NOT NULL")
        .groupBy(*RELEASE, "month_index")
        .agg(sort_array(collect_list(quote)).alias("month"))
        .selectExpr(*RELEASE, "month", "posexplode(month) AS (offset, a)")
        .selectExpr(
            *RELEASE, "a", "explode(slice(month, offset + 2, size(month))) AS b"
        )
        .groupBy(
            *RELEASE,
            col("a.indicator_name").alias("indicator_a"),
            col("b.indicator_name").alias("indicator_b"),
        )
        .agg(
            count("*").alias("month_count"),
            when(both_have_variance, correlation).alias("correlation"),
            expr("avg(a.price_cents / b.price_cents) AS mean_price_ratio"),
        )
        .filter(col("month_count") >= min_months)
    )
