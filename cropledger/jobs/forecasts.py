"""Time series forecasts. Each series is fitted independently, in the partition that already holds its facts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    ln,
    max_by,
    median,
    transform,
    when,
)

from cropledger import datasets
from cropledger.archive import Archive
from cropledger.functions.numbers import from_log, snap_to_zero
from cropledger.keys import INDICATOR, RELEASE, SERIES
from cropledger.operators.prices import extract_monthly_quotes, with_previous_month
from cropledger.operators.regression import (
    fit_lines,
    solve_two_slopes,
    weighted_moments,
)
from cropledger.operators.series import smooth_exponentially

DEMAND_DATASETS = (datasets.CONSUMPTION, datasets.IMPORTS, datasets.NON_MEMBER_IMPORTS)
SMOOTHING_ALPHAS = tuple(tenths / 10 for tenths in range(1, 11))

# Production model: yearly decay of observation weights, and ridge penalties on the trend and cycle terms.
_YEARLY_DECAY = 0.9
_TREND_PENALTY = 20.0
_CYCLE_PENALTY = 0.5


def production_trend(
    spark: SparkSession, tables_dir: str, min_years: int = 5
) -> DataFrame:
    """Fit a linear trend to each producer's output and project it one year ahead."""
    series_keys = [*RELEASE, "section", "country"]
    models = fit_lines(
        Archive(spark, tables_dir).facts(datasets.PRODUCTION),
        series_keys,
        x=col("period_year"),
        y=col("amount"),
        extras=[expr("max(period_year) + 1 AS next_year")],
    )
    return models.filter(col("point_count") >= min_years).select(
        *series_keys,
        col("point_count").alias("year_count"),
        snap_to_zero(col("slope")).alias("slope"),
        "r_squared",
        "next_year",
        snap_to_zero(expr("mean_y + slope * (next_year - mean_x)")).alias(
            "projected_1k_bags"
        ),
    )


def production_forecast(
    spark: SparkSession,
    tables_dir: str,
    cutoff_year: int = 2003,
    horizon: int = 3,
    min_years: int = 6,
) -> DataFrame:
    """Backtest production forecasts: train through ``cutoff_year`` and predict the next ``horizon`` years.

    Coffee trees bear heavily every other year, so log production is modelled as a trend plus a
    biennial cycle. Recent years get more weight, and outliers far from the series median are excluded.
    ``baseline`` carries the last training value forward and ``actual`` is the value reported later.
    """
    series_keys = ["publisher_id", "section", "country"]
    series_window = Window.partitionBy(*series_keys)
    is_training = col("t") <= 0
    is_inlier = col("distance") <= greatest(
        6 * median("distance").over(series_window), lit(0.5)
    )
    models = (
        Archive(spark, tables_dir)
        .latest_facts(datasets.PRODUCTION)
        .filter("amount > 0")
        .withColumn("t", col("period_year") - cutoff_year)
        .filter(col("t") <= horizon)
        .withColumns({"y": when(is_training, ln("amount")), "cycle": F.pow(-1.0, "t")})
        .withColumn("distance", F.abs(col("y") - median("y").over(series_window)))
        .withColumn("weight", when(is_inlier, F.pow(_YEARLY_DECAY, -col("t"))))
        .groupBy(*series_keys)
        .agg(
            count("y").alias("known_years"),
            max_by("amount", when(is_training, col("t"))).alias("baseline"),
            expr(
                "map_from_entries(collect_list(if(t > 0, struct(t, amount), NULL))) AS later"
            ),
            *weighted_moments(a="t", b="cycle", y="y", weight="weight"),
        )
        .filter(col("known_years") >= min_years)
    )
    trend, cycle_coef = solve_two_slopes(_TREND_PENALTY, _CYCLE_PENALTY)
    log_forecast = (
        col("mean_y")
        + trend * expr("t - mean_a")
        + cycle_coef * expr("pow(-1, t) - mean_b")
    )
    return models.selectExpr("*", f"explode(sequence(1, {horizon})) AS t").select(
        *series_keys,
        (col("t") + cutoff_year).alias("crop_year_beg"),
        "baseline",
        expr("try_element_at(later, t) AS actual"),
        coalesce(from_log(log_forecast), "baseline").alias("forecast"),
    )


def demand_smoothing_forecast(
    spark: SparkSession, tables_dir: str, min_years: int = 6
) -> DataFrame:
    """Forecast next year's consumption and imports using exponential smoothing tuned per series.

    Ties in squared error are broken by choosing the smallest smoothing factor.
    """
    fits = transform(
        lit(list(SMOOTHING_ALPHAS)),
        lambda alpha: smooth_exponentially(col("amounts"), alpha).withField(
            "alpha", alpha
        ),
    )
    best_fits_sql = "filter(fits, fit -> fit.squared_error <= 1.000000001D * array_min(fits.squared_error))"
    return (
        Archive(spark, tables_dir)
        .facts(*DEMAND_DATASETS)
        .groupBy(*SERIES)
        .agg(
            count("*").alias("year_count"),
            expr("max(period_year) + 1 AS next_year"),
            expr(
                "sort_array(collect_list(struct(period_year, amount))).amount AS amounts"
            ),
        )
        .filter(col("year_count") >= min_years)
        .withColumn("fits", fits)
        .selectExpr("*", f"inline_outer(slice({best_fits_sql}, 1, 1))")
        .selectExpr(
            *SERIES,
            "year_count",
            "alpha",
            "sqrt(try_divide(squared_error, year_count - 1)) AS rmse",
            "next_year",
            "level AS forecast",
        )
    )


def price_forecast(
    spark: SparkSession, tables_dir: str, months: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Fit an AR(1) model to each indicator's monthly log price and forecast ``months`` months ahead."""
    models = fit_lines(
        with_previous_month(
            extract_monthly_quotes(Archive(spark, tables_dir).indicator_sheets())
        ),
        INDICATOR,
        x=ln("previous_cents"),
        y=ln("price_cents"),
        extras=[
            F.max("month_index").alias("last_month"),
            max_by("price_cents", "month_index").alias("last_cents"),
        ],
    )
    return (
        models.filter(col("point_count") >= min_pairs)
        .selectExpr("*", f"explode(sequence(1, {months})) AS months_ahead")
        .selectExpr(
            *INDICATOR,
            "months_ahead",
            "CAST((last_month + months_ahead) DIV 12 AS int) AS calendar_year",
            "(last_month + months_ahead) % 12 + 1 AS month_no",
            "point_count AS pair_count",
            "slope AS persistence",
            """exp(aggregate(sequence(1, months_ahead), ln(last_cents),
                             (level, month) -> mean_y + slope * (level - mean_x))) AS forecast_cents""",
        )
    )
