"""Least-squares regression over millions of small groups, using aggregates that combine map-side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, var_pop, when

from cropledger.functions.numbers import snap_to_zero

# Centred sums of squares and cross-products needed to regress y on two predictors, a and b.
MOMENTS = ("aa", "ab", "bb", "ay", "by")

# Treat predictors this close to perfect correlation as collinear, to allow for floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_lines(
    df: DataFrame,
    keys: Sequence[str],
    *,
    x: Column,
    y: Column,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Fit the line ``mean_y + slope * (x - mean_x)`` for each key whose ``x`` varies.

    The result also has ``point_count``, ``r_squared`` and the aggregates in ``extras``. Rows with a null
    ``x`` or ``y`` contribute only to ``extras``. A constant ``y`` gives slope 0 and a null ``r_squared``.
    """
    r_squared = expr("if(y_varies, slope * try_divide(covariance, var_y), NULL)")
    return (
        df.withColumns({"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)})
        .groupBy(*keys)
        .agg(
            count("x").alias("point_count"),
            expr("min(x) < max(x) AS x_varies"),
            expr("min(y) < max(y) AS y_varies"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            var_pop("x").alias("var_x"),
            var_pop("y").alias("var_y"),
            covar_pop("x", "y").alias("covariance"),
            *extras,
        )
        .filter("x_varies")
        .withColumn("slope", expr("if(y_varies, try_divide(covariance, var_x), 0D)"))
        .withColumn("r_squared", snap_to_zero(r_squared))
        .drop("x_varies", "y_varies", "var_x", "var_y", "covariance")
    )


def weighted_moments(*, a: str, b: str, y: str, weight: str) -> list[Column]:
    """Build weighted aggregates for ``mean_a``, ``mean_b``, ``mean_y`` and ``MOMENTS``, ignoring null weights."""
    columns = {"a": a, "b": b, "y": y}
    means = {
        var: f"try_divide(sum({weight} * {name}), sum({weight}))"
        for var, name in columns.items()
    }
    return [expr(f"{means[var]} AS mean_{var}") for var in columns] + [
        expr(
            f"sum({weight} * {columns[p]} * {columns[q]}) - sum({weight}) * {means[p]} * {means[q]}"
        ).alias(p + q)
        for p, q in MOMENTS
    ]


def within_group_moments(
    df: DataFrame,
    keys: Sequence[str],
    group_col: str,
    *,
    a: Column,
    b: Column,
    y: Column,
) -> DataFrame:
    """Compute ``point_count``, ``group_count`` and the ``MOMENTS`` per key, centred on each group's means.

    Solving these gives the slopes of a fixed-effects model (one intercept per group) without dummy variables.
    """
    # Merging partial aggregates introduces floating-point error, so force exactly 0 for constant columns.
    moments = [
        expr(
            f"if(min({p}) < max({p}) AND min({q}) < max({q}), covar_pop({p}, {q}), 0D) AS `{p}{q}`"
        )
        for p, q in MOMENTS
    ]
    return (
        df.withColumns({"a": a, "b": b, "y": y})
        .groupBy(*keys, group_col)
        .agg(count("*").alias("points"), *moments)
        .groupBy(*keys)
        .agg(
            F.sum("points").alias("point_count"),
            count("*").alias("group_count"),
            *[expr(f"sum(points * `{moment}`)").alias(moment) for moment in MOMENTS],
        )
    )


def solve_two_slopes(
    penalty_a: float = 0.0, penalty_b: float = 0.0
) -> tuple[Column, Column]:
    """Solve for the slopes on a and b from the ``MOMENTS`` columns, with optional ridge penalties.

    Both are null if the fit has no unique solution.
    """
    aa, ab, bb, ay, by = (col(moment) for moment in MOMENTS)
    aa, bb = aa + penalty_a, bb + penalty_b
    determinant = aa * bb - ab * ab
    divisor = when(determinant > _COLLINEARITY_TOLERANCE * aa * bb, determinant)
    return (ay * bb - by * ab) / divisor, (by * aa - ay * ab) / divisor
