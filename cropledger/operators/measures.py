"""Join measures using window functions and fill in missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, struct

from cropledger.execution import union_copartitioned


def _base_last_window(keys: Sequence[str], base_condition: str, frame_end: str) -> str:
    """Build an ``OVER`` clause partitioned by ``keys`` that sorts rows matching ``base_condition`` last."""
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY CAST({base_condition} AS int)"
    )
    return f"OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def attach_measures(
    df: DataFrame,
    keys: Sequence[str],
    base_condition: str,
    measures: Mapping[str, str],
    value_expr: str,
) -> DataFrame:
    """Perform a left self-join on a long-format table, adding one column per measure.

    ``base_condition`` is the SQL predicate for the rows to keep. ``measures`` maps each new column name
    to a predicate for its source rows, on which ``value_expr`` is evaluated. Null keys match each
    other, duplicate keys fan out rows, and missing measures are null.

    A single window replaces a chain of joins: the input is read and sorted once, and isn't shuffled if
    it is already partitioned by a subset of ``keys``. The window frame is empty for source rows and
    holds only the matches for each base row, so the work is bounded by the output size.
    """
    match_window = _base_last_window(keys, base_condition, "1 PRECEDING")
    joined = df.selectExpr(
        "*",
        *[
            f"collect_list(if({condition}, struct({value_expr} AS value), NULL)) {match_window} AS {name}"
            for name, condition in measures.items()
        ],
    ).filter(base_condition)
    for name in measures:
        joined = joined.withColumn(name, explode_outer(f"{name}.value"))
    return joined


def pair_measures(
    df: DataFrame, keys: Sequence[str], is_first: str, value_expr: str
) -> DataFrame:
    """Full-outer-join the rows matching ``is_first`` to the rest, with the semantics of ``attach_measures``.

    Returns the ``keys`` and each side's ``value_expr`` as ``first`` and ``second``.
    """
    return (
        df.selectExpr(
            *keys,
            f"{is_first} AS is_first",
            f"{value_expr} AS own",
            f"bool_or({is_first}) {_base_last_window(keys, is_first, 'UNBOUNDED FOLLOWING')} AS has_first",
            f"collect_list(struct({value_expr} AS value)) {_base_last_window(keys, is_first, '1 PRECEDING')} AS partners",
        )
        .filter("is_first OR NOT has_first")
        .withColumn("partner", explode_outer("partners.value"))
        .selectExpr(
            *keys,
            "if(is_first, own, NULL) AS first",
            "if(is_first, partner, own) AS second",
        )
    )


def left_join_by_window(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``right`` using ``attach_measures``, adding all of its non-key columns.

    Use this when both sides are partitioned by release. A regular join would reshuffle both, since
    it requires partitioning by all of the join keys.
    """
    value_cols = [column for column in right.columns if column not in keys]
    combined = union_copartitioned(
        left, right.select(*keys, struct(*value_cols).alias("offered"))
    )
    joined = attach_measures(
        combined, keys, "offered IS NULL", {"found": "offered IS NOT NULL"}, "offered"
    )
    return joined.select(*left.columns, "found.*")


def fill_missing_amounts(
    amounts: DataFrame, estimates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``amount``, filling null amounts from the matching ``estimate``.

    No new keys are added, and zero is not treated as missing.
    """
    joined = left_join_by_window(
        amounts.select(*keys, "amount"), estimates.select(*keys, "estimate"), keys
    )
    return joined.selectExpr(*keys, "coalesce(amount, estimate) AS amount")


def with_subtotal_labels(df: DataFrame, *dimensions: str) -> DataFrame:
    """Explode each dimension into the row's own value (``none`` if null) and ``all``.

    Grouping the result produces a cube. Unlike ``DataFrame.cube``, this preserves the partitioning
    of ``df``, so totals within a release need no shuffle.
    """
    for dimension in dimensions:
        df = df.withColumn(
            dimension, expr(f"explode(array(nvl({dimension}, 'none'), 'all'))")
        )
    return df
