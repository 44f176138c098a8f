"""Estimate source reliability iteratively from each source's error against a weighted consensus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit, struct

from cropledger.execution import cached, spread
from cropledger.storage.scratch import materialize

# Up to this many sources, the weights and the values of any single item each fit in a few megabytes.
MAX_BROADCAST_SOURCES = 200_000


def _with_item_total(
    claims: DataFrame, agg_template: str, use_window: bool
) -> DataFrame:
    """Add a per-item SQL aggregate to each claim. In ``agg_template``, ``{over}`` must follow each aggregate call."""
    if use_window:
        return claims.selectExpr(
            "*", agg_template.format(over="OVER (PARTITION BY item)")
        )
    return claims.join(
        claims.groupBy("item").agg(expr(agg_template.format(over=""))), "item"
    )


def source_weights(
    claims: DataFrame,
    *,
    source: str,
    item: Sequence[str],
    value: str,
    iterations: int,
    error_floor: float,
    max_broadcast_sources: int = MAX_BROADCAST_SOURCES,
) -> DataFrame:
    """Return one row per source with its ``item_count`` and reliability ``weight``.

    ``claims`` must have at most one ``value`` per source and item; items with a single source are
    ignored. Starting from equal weights, each iteration computes every item's weighted mean and sets a
    source's weight to ``1 / (mse + error_floor)``, using its mean squared error against those means.

    Up to ``max_broadcast_sources``, the claims stay partitioned by item and the weights are broadcast.
    Above that, partial aggregation and shuffle joins are used, so an item of any size can span tasks.
    """
    staged = materialize(
        claims.select(source, struct(*item).alias("item"), col(value).alias("x"))
    )
    use_broadcast = staged.select(source).distinct().count() <= max_broadcast_sources
    if use_broadcast:
        staged = spread(staged, ["item"])
    multi_source_claims = (
        _with_item_total(staged, "count(*) {over} AS sources", use_broadcast)
        .filter("sources > 1")
        .drop("sources")
    )
    with cached(multi_source_claims):
        weighted_claims = multi_source_claims.withColumn("weight", lit(1.0))
        for _ in range(iterations):
            consensus_template = (
                "sum(weight * x) {over} / sum(weight) {over} AS consensus"
            )
            mse = avg(expr("(x - consensus) * (x - consensus)"))
            weights = materialize(
                _with_item_total(weighted_claims, consensus_template, use_broadcast)
                .groupBy(source)
                .agg(
                    count("*").alias("item_count"),
                    (1 / (mse + error_floor)).alias("weight"),
                )
            )
            weighted_claims = multi_source_claims.join(
                broadcast(weights) if use_broadcast else weights, source
            )
    return weights
