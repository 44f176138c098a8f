"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def with_offset(
    df: DataFrame,
    *,
    group: Sequence[str],
    cell: Column,
    order: Sequence[str],
    weight: Column
) -> DataFrame:
    """Add ``offset``, the cumulative ``weight`` of the preceding rows in the group, sorted by ``order``.

    ``cell`` assigns rows to buckets and must be non-decreasing in that order. Sums run within each bucket,
    then across bucket totals, so no task processes a whole group. Group keys must not be null.
    """

    def sum_preceding(
        value: Column | str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(value).over(window), lit(0))

    bucket_keys = [*group, "cell"]
    df = df.withColumn("cell", cell)
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(weight).alias("total"))
    offsets = bucket_totals.select(
        *bucket_keys, sum_preceding("total", group, ["cell"]).alias("cell_start")
    )
    # A sort-merge join reuses the window's shuffle and sort. Broadcasting the rows would put a whole group in one task.
    joined = df.withColumn("offset", sum_preceding(weight, bucket_keys, order)).join(
        offsets.hint("merge"), bucket_keys
    )
    return joined.withColumn("offset", col("cell_start") + col("offset")).drop(
        "cell", "cell_start"
    )
