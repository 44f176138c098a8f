"""Data profiling jobs whose output stays small regardless of archive size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    row_number,
    xxhash64,
)

from cropledger.archive import Archive
from cropledger.datasets import INDICATOR_PRICES
from cropledger.execution import shuffle_partitions, spread, task_count
from cropledger.functions.text import row_label
from cropledger.keys import FACT_KEY, FILE
from cropledger.operators.structure import HEADER_ROW
from cropledger.storage.store import publish

ALL_YEARS = -1
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Key columns for each approximate distinct count.
COVERAGE_COUNTS = {
    "publishers": ("publisher_id",),
    "publisher_countries": ("publisher_id", "country"),
    "reported_values": (*FACT_KEY, "amount"),
}

# 2**14 buckets give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14


def approx_coverage_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of publishers, series and values per dataset and year, and over all years.

    One HyperLogLog sketch per count is stored in ``coverage_sketches``. The all-years rollup
    merges those sketches without rescanning the facts.
    """
    sketches = (
        Archive(spark, tables_dir)
        .facts()
        .select(
            "dataset",
            "period_year",
            *[
                xxhash64(*columns).alias(name)
                for name, columns in COVERAGE_COUNTS.items()
            ],
        )
        .groupBy("dataset", "period_year")
        .agg(
            count("*").alias("fact_count"),
            *[
                hll_sketch_agg(name, _SKETCH_BITS).alias(name)
                for name in COVERAGE_COUNTS
            ],
        )
    )
    stored_sketches = publish(sketches, "coverage_sketches", output_dir)
    all_years = stored_sketches.groupBy("dataset").agg(
        lit(ALL_YEARS).alias("period_year"),
        F.sum("fact_count").alias("fact_count"),
        *[hll_union_agg(name).alias(name) for name in COVERAGE_COUNTS],
    )
    estimates = {name: hll_sketch_estimate(name) for name in COVERAGE_COUNTS}
    return stored_sketches.unionByName(all_years).withColumns(estimates)


def approx_figure_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate amount quantiles per dataset and year, as plausibility bounds for new releases.

    The relative rank error within each group is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("amount", list(QUANTILES.values()), accuracy)
    return (
        Archive(spark, tables_dir)
        .facts()
        .groupBy("dataset", "period_year")
        .agg(
            count("*").alias("fact_count"),
            F.min("amount").alias("min_amount"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
            F.max("amount").alias("max_amount"),
        )
    )


def frequent_labels(
    spark: SparkSession, tables_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the most common row labels, as candidates for marker, total and alias lists.

    The counts are exact. Replayed rows must be deduplicated anyway, and after that a count with
    map-side aggregation costs little more than a sketch.
    """
    counts = (
        Archive(spark, tables_dir)
        .rows()
        .filter(f"row_no > {HEADER_ROW} AND dataset != '{INDICATOR_PRICES}'")
        .select(*FILE, "row_no", row_label().alias("label"))
        .filter("label != ''")
        .distinct()
        .groupBy("label")
        .agg(count("*").alias("estimated_count"))
    )
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_count")).scalar()
    ).filter(col("estimated_count") >= min_share * col("total_rows"))


def _sample_by_hash(
    candidates: DataFrame, group_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Return the ``size`` facts with the smallest key hash per group, with their 1-based rank in ``lot``.

    ``pool_size`` is the group's sum of ``stands_for``, the number of facts each candidate represents.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy("key_hash", *FACT_KEY)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        spread(candidates, group_cols)
        .withColumn("key_hash", xxhash64(lit(seed), *FACT_KEY))
        .withColumns(
            {
                "lot": row_number().over(rank_window),
                "pool_size": F.sum("stands_for").over(group_window),
            }
        )
        .filter(col("lot") <= size)
    )


def audit_sample(
    spark: SparkSession, tables_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of the latest figures, stratified by publisher and dataset.

    Selects the facts with the smallest key hash. Each stratum is salted into as many buckets as
    there are tasks. Each bucket emits only its ``size`` lowest-hash facts and its row count, so a
    large stratum is never shuffled to a single partition.
    """
    strata_cols = ["publisher_id", "dataset"]
    latest = Archive(spark, tables_dir).latest_facts()
    salt = pmod(
        xxhash64("section", "country"),
        lit(task_count(latest) or shuffle_partitions(spark)),
    )
    salted = latest.withColumns({"part": salt, "stands_for": lit(1)})
    candidates = _sample_by_hash(salted, [*strata_cols, "part"], size, seed)
    sample = _sample_by_hash(
        candidates.withColumn("stands_for", expr("if(lot = 1, pool_size, 0)")),
        strata_cols,
        size,
        seed,
    )
    return sample.select(
        *latest.columns,
        col("pool_size").alias("stratum_size"),
        (col("pool_size") / least("pool_size", lit(size))).alias("weight"),
    )
