"""Execution helpers for broadcast joins, partitioning and concurrent Spark actions."""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from operator import and_
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cropledger.storage import files

BROADCAST_LIMIT_BYTES = 8 << 20
BROADCAST_LIMIT_ROWS = 1_000_000
ONE_WAVE_LIMIT_BYTES = 256 << 20
# Compressed sheet rows expand up to 150x once unpivoted into cells in a task's sort buffers and hash tables.
TASK_INPUT_BYTES = 4 << 20
MAX_CONCURRENT_ACTIONS = 8
MAX_LISTED_KEYS = 256
_MAX_FILES_TO_MEASURE = 64
_UNKNOWN_BYTES = 1 << 50

T = TypeVar("T")


def _source_bytes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` from existing query plan statistics."""
    return sum(_source_bytes(rows))


def input_file_count(rows: DataFrame) -> int:
    """Return ``len(rows.inputFiles())`` without transferring the paths from the JVM to Python."""
    return len(rows._jdf.inputFiles())


def fits_single_task_wave(rows: DataFrame) -> bool:
    return input_bytes(rows) <= ONE_WAVE_LIMIT_BYTES


def is_known_small(
    rows: DataFrame,
    *,
    max_rows: int,
    max_bytes: int = ONE_WAVE_LIMIT_BYTES,
    max_values: float = math.inf,
) -> bool:
    """Check whether ``rows`` reads only a few Parquet files within the given limits, without running a Spark job.

    ``max_values`` applies to the column with the most values, counting individual array elements.
    """
    if (
        input_bytes(rows) > max_bytes
        or not 0 < input_file_count(rows) <= _MAX_FILES_TO_MEASURE
    ):
        return False
    paths = rows.inputFiles()
    if not all(path.endswith(".parquet") for path in paths):
        return False
    row_counts, value_counts = zip(
        *(files.parquet_counts(rows.sparkSession, path) for path in paths)
    )
    return sum(row_counts) <= max_rows and sum(value_counts) <= max_values


def can_broadcast(lookup: DataFrame) -> bool:
    return is_known_small(
        lookup, max_rows=BROADCAST_LIMIT_ROWS, max_bytes=BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if its source files are small.

    Otherwise the join is left to Spark, which shuffles it and splits skewed partitions. Use this
    only when ``lookup`` is not much larger than its sources.
    """
    return broadcast(lookup) if can_broadcast(lookup) else lookup


def scan_filters(keys: DataFrame) -> dict[str, Column]:
    """Build a pushdown predicate for each column of ``keys`` that covers its values.

    Uses an IN list if ``keys`` has few rows, and a min/max range otherwise.
    """
    key_rows = keys.limit(MAX_LISTED_KEYS + 1).collect()
    if len(key_rows) <= MAX_LISTED_KEYS:
        return {
            key: col(key).isin(list({row[key] for row in key_rows}))
            for key in keys.columns
        }
    bounds = keys.selectExpr(
        *[f"array(min({key}), max({key}))" for key in keys.columns]
    ).first()
    return {key: col(key).between(*bound) for key, bound in zip(keys.columns, bounds)}


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that semi-joins its input to ``keys`` on all columns of ``keys``.

    The keys are evaluated eagerly and pushed down to the scan. When they cover only a few recent releases
    of a long history, Parquet statistics let the scan skip nearly all of that history.
    """
    pushdown_filter = reduce(and_, scan_filters(keys).values())
    keys_df = broadcast_if_small(keys)
    return lambda rows: rows.filter(pushdown_filter).join(
        keys_df, keys.columns, "left_semi"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count.

    Passing it explicitly to ``repartition`` stops Spark from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame) -> int | None:
    """Return the number of tasks for ``rows``, or ``None`` if a source's size is unknown.

    Allows one task per ``TASK_INPUT_BYTES`` of the largest source, rounded up to a multiple of the core count.
    """
    max_source_bytes = max(_source_bytes(rows))
    if max_source_bytes >= _UNKNOWN_BYTES:
        return None
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(max_source_bytes / TASK_INPUT_BYTES / cores))


def spread(
    rows: DataFrame, keys: Sequence[Column | str] = (), *, like: DataFrame | None = None
) -> DataFrame:
    """Repartition, by ``keys`` if given, before a step that multiplies rows, such as an unpivot.

    Adaptive query execution sizes partitions by input bytes and ignores later growth, so the count is set
    explicitly: one partition per ``TASK_INPUT_BYTES`` of the largest source, rounded up to a multiple of
    the core count. Joined lookups don't affect it, so branches of the same table stay co-partitioned.
    If ``like`` is given, the count is derived from that DataFrame instead. If the source size is unknown,
    Spark chooses the count.
    """
    num_partitions = task_count(rows if like is None else like)
    if num_partitions is None:
        return rows.repartition(*keys) if keys else rows
    return rows.repartition(num_partitions, *keys)


def range_partition_and_sort(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    like: DataFrame | None = None,
    sides: int = 1,
) -> DataFrame:
    """Sort globally, using the partition count of ``spread`` times ``sides``, the number of unioned inputs.

    Input that fits one task uses ``orderBy``, so Spark can coalesce partitions and small updates write few files.
    """
    source = rows if like is None else like
    num_partitions = task_count(source)
    if num_partitions is None or input_bytes(source) <= TASK_INPUT_BYTES:
        return rows.orderBy(*keys)
    return rows.repartitionByRange(num_partitions * sides, *keys).sortWithinPartitions(
        *keys
    )


def copartition_for_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition two potentially large tables for a sort-merge join on ``keys``, assuming few rows per key.

    Both use the larger table's partition count. Tables sorted by key compress so well that Spark would
    broadcast millions of their rows, so ``other`` is broadcast only if it is very small.
    """
    if input_bytes(other) <= TASK_INPUT_BYTES / 4:
        return rows, broadcast_if_small(other)
    larger_df = max(rows, other, key=lambda df: max(_source_bytes(df)))
    return spread(rows, keys, like=larger_df), spread(other, keys, like=larger_df).hint(
        "merge"
    )


def union_copartitioned(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two possibly co-partitioned DataFrames by name, filling missing columns with nulls.

    Spark 4.1 plans no shuffle after a union of co-partitioned inputs. If the first input reuses another
    branch's shuffle, its partition keys no longer compare equal at runtime, the partitions aren't merged,
    and downstream groups are split. Re-aliasing its columns keeps the comparison consistent throughout.
    """
    return first.toDF(*first.columns).unionByName(second, allowMissingColumns=True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def register_pickle_by_value(*functions: Callable) -> None:
    """Register the functions' modules for pickling by value, so executors don't need the package installed."""
    for function in functions:
        cloudpickle.register_pickle_by_value(sys.modules[function.__module__])


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns results in input order. If any action fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
