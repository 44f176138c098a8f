"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each shard
owns many points on a ring, and a key maps to the first point at or after its hash. The keys between two
points form an *arc* and share the same probe sequence, so overflow can be planned from one row count
per arc. The rows themselves are processed only by built-in Spark functions.
"""

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    inline,
    lag,
    lit,
    min_by,
    row_number,
)

from cropledger.execution import broadcast_if_small, union_copartitioned
from cropledger.llm.rows import (
    COPIES_PER_CHUNK,
    MAX_RANDOM_HASH,
    random_hash_bucket,
    column,
    content_hash,
    random_hash,
    split_copies_into_chunks,
    pack_row,
    unpack_row,
)
from cropledger.operators.running import with_offset
from cropledger.storage.scratch import materialize

MAX_RING_POINTS = 1 << 18
_RUN_TYPE = "struct<first_offset: bigint, shard: int, first_slot: bigint>"
_PLAN_TYPE = f"array<struct<arc: int, arc_rows: bigint, runs: array<{_RUN_TYPE}>>>"


class Run(NamedTuple):
    """A range of an arc's rows, from ``first_offset`` to the next run, placed in ``shard`` at ``first_slot``."""

    first_offset: int
    shard: int
    first_slot: int


def capacities(total_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard. With no slack, the capacities sum to exactly ``total_rows``."""
    if slack:
        return [math.ceil((1 + slack) * total_rows / n_shards)] * n_shards
    return [
        total_rows // n_shards + (shard < total_rows % n_shards)
        for shard in range(n_shards)
    ]


def plan_runs(
    home_shards: Sequence[int], arc_rows: Sequence[int], capacity: Sequence[int]
) -> list[list[Run]]:
    """Assign each arc's rows to shards, given the home shard and row count of every arc in ring order.

    All rows probe their own point before any probes the next, so only rows beyond a shard's capacity overflow.
    """
    runs: list[list[Run]] = [[] for _ in home_shards]
    loads = [0] * len(capacity)
    unassigned = {arc: count for arc, count in enumerate(arc_rows) if count}
    probe_offset = 0
    while unassigned:
        for arc, count in unassigned.items():
            shard = home_shards[(arc + probe_offset) % len(home_shards)]
            if n_assigned := min(count, capacity[shard] - loads[shard]):
                runs[arc].append(Run(arc_rows[arc] - count, shard, loads[shard]))
                loads[shard] += n_assigned
                unassigned[arc] -= n_assigned
        unassigned = {arc: count for arc, count in unassigned.items() if count}
        probe_offset += 1
    return runs


def ring_arcs(
    spark: SparkSession, n_shards: int, virtual_nodes: int, seed: int = 0
) -> DataFrame:
    """Build the ring as ``(arc, home_shard, first, last)`` rows. A shard's points are independent of other shards.

    The wraparound range after the last point is an extra arc, owned by the first point's shard.
    """
    nodes = spark.range(0, n_shards * virtual_nodes, 1, 1).selectExpr(
        f"int(id div {virtual_nodes}) AS home_shard", f"id % {virtual_nodes} AS node"
    )
    points = nodes.select(
        "home_shard", random_hash(seed, "home_shard", "node").alias("last")
    )
    ring = points.union(
        points.select(min_by("home_shard", "last"), lit(MAX_RANDOM_HASH))
    )
    ring_order = Window.orderBy("last", "home_shard")
    return ring.select(
        (row_number().over(ring_order) - 1).alias("arc"),
        "home_shard",
        coalesce(lag("last").over(ring_order) + 1, lit(0)).alias("first"),
        "last",
    )


def _join_to_arcs(df: DataFrame, arcs: DataFrame, n_points: int) -> DataFrame:
    """Range-join each ``position`` to its arc by binning the ring into equal sectors of about one arc each."""
    shift = MAX_RANDOM_HASH.bit_length() - n_points.bit_length()
    sectors = arcs.selectExpr(
        "*", f"explode(sequence(first >> {shift}, last >> {shift})) AS sector"
    )
    join_condition = expr(
        f"position >> {shift} = sector AND position BETWEEN first AND last"
    )
    return df.join(broadcast(sectors), join_condition).drop(
        "position", "sector", "first", "last"
    )


def _plan_arc_runs(
    arcs: DataFrame, rows_with_arc: DataFrame, n_shards: int, slack: float
) -> DataFrame:
    """Return one ``(arc, arc_rows, runs)`` row per non-empty arc, so the ring size bounds the result for any input."""
    home_shards = [arc.home_shard for arc in arcs.orderBy("arc").collect()]
    counts = dict(rows_with_arc.groupBy("arc").count().collect())
    arc_rows = [counts.get(arc, 0) for arc in range(len(home_shards))]
    runs = plan_runs(home_shards, arc_rows, capacities(sum(arc_rows), n_shards, slack))
    plan = [
        {
            "arc": arc,
            "arc_rows": counts[arc],
            "runs": [run._asdict() for run in runs[arc]],
        }
        for arc in counts
    ]
    return arcs.sparkSession.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(plan)), _PLAN_TYPE))
    )


def _chunk_duplicates(hashed: DataFrame) -> DataFrame:
    """Collapse identical rows into chunks that each represent ``copies`` rows, starting at ``first_copy``.

    Hashing can't separate identical rows, so they are counted and split into chunks. This applies only to hot
    keys with more than ``COPIES_PER_CHUNK`` rows, detected from the key column alone; other rows pass through.
    """
    key_counts = hashed.groupBy("position").count()
    hot_keys = broadcast_if_small(
        materialize(key_counts.filter(col("count") > COPIES_PER_CHUNK))
    )
    regular_rows = hashed.join(hot_keys, "position", "left_anti").selectExpr(
        "*", "1L AS copies", "0L AS first_copy"
    )
    copy_counts = (
        hashed.join(hot_keys, "position", "left_semi")
        .groupBy("position", "content", "second_content")
        .agg(any_value("row").alias("row"), F.count("*").alias("copies"))
    )
    return union_copartitioned(
        regular_rows, split_copies_into_chunks(copy_counts)
    ).drop("second_content")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard``, its consecutive zero-based ``slot`` in it, and the ``home_shard`` of its key.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up; with no slack, row counts differ
    by at most one. Rows overflow clockwise when a shard is full. Adding a shard changes ``home_shard`` only
    to the new shard and otherwise moves only overflow rows. More slack or more virtual nodes reduce
    overflow.

    Null is a valid key. Rows with duplicate keys are kept and overflow normally, so a hot key is distributed
    across shards and tasks even if its rows are identical. Results are deterministic. The added columns
    replace input columns of the same name, and empty input produces empty output. Full rows are scanned twice
    and shuffled once, and hot keys incur that cost a second time. Only the ring is collected to the driver.
    """
    if (
        n_shards < 1
        or slack < 0
        or not 1 <= virtual_nodes <= MAX_RING_POINTS // n_shards
    ):
        raise ValueError(
            f"A ring needs 1 to {MAX_RING_POINTS} points in all, and slack can't be negative"
        )
    arcs = ring_arcs(df.sparkSession, n_shards, virtual_nodes, seed)
    hashed = df.select(
        pack_row(),
        random_hash(seed, column(key)).alias("position"),
        content_hash(df).alias("content"),
        # A single 64-bit hash would have collisions among the billions of rows of a hot key.
        content_hash(df, lit("second")).alias("second_content"),
    )
    n_points = n_shards * virtual_nodes
    plan = _plan_arc_runs(arcs, _join_to_arcs(hashed, arcs, n_points), n_shards, slack)
    chunks = _chunk_duplicates(hashed).select(
        "row",
        "position",
        "copies",
        random_hash(seed, "content", "first_copy").alias("turn"),
    )
    planned_chunks = _join_to_arcs(chunks, arcs, n_points).join(broadcast(plan), "arc")
    bucket = random_hash_bucket("turn", "arc_rows")
    assigned_rows = (
        with_offset(
            planned_chunks,
            group=["arc"],
            cell=bucket,
            order=["turn"],
            weight=col("copies"),
        )
        .selectExpr(
            "row",
            "home_shard",
            "runs",
            "explode(sequence(offset, offset + copies - 1)) AS offset",
        )
        .withColumn(
            "run",
            expr("element_at(filter(runs, run -> run.first_offset <= offset), -1)"),
        )
        .selectExpr(
            "row",
            "home_shard",
            "run.shard",
            "run.first_slot + offset - run.first_offset AS slot",
        )
    )
    return unpack_row(assigned_rows, "shard", "slot", "home_shard")
