"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word
count. Van der Corput points, mapped through the sources' cumulative shares, assign a source to each slot
of the training stream, and a source's k-th slot gets its k-th block. Any contiguous range of the stream
then matches each source's share to within a few blocks, whereas the error of random sampling grows with
the square root of the range's length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    try_divide,
)

from cropledger.execution import shuffle_partitions
from cropledger.llm.rows import (
    random_hash_bucket,
    random_hash,
    explode_copies,
    fetch_rows,
    pack_row,
    row_key,
    unpack_row,
)
from cropledger.operators.running import with_offset
from cropledger.storage.scratch import materialize

MAX_SOURCES = 100_000
_POINTS_PER_ROW = 4096
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan, stored as four DataFrames without document text.

    - ``sources``: ``source``, ``weight``, ``source_size``, ``target`` and ``n_blocks``.
    - ``schedule``: the ``source`` and ``block`` for each ``slot``, numbered consecutively from 0.
    - ``pieces``: the document spans in each ``slot``. A span is placed at ``block_offset`` and covers
      ``n_words`` words from the document's ``first_word``, in a given ``epoch``. Indexes are zero-based.
    - ``documents``: each input row's ``size``, its source's size and target, and the words ``taken``.
    """

    sources: DataFrame
    schedule: DataFrame
    pieces: DataFrame
    documents: DataFrame


def _materialize_sources(sources: DataFrame) -> DataFrame:
    """Materialize the sources and check that they are small enough to broadcast and process in one task."""
    sources = materialize(sources)
    if sources.count() > MAX_SOURCES:
        raise ValueError(
            f"More than {MAX_SOURCES} sources: group them before weighting them"
        )
    return sources


def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, cycling ``pattern`` over the sources in code point order, nulls last."""
    pattern_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(pattern)
    weight = lit([float(value) for value in pattern])[pattern_index]
    return _materialize_sources(docs.select("source").distinct()).withColumn(
        "weight", weight
    )


def _allocate_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing what a source can't supply in ``max_epochs``.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. Treating each prefix of
    that order as exhausted gives a candidate level (words per unit weight) for the remaining sources.
    The actual level is the maximum of these candidates.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    fill_order = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
    budget = F.sum("source_size").over(global_window) * lit(float(total_share))
    spent = (
        F.sum(capacity).over(fill_order.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    level = try_divide(
        budget - spent,
        F.sum(weight).over(fill_order.rowsBetween(0, Window.unboundedFollowing)),
    )
    share = weight * coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn("level", level)
        .withColumn("target", least(capacity.cast("double"), share))
        .drop("level")
    )


def _plan_sources(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's target, integer word ``quota`` and range within the cumulative block count."""
    sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    valid_weights = (
        weights.filter("weight > 0 AND weight < double('inf')")
        .groupBy(col("source").alias("weighted"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    weighted = (
        sizes.join(valid_weights, expr("source <=> weighted"), "left")
        .drop("weighted")
        .fillna({"weight": 0.0})
    )
    source_order = Window.orderBy(asc_nulls_last("source"))
    return materialize(
        _allocate_targets(_materialize_sources(weighted), total_share, max_epochs)
        .selectExpr(
            "*",
            "bigint(round(target)) AS quota",
            f"(quota + {block_words - 1}) div {block_words} AS n_blocks",
        )
        .withColumn("source_no", row_number().over(source_order))
        .withColumn(
            "first_point", F.sum("n_blocks").over(source_order) - col("n_blocks")
        )
    )


def _count_earlier_points_below(limit: str, n_bits: int) -> Column:
    """Count the van der Corput points that precede ``point`` in the sequence and are below ``limit``.

    Points are scaled to integers of ``n_bits`` bits, so each point is its bit-reversed index. An earlier
    point shares some low bits with the current one, then has a 0 where the current one has a 1. For each
    such bit the earlier points are evenly spaced, so a single division counts them.
    """
    terms = [
        f"getbit(point, {bit}) * shiftright({limit} - (point & {(1 << bit) - 1}) + {(2 << bit) - 1}, {bit + 1})"
        for bit in range(n_bits)
    ]
    return expr(" + ".join(terms))


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Rank the points in each source's range globally (``slot``) and within the source (``block``).

    Points beyond the last range are skipped, so each source gets exactly its number of blocks. Both
    ranks have a closed form, so no sort is needed.
    """
    n_slots = sources.agg(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(n_slots.bit_length(), 1)
    points = (
        sources.filter("n_blocks > 0")
        .selectExpr(
            "source_no", "source", "first_point", "first_point + n_blocks AS end_point"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_point, end_point - 1, {_POINTS_PER_ROW})) AS start",
        )
        .repartition(shuffle_partitions(sources.sparkSession), "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_POINTS_PER_ROW}, end_point) - 1)) AS point",
        )
    )
    block = _count_earlier_points_below(
        "end_point", n_bits
    ) - _count_earlier_points_below("first_point", n_bits)
    slot = _count_earlier_points_below(str(n_slots), n_bits)
    return points.select(
        slot.alias("slot"), "source_no", "source", block.alias("block")
    )


def _split_into_blocks(
    planned_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's stream of shuffled epochs into blocks, up to its quota."""
    doc_epochs = (
        planned_docs.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("turn", random_hash(seed, "epoch", "row_key", "copy"))
    )
    doc_offsets = with_offset(
        doc_epochs,
        group=["source_no", "epoch"],
        cell=random_hash_bucket("turn", "source_rows"),
        order=["turn", "row_no"],
        weight=col("size"),
    )
    return (
        doc_offsets.selectExpr(
            "*",
            "epoch * source_size + offset AS start",
            "least(start + size, quota) AS stop",
        )
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
        )
        .selectExpr(
            "*",
            f"block * {block_words} AS block_start",
            "greatest(start, block_start) AS piece_start",
        )
        .selectExpr(
            "source_no",
            "block",
            "piece_start - block_start AS block_offset",
            "row_no",
            "row_key",
            "row_key.doc_id",
            "epoch",
            "piece_start - start AS first_word",
            f"least(stop, block_start + {block_words}) - piece_start AS n_words",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a training stream of ``total_share`` times the corpus word count from ``(doc_id, text, source)``.

    ``weights`` has ``(source, weight)`` rows. A source supplies at most ``max_epochs`` times its size, and
    any shortfall is redistributed to the others. Targets are met to the nearest word, so a source's last
    block may be short and one of its documents may be truncated. Words are delimited by ASCII whitespace.

    Null text has no words and is never sampled. Null is a valid source. Sources without a positive finite
    weight contribute nothing, and if a source has several weights the maximum is used. Duplicate rows and
    rows with null or duplicate ids count as separate documents. Other columns only affect the shuffle
    order, and empty input produces empty tables. Results are deterministic regardless of input partitioning.

    Text is read once and never shuffled. No task holds an entire source or all copies of a heavily
    duplicated row.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    doc_sizes = docs.select(row_key(docs), "source", word_count.alias("size"))
    copy_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    # Materialize the row numbers before use so that they stay stable if an executor is lost.
    numbered = materialize(
        explode_copies(copy_counts).withColumn("row_no", monotonically_increasing_id())
    )
    sources = _plan_sources(numbered, weights, total_share, max_epochs, block_words)
    planned = numbered.join(
        broadcast(sources.withColumnRenamed("source", "planned")),
        expr("source <=> planned"),
    )
    schedule = _build_schedule(sources)
    pieces = schedule.join(
        _split_into_blocks(planned, block_words, seed).hint("merge"),
        ["source_no", "block"],
    )
    words_taken = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    documents = planned.join(words_taken, "row_no", "left").selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "row_key",
    )
    return MixPlan(
        sources=sources.select("source", "weight", "source_size", "target", "n_blocks"),
        schedule=schedule.drop("source_no"),
        pieces=pieces.drop("source_no", "row_no"),
        documents=documents,
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` as many times as the plan samples it, rounding partial copies half up."""
    copy_counts = materialize(
        plan.documents.filter("taken > 0")
        .groupBy("row_key")
        .agg(expr("bigint(round(sum(taken) / max(size))) AS copies"))
        .filter("copies > 0")
    )
    return unpack_row(
        explode_copies(fetch_rows(docs, copy_counts.hint("merge"), pack_row()))
    )
