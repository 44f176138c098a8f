"""Find near-duplicate documents with a self-join on the Jaccard similarity of their word shingles.

1. Texts with identical shingles are deduplicated into one *set*, so copies need no comparisons.
2. Sets that match on a band of their MinHash signatures share an LSH *bucket* and become candidates.
3. Candidates are packed into *blocks* of bounded size, colocating sets from the same bucket. Two blocks
   that share a bucket form a *tile*, as does each block with itself. Each pair belongs to exactly one tile
   and is represented as an entry in that tile's matrix, never as a row.
4. Each tile compares signatures incrementally and prunes a pair once it is unlikely to reach the threshold.
5. Text is sent only to tiles with remaining pairs, which are verified exactly. Each tile emits link counts
   and a spanning forest, and the connected components of the forests are the duplicate clusters.

Counting every link among n distinct near duplicates takes O(n^2) work. That work is distributed over
equal-sized tiles, so rows and memory per task stay bounded.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    xxhash64,
)

from cropledger.execution import shuffle_partitions
from cropledger.llm.minhash import (
    SIGNATURE_TYPE,
    MinHashFilter,
    min_component_ids,
    shingle_sets,
    similar_pairs,
)
from cropledger.llm.rows import fetch_rows, pack_row, row_key, unpack_row
from cropledger.llm.tasks import arrow_schema, map_texts, batch_arrow_texts, utf8
from cropledger.operators.graph import connected_components
from cropledger.storage.scratch import materialize

BLOCK_BYTES = 6 << 20
BLOCK_SETS = 3072
MAX_SALTED_BUCKETS = 100_000
SETS_PER_SALT = 64
_MIN_SALTS = 4
_PRUNED_PAIRS_SCHEMA = (
    "block bigint, partner bigint, set_ids array<bigint>, pairs binary"
)
_LINKS_SCHEMA = "set_id bigint, root bigint, n_links bigint"


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``jaccard_join``.

    - ``documents``: one row per input row, with its ``doc_id``; ``class_id``, the minimum id in its cluster;
      ``n_links``, the number of other rows whose similarity to it meets the threshold; and ``class_size``.
    - ``representatives``: the ``row_key`` of the first document in each cluster.
    """

    documents: DataFrame
    representatives: DataFrame


def _compute_sketches(
    docs: DataFrame, minhash: MinHashFilter, shingle_words: int
) -> DataFrame:
    def sketch_batch(texts: list[bytes]) -> Iterator[tuple]:
        for text, shingles in zip(texts, shingle_sets(texts, shingle_words)):
            yield hashlib.blake2b(shingles, digest_size=16).digest(), minhash.signature(
                shingles
            ), len(text)

    sketch_col = map_texts(
        "text", sketch_batch, "fingerprint binary, signature binary, text_bytes bigint"
    )
    return docs.select(row_key(docs), sketch_col.alias("sketch")).select(
        "row_key", "sketch.*"
    )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set. ``set_id`` is stable only after the result is materialized."""
    return (
        sketches.groupBy("fingerprint")
        .agg(
            F.min(struct("row_key", "text_bytes", "signature")).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            monotonically_increasing_id().alias("set_id"),
            "fingerprint",
            "copies",
            "first.*",
        )
    )


def _assign_lsh_buckets(sets: DataFrame, minhash: MinHashFilter) -> DataFrame:
    width = minhash.band_hashes * SIGNATURE_TYPE.itemsize
    keys = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(minhash.bands)
    ]
    return sets.select("set_id", explode(array(*keys)).alias("bucket"))


def _find_candidates(sets: DataFrame, minhash: MinHashFilter) -> DataFrame:
    """Return the sets that share ``buckets``, each with an ``anchor``: a set representing its largest bucket.

    Skewed buckets are detected by sampling and then salted. The sample only affects how work is
    distributed, never which pairs are found.
    """
    skewed_buckets = (
        _assign_lsh_buckets(sets.sample(1 / SETS_PER_SALT, seed=0), minhash)
        .groupBy("bucket")
        .agg(count("*").alias("salts"), F.min("set_id").alias("sampled_first"))
        .filter(col("salts") >= _MIN_SALTS)
        .orderBy(desc("salts"), "bucket")
        .limit(MAX_SALTED_BUCKETS)
    )
    salted_window = Window.partitionBy("bucket", pmod(xxhash64("set_id"), col("salts")))
    bucket_members = (
        _assign_lsh_buckets(sets, minhash)
        .join(broadcast(skewed_buckets), "bucket", "left")
        .withColumn(
            "mates",
            coalesce(col("salts") * SETS_PER_SALT, count("*").over(salted_window)),
        )
        .withColumn(
            "first", coalesce(col("sampled_first"), F.min("set_id").over(salted_window))
        )
    )
    return (
        bucket_members.filter("mates > 1")
        .groupBy("set_id")
        .agg(
            expr("min_by(first, struct(-mates, first)) AS anchor"),
            collect_list("bucket").alias("buckets"),
        )
    )


def _with_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add aggregates per ``key``, materialized first because Spark can't split skewed keys in an aggregate join."""
    return df.join(materialize(df.groupBy(key).agg(*aggregates)), key)


def _assign_blocks(sets: DataFrame, minhash: MinHashFilter) -> DataFrame:
    """Assign each candidate a ``block``, hash-partitioning each anchor's sets into as many blocks as needed."""
    candidates = materialize(
        sets.drop("fingerprint").join(_find_candidates(sets, minhash), "set_id")
    )
    block_fraction = col("text_bytes") / BLOCK_BYTES + 1 / BLOCK_SETS
    with_block_counts = _with_totals(
        candidates, "anchor", ceil(F.sum(block_fraction)).alias("slices")
    )
    block = xxhash64("anchor", pmod(xxhash64("set_id"), col("slices")))
    return materialize(
        with_block_counts.withColumn("block", block).drop("anchor", "slices")
    )


def _signature_sides(candidates: DataFrame) -> DataFrame:
    """For each ``block`` and ``partner``, return the ids and signatures of sets sharing a bucket with the partner."""
    blocks = candidates.groupBy("block").agg(
        collect_list(struct("set_id", "signature", "buckets")).alias("members")
    )
    shared_buckets = (
        blocks.selectExpr(
            "block", "explode(array_distinct(flatten(members.buckets))) AS bucket"
        )
        .groupBy("bucket")
        .agg(collect_list("block").alias("blocks"))
        .filter("size(blocks) > 1")
        .select(
            explode("blocks").alias("block"), struct("bucket", "blocks").alias("bridge")
        )
        .groupBy("block")
        .agg(collect_list("bridge").alias("bridges"))
    )
    partners = "array_union(array(block), coalesce(flatten(bridges.blocks), array()))"
    side = "struct(other AS partner, filter(bridges, bridge -> array_contains(bridge.blocks, other)).bucket AS shared)"
    matching_members = "filter(members, member -> partner = block OR arrays_overlap(member.buckets, shared))"
    return (
        blocks.join(shared_buckets.hint("merge"), "block", "left")
        .selectExpr(
            "block", "members", f"inline(transform({partners}, other -> {side}))"
        )
        .filter("partner != block OR size(members) > 1")
        .withColumn("members", expr(matching_members))
        .selectExpr(
            "block",
            "partner",
            "members.set_id AS set_ids",
            "members.signature AS signatures",
        )
    )


def _map_tiles(
    sides: DataFrame, func: Callable[[pa.Table], list], schema_ddl: str
) -> DataFrame:
    """Group the one or two sides of each tile, sort them by block and apply ``func``."""
    schema = arrow_schema(schema_ddl)

    def process_tile(tile: pa.Table) -> pa.Table:
        return pa.table(func(tile.sort_by("block")), schema=schema)

    keyed_sides = sides.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    repartitioned = keyed_sides.repartition(
        shuffle_partitions(sides.sparkSession), "low", "high"
    )
    return repartitioned.groupBy("low", "high").applyInArrow(process_tile, schema_ddl)


def _prune_tile(tile: pa.Table, minhash: MinHashFilter) -> list:
    """Return each side's sets that remain in a candidate pair. The first side stores the pairs as a bitmap."""
    ids = [side.values.to_numpy() for side in tile["set_ids"]]
    left, *right = tile["signatures"].to_pylist()
    pairs = minhash.promising_pairs(left, right[0] if right else None)
    if not pairs.any():
        return [[], [], [], []]
    row_mask, column_mask = pairs.any(axis=1), pairs.any(axis=0)
    if not right:
        row_mask = column_mask = row_mask | column_mask
    bitmap = np.packbits(pairs[row_mask].compress(column_mask, axis=1)).tobytes()
    remaining_ids = [side[mask] for side, mask in zip(ids, (row_mask, column_mask))]
    return [tile["block"], tile["partner"], remaining_ids, [bitmap, None][: len(ids)]]


def _text_sides(
    docs: DataFrame, candidates: DataFrame, pruned_sides: DataFrame
) -> DataFrame:
    """Join the tile sides that remain after pruning to the ``texts`` and ``copies`` of their sets."""
    texts = fetch_rows(
        docs,
        candidates.select("row_key", "block", "set_id", "copies"),
        utf8("text").alias("text"),
    )
    blocks = texts.groupBy("block").agg(
        map_from_entries(
            collect_list(struct("set_id", struct("text", "copies")))
        ).alias("members")
    )
    sides = pruned_sides.join(blocks.hint("merge"), "block").withColumn(
        "members", expr("transform(set_ids, set_id -> members[set_id])")
    )
    return sides.selectExpr(
        "block",
        "partner",
        "set_ids",
        "pairs",
        "members.text AS texts",
        "members.copies AS copies",
    )


def _verify_tile(tile: pa.Table, shingle_words: int, threshold: float) -> list:
    """Verify a tile's pairs and return each linked set's id, minimum connected set id and linked document count."""
    ids, copies = (
        [side.values.to_numpy() for side in tile[name]]
        for name in ("set_ids", "copies")
    )
    shingles = [
        [
            shingle_set
            for batch in batch_arrow_texts(side.values)
            for shingle_set in shingle_sets(batch, shingle_words)
        ]
        for side in tile["texts"]
    ]
    bitmap = np.frombuffer(tile["pairs"][0].as_py(), np.uint8)
    pairs = (
        np.unpackbits(bitmap, count=len(ids[0]) * len(ids[-1]))
        .view(bool)
        .reshape(len(ids[0]), -1)
    )
    links = similar_pairs(shingles[0], shingles[-1], pairs, threshold)
    if len(ids) == 1:
        links = links | links.T
        link_counts = [np.einsum("ij,j->i", links, copies[0])]
        np.fill_diagonal(links, link_counts[0] > 0)
    else:
        link_counts = [
            np.einsum("ij,j->i", links, copies[1]),
            np.einsum("ij,i->j", links, copies[0]),
        ]
    roots = min_component_ids(links, ids[0], ids[-1])[: len(ids)]
    is_linked = np.concatenate(link_counts) > 0
    return [np.concatenate(arrays)[is_linked] for arrays in (ids, roots, link_counts)]


def _cluster_linked_sets(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked set's linked document count and its cluster's representative (``leader``) and size."""
    components = connected_components(
        links.selectExpr("set_id AS a", "root AS b")
    ).withColumnRenamed("node", "set_id")
    members = materialize(
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(candidates.select("set_id", "row_key", "copies"), "set_id")
        .join(components, "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
    )
    clustered = _with_totals(
        members,
        "root",
        F.min("row_key").alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    return clustered.select("set_id", "n_links", "leader", "class_size")


def jaccard_join(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tolerance: float = 1e-7,
    seed: int = 0,
) -> NearDuplicates:
    """Link ``(doc_id, text)`` rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Case and punctuation are ignored. Every link is verified against the full sets of 64-bit shingle hashes.
    A pair is pruned when its posterior probability of reaching the threshold falls below ``tolerance``.
    With the defaults, the false negative rate is about four in a million for pairs exactly at the threshold,
    and far lower for more similar pairs. The number of links per document is not capped.

    A text with fewer than ``shingle_words`` words is a single shingle. A text without words links only to
    identical texts, with null treated as empty. Duplicate rows link to each other, and each produces an
    output row. Null ids sort last, so ``class_id`` is null only if every id in the cluster is null. Other
    columns only break ties between equal ids, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    minhash = MinHashFilter(threshold, tolerance, seed)
    sketches = materialize(_compute_sketches(docs, minhash, shingle_words))
    sets = materialize(_distinct_shingle_sets(sketches))
    candidates = _assign_blocks(sets, minhash)
    pruned = _map_tiles(
        _signature_sides(candidates),
        lambda tile: _prune_tile(tile, minhash),
        _PRUNED_PAIRS_SCHEMA,
    )
    sides = _text_sides(docs, candidates, materialize(pruned))
    links = materialize(
        _map_tiles(
            sides,
            lambda tile: _verify_tile(tile, shingle_words, threshold),
            _LINKS_SCHEMA,
        )
    )

    clustered = sets.join(
        _cluster_linked_sets(candidates, links), "set_id", "left"
    ).selectExpr(
        "fingerprint",
        "row_key AS first_row",
        "coalesce(leader, row_key) AS leader",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(class_size, copies) AS class_size",
    )
    return NearDuplicates(
        documents=sketches.join(clustered, "fingerprint").selectExpr(
            "row_key.doc_id", "leader.doc_id AS class_id", "n_links", "class_size"
        ),
        representatives=clustered.filter("first_row = leader").selectExpr(
            "leader AS row_key"
        ),
    )


def keep_representatives(docs: DataFrame, duplicates: NearDuplicates) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one copy of the row with the minimum ``doc_id`` in each cluster."""
    return unpack_row(fetch_rows(docs, duplicates.representatives, pack_row()))
