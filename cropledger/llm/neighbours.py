"""Approximate nearest neighbour search by inner product, using cross-polytope LSH tables.

The index is a folder of bounded-size shards, each with its own vectors and hash tables. Vectors are
hash-partitioned by id, so a skewed bucket is spread across all shards. Each task searches a group of shards
for a block of queries and keeps only the top-k results: candidates never become rows and are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cropledger.execution import shuffle_partitions
from cropledger.llm.cross_polytope import CrossPolytopeHash, QuerySearch, Shard
from cropledger.storage.scratch import materialize, scratch_folder
from cropledger.storage.shared_files import create_file, create_empty_folder, open_file

SHARD_CELLS = 1 << 21
SHARDS_PER_TASK = 64
QUERY_BLOCK_CELLS = 1 << 15


@dataclass(frozen=True)
class VectorIndex:
    """A sharded LSH index. ``runs`` has one row per group of shards (``run``), listing their ``files``."""

    family: CrossPolytopeHash
    runs: DataFrame
    n_runs: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, nonzero vector. Spark orders NaN above infinity, so it is rejected too."""
    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_padded_matrix(embeddings: pa.ChunkedArray, min_dimensions: int) -> np.ndarray:
    """Return a matrix with one vector per row, zero-padded to at least ``min_dimensions`` columns."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(min_dimensions, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def build_index(
    vectors: DataFrame, folder: str | None = None, *, tables: int = 32, seed: int = 0
) -> VectorIndex:
    """Index ``(vec_id, embedding)`` rows in ``tables`` hash tables, written to an empty or scratch folder.

    No training is needed. A row is skipped if its id is null or its vector is null, is all zeros, or contains
    a null or non-finite value. For duplicate ids, the lexicographically largest vector is kept. Shorter
    vectors are zero-padded, and other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    folder = create_empty_folder(spark, folder or scratch_folder(spark, "vector-index"))
    n_vectors, dimensions = valid_vectors.agg(
        count("*"), F.max(size("embedding"))
    ).first()
    family = CrossPolytopeHash(dimensions or 1, tables, seed)
    n_shards = max(1, math.ceil(n_vectors * family.width / SHARD_CELLS))

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = Shard.build(
            rows["vec_id"].to_numpy(),
            _to_padded_matrix(rows["embedding"], family.dimensions),
            family,
        )
        path = f"{folder}/shard-{rows['shard'][0].as_py():08d}.npz"
        with create_file(path) as stream:
            np.savez(stream, **vars(shard))
        return pa.table({"shard": rows["shard"][:1], "file": [path]})

    sharded = _deduplicate_by_id(valid_vectors).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards))
    )
    shard_files = sharded.groupBy("shard").applyInArrow(
        write_shard, "shard bigint, file string"
    )
    run = expr(f"shard div {SHARDS_PER_TASK} AS run")
    runs = materialize(
        shard_files.groupBy(run).agg(sort_array(collect_list("file")).alias("files"))
    )
    return VectorIndex(family, runs, math.ceil(n_shards / SHARDS_PER_TASK))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    exclude_own_id: bool = True,
) -> DataFrame:
    """Find the approximate top ``k`` indexed vectors by inner product for each ``(vec_id, embedding)`` query.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties go to
    the smaller id. Each true neighbour is found with a probability of about ``recall`` or higher, regardless
    of the data: hard queries probe more buckets, and bucket sizes are not capped. A ``recall`` of 1 probes
    every bucket.

    Queries are filtered and deduplicated as in ``build_index``. If there are fewer than ``k`` candidates,
    all are returned.
    """
    family = index.family
    probe_plan = index.family.probe_plan(recall)
    valid_queries = _filter_valid_vectors(queries)
    n_blocks = max(
        1, math.ceil(valid_queries.count() / max(64, QUERY_BLOCK_CELLS // family.width))
    )

    def search_shards(task: pa.Table) -> pa.Table:
        block = pa.Table.from_struct_array(task["queries"][0].values)
        vectors = _to_padded_matrix(block["embedding"], family.dimensions).astype(float)
        query_args = zip(
            block["vec_id"].to_pylist(),
            vectors[:, : family.dimensions],
            *family.vertex_orders(vectors),
        )
        searches = [QuerySearch(*args, k) for args in query_args]
        for path in task["files"][0].as_py():
            with open_file(path) as stream:
                shard = Shard(**np.load(stream))
            for search in searches:
                search.visit(shard, family, probe_plan, exclude_own_id)
        return pa.table(
            {
                "query_id": np.concatenate(
                    [np.full(len(search.ids), search.query_id) for search in searches]
                ),
                "vec_id": np.concatenate([search.ids for search in searches]),
                "score": np.concatenate([search.scores for search in searches]),
            }
        )

    tasks = (
        _deduplicate_by_id(valid_queries)
        .groupBy(pmod(xxhash64("vec_id"), lit(n_blocks)).alias("block"))
        .agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
        .withColumn("run", expr(f"explode(sequence(0L, {index.n_runs - 1}L))"))
        .join(index.runs, "run")
        .repartition(shuffle_partitions(queries.sparkSession), "block", "run")
    )
    matches = tasks.groupBy("block", "run").applyInArrow(
        search_shards, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
