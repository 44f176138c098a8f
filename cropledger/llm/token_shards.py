"""Token ids stored as wavelet matrix shards, which support decoding, counting and search without an index.

A folder contains the shard files and a ``manifest`` Parquet table with each shard's start offset in the
corpus-wide token stream. Each shard stores its own document metadata.
"""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)

from cropledger.execution import shuffle_partitions
from cropledger.llm.encoding import TextEncoder
from cropledger.llm.tasks import (
    arrow_schema,
    limit_arrow_batch_size,
    share,
    batch_arrow_texts,
    utf8,
)
from cropledger.llm.wavelet import WaveletMatrix, write_matrix
from cropledger.operators.running import with_offset
from cropledger.storage import files
from cropledger.storage.scratch import materialize
from cropledger.storage.shared_files import create_file, create_empty_folder, open_file

_MANIFEST_SCHEMA = (
    "file string, task int, part int, n_documents bigint, n_tokens bigint"
)
_READ_AHEAD_BYTES = 64 << 10
_TEXT_BYTES_PER_BATCH = 4 << 20


def _fill_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[list, list[int], np.ndarray]]:
    """Yield ``(doc_ids, doc_ends, tokens)`` per shard, adding whole documents until it reaches ``shard_tokens``."""
    end_token = np.uint32(end_id).tobytes()
    doc_ids, doc_ends, tokens = [], [], bytearray()
    for batch in batches:
        encoded = (
            ids
            for texts in batch_arrow_texts(batch["text"], _TEXT_BYTES_PER_BATCH)
            for ids in encoder.encode(texts)
        )
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            tokens += ids + end_token
            doc_ids.append(doc_id)
            doc_ends.append(len(tokens) // len(end_token))
            if doc_ends[-1] >= shard_tokens:
                yield doc_ids, doc_ends, np.frombuffer(tokens, np.uint32)
                doc_ids, doc_ends, tokens = [], [], bytearray()
    if doc_ids:
        yield doc_ids, doc_ends, np.frombuffer(tokens, np.uint32)


class TokenShards:
    """Reader for a folder of token shards. Positions are zero-based and corpus-wide."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")

    def _over(
        self,
        shards: DataFrame,
        shard_fn: Callable[[WaveletMatrix, int], list],
        schema_ddl: str,
    ) -> DataFrame:
        """Build output columns by applying ``shard_fn`` to each shard and its start position, one shard at a time."""
        folder = self.folder
        schema = arrow_schema(schema_ddl)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (shard for batch in batches for shard in batch.to_pylist()):
                with open_file(
                    f"{folder}/{shard['file']}", _READ_AHEAD_BYTES
                ) as stream:
                    yield pa.record_batch(
                        shard_fn(WaveletMatrix(stream), shard["first_token"]),
                        schema=schema,
                    )

        partitioned = shards.select("file", "first_token").repartition(
            shuffle_partitions(shards.sparkSession), "file"
        )
        return partitioned.mapInArrow(process_partition, schema_ddl)

    def map_documents(
        self, doc_fn: Callable[[np.ndarray], object], column_ddl: str
    ) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``doc_fn(ids)`` as ``column_ddl`` (``"name type"``) per document."""

        def map_shard(matrix: WaveletMatrix, first_token: int) -> list:
            doc_ends = matrix.footer["doc_ends"]
            lengths = np.diff(doc_ends, prepend=0)
            doc_ids = pa.array(matrix.footer["doc_ids"], mask=matrix.footer["lacks_id"])
            results = [doc_fn(ids) for ids in np.split(matrix.decode(), doc_ends[:-1])]
            return [doc_ids, first_token + doc_ends - lengths, lengths, results]

        return self._over(
            self.manifest,
            map_shard,
            f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}",
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and token ``ids`` for each document."""
        return self.map_documents(lambda ids: ids.astype(np.int32), "ids array<int>")

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``(position, token_id)`` for the range ``[start, stop)``, reading only the overlapping shards."""

        def slice_shard(matrix: WaveletMatrix, first_token: int) -> list:
            positions = np.arange(
                max(start - first_token, 0), min(stop - first_token, matrix.length)
            )
            return [first_token + positions, matrix.access(positions).astype(np.int32)]

        shards = self.manifest.filter(
            (col("first_token") < stop) & (expr("first_token + n_tokens") > start)
        )
        return self._over(shards, slice_shard, "position bigint, token_id int")

    def count_tokens(self, token_ids: Iterable[int]) -> DataFrame:
        """Return ``(token_id, occurrences)`` for the given ids, using two rank queries per bit plane and shard."""
        distinct_ids = sorted(set(token_ids))

        def count_in_shard(matrix: WaveletMatrix, _: int) -> list:
            return [distinct_ids, [matrix.count(token_id) for token_id in distinct_ids]]

        counts = self._over(
            self.manifest, count_in_shard, "token_id int, occurrences bigint"
        )
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def find_token(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of every occurrence of a token."""

        def search_shard(matrix: WaveletMatrix, first_token: int) -> list:
            positions = matrix.occurrences(token_id)
            doc_ends = matrix.footer["doc_ends"]
            doc_indices = np.searchsorted(doc_ends, positions, side="right")
            doc_ids = pa.array(
                matrix.footer["doc_ids"][doc_indices],
                mask=matrix.footer["lacks_id"][doc_indices],
            )
            return [
                first_token + positions,
                doc_ids,
                positions - np.append(0, doc_ends)[doc_indices],
            ]

        return self._over(
            self.manifest, search_shard, "position bigint, doc_id bigint, offset bigint"
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Tokenize each ``text``, append ``end_id``, and write the tokens in ``doc_id`` order to the empty ``folder``.

    ``tokenizer_file`` is in the ``tokenizers`` library format and only needs to exist on the driver.
    A shard is closed once it reaches ``shard_tokens``. Documents are never split, regardless of length.

    A null or empty text produces only ``end_id``. Null ids sort last. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces no shards.
    Texts are range-partitioned by id in a single shuffle, with hot keys split across partitions.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    folder = create_empty_folder(spark, folder)
    encoder = share(
        spark, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    schema = arrow_schema(_MANIFEST_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for part, (doc_ids, doc_ends, tokens) in enumerate(
            _fill_shards(batches, encoder.value, end_id, shard_tokens)
        ):
            file_name = f"shard-{partition_id:06d}-{part:04d}.wavelet"
            with create_file(f"{folder}/{file_name}") as stream:
                write_matrix(
                    stream,
                    tokens,
                    doc_ids=np.array([doc_id or 0 for doc_id in doc_ids], np.int64),
                    lacks_id=np.array([doc_id is None for doc_id in doc_ids]),
                    doc_ends=np.array(doc_ends, np.int64),
                )
            yield pa.record_batch(
                [[file_name], [partition_id], [part], [len(doc_ends)], [len(tokens)]],
                schema=schema,
            )

    texts = docs.select(col("doc_id").cast("bigint"), utf8("text").alias("text"))
    # Identical rows can go in any order. Breaking ties by source partition spreads them across ranges to avoid skew.
    with_tiebreakers = texts.withColumns(
        {"content": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_texts = with_tiebreakers.orderBy(
        asc_nulls_last("doc_id"), "content", "origin"
    )
    shard_stats = materialize(
        sorted_texts.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    bucket = expr("task div 1024")
    n_tokens = col("n_tokens")
    manifest = with_offset(
        shard_stats, group=[], cell=bucket, order=["task", "part"], weight=n_tokens
    )
    manifest.selectExpr(
        "file", "offset AS first_token", "n_tokens", "n_documents"
    ).write.parquet(f"{folder}/manifest")
    return TokenShards(spark, folder)
