"""Detect and remove benchmark passages in training documents.

Texts are compared word by word: A to Z are lowercased, and a word is a run of ASCII letters, digits and
non-ASCII characters. The benchmark is indexed as suffix automata in shared storage, and documents are
scanned within their existing partitions, without a shuffle or a broadcast.
"""

import math
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from cropledger.execution import shuffle_partitions
from cropledger.llm.rows import pack_row, unpack_row
from cropledger.llm.suffix_automaton import SuffixAutomaton
from cropledger.llm.tasks import BATCH_BYTES, map_texts, utf8
from cropledger.llm.words import fold_ascii
from cropledger.storage.scratch import scratch_folder
from cropledger.storage.shared_files import create_file, create_empty_folder, open_file

ITEM_BYTES_PER_AUTOMATON = 768 << 10
_MATCH_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<start: bigint, stop: bigint>>",
    "clean_text": "binary",
}
_WORD = re.compile(rb"[^ ]+")


@dataclass
class _Matches:
    """Match results for one text, accumulated across automata."""

    n_words: int = 0
    longest: int = 0
    item_ids: set = field(default_factory=set)
    spans: list[tuple[int, int]] = field(default_factory=list)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word ranges from ``text``, preserving the bytes before and after each range."""
    boundary_indices = {i for start, stop in spans for i in (start, stop - 1)}
    offsets = {
        i: word.span()
        for i, word in enumerate(_WORD.finditer(fold_ascii(text)))
        if i in boundary_indices
    }
    bounds = [
        0,
        *(
            offset
            for start, stop in spans
            for offset in (offsets[start][0], offsets[stop - 1][1])
        ),
        len(text),
    ]
    return b"".join(text[start:stop] for start, stop in zip(bounds[0::2], bounds[1::2]))


class BenchmarkIndex:
    """A benchmark index sharded across suffix automata. Each task keeps one automaton in memory at a time."""

    def __init__(self, files: list[str]):
        self.files = files
        self._loaded: dict[str, SuffixAutomaton] = {}

    def _automaton(self, file: str) -> SuffixAutomaton:
        if file not in self._loaded:
            self._loaded.clear()
            with open_file(file) as stream:
                self._loaded[file] = pickle.load(stream)
        return self._loaded[file]

    def _match(self, texts: list[bytes]) -> list[_Matches]:
        results = [_Matches() for _ in texts]
        for file in self.files or [None]:
            for text, result in zip(texts, results):
                words = fold_ascii(text).split()
                spans, item_ids, longest_match = (
                    self._automaton(file).find(words) if file else ([], set(), 0)
                )
                result.n_words, result.longest = len(words), max(
                    result.longest, longest_match
                )
                result.spans = _merge_spans(result.spans + spans)
                result.item_ids |= item_ids - {None}
        return results

    def examine(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield each text's match results. Cleaned texts are rescanned, as removing a span can create new matches."""
        results = self._match(texts)
        cleaned: dict[int, bytes] = {}
        contaminated = {i: result for i, result in enumerate(results) if result.spans}
        while contaminated:
            cleaned |= {
                i: _remove_spans(cleaned.get(i, texts[i]), result.spans)
                for i, result in contaminated.items()
            }
            rescan_results = self._match([cleaned[i] for i in contaminated])
            contaminated = {
                i: result
                for i, result in zip(contaminated, rescan_results)
                if result.spans
            }
        for i, result in enumerate(results):
            n_hit = sum(stop - start for start, stop in result.spans)
            yield result.n_words, n_hit, result.longest, sorted(
                result.item_ids
            ), result.spans, cleaned.get(i)


def index_benchmark(
    benchmark: DataFrame, *, window_words: int = 10, item_coverage: float = 1.0
) -> BenchmarkIndex:
    """Build suffix automata from ``(item_id, text)`` rows on the executors.

    A match must span at least ``window_words`` words or cover ``item_coverage`` of an item; by default,
    shorter items must match in full. A benchmark too large for one automaton is sharded across several,
    each of which costs one pass over every batch of documents.

    Items whose text is null or has no words match nothing. Rows that share an ID are reported as one item.
    Items with a null ID still match but are omitted from ``item_ids``. Other columns are ignored.
    """
    spark = benchmark.sparkSession
    items_df = benchmark.select(
        col("item_id").cast("string"), utf8("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    folder = create_empty_folder(spark, scratch_folder(spark, "automata"))

    def write_automaton(shard: pa.Table) -> pa.Table:
        words = (fold_ascii(text).split() for text in shard["text"].to_pylist())
        automaton = SuffixAutomaton(
            zip(shard["item_id"].to_pylist(), words), window_words, item_coverage
        )
        file = f"{folder}/part-{shard['part'][0].as_py():06d}"
        with create_file(file) as stream:
            stream.write(cloudpickle.dumps(automaton))
        return pa.table({"file": [file]})

    n_shards = math.ceil(total_bytes / ITEM_BYTES_PER_AUTOMATON)
    sharded_df = items_df.withColumn(
        "part", pmod(xxhash64("item_id", "text"), lit(n_shards))
    )
    grouped = sharded_df.repartition(
        min(n_shards, shuffle_partitions(spark)), "part"
    ).groupBy("part")
    return BenchmarkIndex(
        sorted(
            row.file
            for row in grouped.applyInArrow(write_automaton, "file string").collect()
        )
    )


def _scan_documents(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_COLUMN_TYPES.items()
    )
    matches_col = map_texts("text", index.examine, result_schema, BATCH_BYTES)
    scanned_df = docs.select(pack_row(), matches_col.alias("found")).select(
        "row", "found.*"
    )
    return scanned_df.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), col("row.text"))
    )


def find_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Add columns describing the overlap between each row's ``text`` and the benchmark.

    ``n_words`` is the word count, ``n_hit`` the number of matched words, and ``spans`` their zero-based
    word ranges. ``longest_match`` is the most consecutive words matched from one item, ``item_ids`` lists
    the matched items, sorted as strings, and ``clean_text`` is the text with all matches removed.

    Null or empty texts have no words and are left unchanged. Rows are processed independently, so
    duplicates and null IDs are kept. Existing columns with the added names are replaced. An empty
    benchmark produces no matches.
    """
    return unpack_row(_scan_documents(docs, index), *_MATCH_COLUMN_TYPES)


def decontaminate(
    docs: DataFrame,
    index: BenchmarkIndex,
    *,
    max_hit_share: float = 0.5,
    length_column: str | None = None,
) -> DataFrame:
    """Remove benchmark matches from ``text`` and drop rows whose matched word fraction exceeds ``max_hit_share``.

    For modified texts, ``length_column`` is set to the new character count. Rows without a match pass
    through unchanged, regardless of their contents.
    """
    filtered_df = _scan_documents(docs, index).filter(
        col("n_hit") <= col("n_words") * max_hit_share
    )
    row = col("row").withField("text", col("clean_text"))
    if length_column:
        length = when(col("n_hit") > 0, F.length("clean_text")).otherwise(
            col("row")[length_column]
        )
        row = row.withField(length_column, length)
    return unpack_row(filtered_df.select(row.alias("row")))
