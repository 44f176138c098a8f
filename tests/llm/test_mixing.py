"""Test source mixing against a sequentially computed reference schedule."""

import bisect
import itertools
from collections import Counter, defaultdict

import pytest

from cropledger.llm.mixing import mix_sources, apply_mix, repeating_weights
from cropledger.llm.queries import reference_sql, source_mix
from tests.llm.support import (
    assert_native_plan,
    documents,
    max_partition_share,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import DuckDbReference, assert_same_rows

BLOCK_WORDS = 16
ROWS = [
    (i, random_text(i, 1 + i % 40), "en", "abbbbbbbbbbbcccccccd"[i % 20])
    for i in range(400)
]


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS)
    return mix_sources(
        docs, repeating_weights(docs, (5, 2, 1)), block_words=BLOCK_WORDS
    )


def assert_meets_targets(rows: list) -> None:
    sampled_by_source = Counter()
    for row in rows:
        sampled_by_source[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    assert all(abs(sampled_by_source[row.source] - row.target) <= 0.5 for row in rows)


def test_sample_meets_reference_sql_targets_with_native_plan(spark, sample_dir):
    result = source_mix(spark, sample_dir)
    assert_native_plan(result)
    DuckDbReference(sample_dir).assert_matches(
        result.drop("taken", "source"), reference_sql("source_targets")
    )
    assert_meets_targets(result.collect())


def test_schedule_maps_van_der_corput_points_through_cumulative_shares(mix):
    names, block_counts = zip(
        *mix.sources.orderBy("source").select("source", "n_blocks").collect()
    )
    end_offsets = list(itertools.accumulate(block_counts))
    num_bits = end_offsets[-1].bit_length()
    points = [int(f"{index:0{num_bits}b}"[::-1], 2) for index in range(1 << num_bits)]
    expected, scheduled = [], Counter()
    for slot, point in enumerate(point for point in points if point < end_offsets[-1]):
        source = names[bisect.bisect_right(end_offsets, point)]
        expected.append((slot, source, scheduled[source]))
        scheduled[source] += 1
        assert all(
            abs(scheduled[name] - (slot + 1) * count / end_offsets[-1]) < 4
            for name, count in zip(names, block_counts)
        )
    assert_same_rows(mix.schedule, expected)


def test_packs_fixed_size_blocks_using_each_word_once_per_epoch(mix):
    block_sizes = Counter()
    words_consumed = Counter()
    doc_order = defaultdict(list)
    for chunk in mix.pieces.orderBy("slot", "block_offset").collect():
        assert (chunk.block_offset, chunk.first_word) == (
            block_sizes[chunk.slot],
            words_consumed[chunk.doc_id, chunk.epoch],
        )
        block_sizes[chunk.slot] += chunk.n_words
        words_consumed[chunk.doc_id, chunk.epoch] += chunk.n_words
        if chunk.source == "a" and chunk.first_word == 0:
            doc_order[chunk.epoch].append(chunk.doc_id)
    assert list(block_sizes) == list(range(mix.schedule.count()))
    assert sum(num_words != BLOCK_WORDS for num_words in block_sizes.values()) <= 4
    assert (
        sum(
            num_words != 1 + doc_id % 40
            for (doc_id, _), num_words in words_consumed.items()
        )
        <= 4
    )
    assert sorted(doc_order[0]) == sorted(doc_order[2]) != doc_order[0] != doc_order[2]


def test_mix_is_independent_of_input_order_and_partitioning(spark, mix):
    docs = documents(spark, ROWS[::-1]).repartition(7)
    rerun = mix_sources(
        docs, repeating_weights(docs, (5, 2, 1)), block_words=BLOCK_WORDS
    )
    assert_same_rows(rerun.pieces, mix.pieces)


def test_handles_undersized_source_and_invalid_weights(spark):
    sizes = {"small": 2, "mid": 28, "large": 60, "unlisted": 5, "negative": 5}
    docs = documents(
        spark,
        [
            (i, "w " * size, "en", source)
            for i, (source, size) in enumerate(sizes.items())
        ],
    )
    weights = [
        ("small", 5.0),
        ("mid", 3.0),
        ("mid", 1.0),
        ("large", 1.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    mix = mix_sources(
        docs,
        spark.createDataFrame(weights, "source string, weight double"),
        total_share=0.9,
    )
    expected = [
        ("small", 6.0, 6),
        ("mid", 63.0, 63),
        ("large", 21.0, 21),
        ("unlisted", 0.0, 0),
        ("negative", 0.0, 0),
    ]
    assert_same_rows(mix.documents.select("source", "target", "taken"), expected)
    assert Counter(row.source for row in apply_mix(docs, mix).collect()) == {
        "small": 3,
        "mid": 2,
    }


def test_duplicate_rows_are_interleaved_with_other_rows(spark):
    docs = documents(spark, [(0, "w")] * 600 + [(i, "w") for i in range(1, 601)])
    chunks = mix_sources(docs, repeating_weights(docs, (1,))).pieces.orderBy(
        "slot", "block_offset"
    )
    doc_ids = [chunk.doc_id for chunk in chunks.collect()]
    assert sorted(doc_ids) == [0] * 600 + list(range(1, 601))
    assert max(len(list(run)) for _, run in itertools.groupby(doc_ids)) < 30


@pytest.mark.usefixtures("unmerged_partitions")
def test_heavily_duplicated_row_does_not_skew_partitions(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id < 20001, 7, id) AS doc_id", "'w w' AS text", "'web' AS source"
    )
    mixed = apply_mix(docs, mix_sources(docs, repeating_weights(docs, (1,))))
    assert max_partition_share(mixed) < 0.3
    assert Counter(mixed.collect()) == Counter(docs.collect())


def test_handles_edge_case_rows(spark, tmp_path):
    base_docs = documents(spark, edge_case_rows() + ROWS[:40])
    base_docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = with_clashing_columns(base_docs)
    mix = mix_sources(docs, repeating_weights(docs, (5, 2, 1)))
    targets = mix.documents.select("doc_id", "size", "source_size", "target")
    DuckDbReference(tmp_path).assert_matches(targets, reference_sql("source_targets"))
    assert_meets_targets(mix.documents.collect())
    mixed = apply_mix(docs, mix)
    assert mixed.columns == docs.columns
    counts = Counter(row.text for row in mixed.collect())
    assert (
        counts[random_text("twice", 30)],
        counts[random_text("no id", 30)],
        counts[None],
        counts[""],
    ) == (6, 3, 0, 0)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_empty_schedule(spark, rows):
    docs = documents(spark, rows)
    mix = mix_sources(docs, repeating_weights(docs, (5, 2, 1)))
    assert mix.schedule.isEmpty()
    assert mix.documents.select("target", "taken").collect() == [(0.0, 0)] * len(rows)
