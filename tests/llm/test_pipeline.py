"""Test the pipeline on a synthetic corpus seeded with toxic, duplicate and contaminated documents."""

from collections import Counter

import pytest

import corpus_pipeline
from cropledger.storage.scratch import materialize
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

BENCHMARK_ITEM = random_text("item", 25)
CLEAN_DOCS = [
    (i, random_text(i, 80), "en", ("web", "news", "books")[i % 3]) for i in range(150)
]
TOXIC_DOCS = [(i, f"{random_text(i, 80)} grumbwit") for i in range(200, 260)]
DUPLICATE_DOCS = [(300, CLEAN_DOCS[0][1]), (301, CLEAN_DOCS[1][1] + " more")]
CONTAMINATED_DOCS = [
    (400, f"{random_text(400, 80)}. {BENCHMARK_ITEM}."),
    (401, BENCHMARK_ITEM),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 0) for row in CLEAN_DOCS[:100]] + [
        (row[0], 1) for row in TOXIC_DOCS[:40]
    ]
    documents(
        spark, CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    ).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs = with_clashing_columns(
        documents(
            spark,
            CLEAN_DOCS
            + TOXIC_DOCS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS
            + edge_case_rows(),
        )
    )
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, _ = (
        Counter(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    assert raw - non_toxic == Counter(TOXIC_DOCS)
    assert non_toxic - deduplicated == Counter(
        [*DUPLICATE_DOCS, (9002, ""), (None, None), (9005, random_text("twice", 30))]
    )
    assert (deduplicated - decontaminated, decontaminated - deduplicated) == (
        Counter(CONTAMINATED_DOCS),
        Counter([(400, f"{random_text(400, 80)}. .")]),
    )
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 3
    assert_same_rows(
        stage_dfs[-1].drop("shard", "slot", "home_shard"), stage_dfs[-2].drop("shard")
    )


def test_run_produces_balanced_shards_with_weighted_source_mix(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    shard_sizes = Counter(row.shard for row in rows)
    source_counts = Counter(row.source for row in rows)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert source_counts == pytest.approx(
        {"books": 151 * 5 / 8, "news": 151 * 2 / 8, "web": 151 / 8}, abs=1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, corpus_dir, name, stage):
    assert stage(spark, materialize(documents(spark, [])), corpus_dir).isEmpty()
