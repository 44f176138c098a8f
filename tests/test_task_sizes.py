"""Tests that sorts and aggregations over sheet cells scale the partition count, not partition size, with the input."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, spark_partition_id, xxhash64

from cropledger import execution
from cropledger.archive import Archive
from cropledger.catalog import all_jobs
from cropledger.keys import FACT_KEY, RELEASE
from cropledger.operators import structure
from cropledger.storage.store import TableStore
from tests.support.compare import assert_same_rows
from tests.support.files import make_sheet_rows, write_archive

TASKS = 12
BY_RELEASE = "publisher_id, release_id"
BY_SHEET = "publisher_id, release_id, dataset, file_name"
ACROSS_RELEASES = "publisher_id, dataset, section, country"

SIZED_SHUFFLES = {
    "annual_indicator_prices": [BY_RELEASE],
    "figures_as_of": [BY_SHEET, ACROSS_RELEASES],
    "crop_to_calendar_exports": [BY_RELEASE],
    "repeated_key_report": [BY_RELEASE],
    "per_capita_supply": [BY_RELEASE],
    "chained_stock_ledger": [BY_RELEASE],
    "revision_profile": [BY_RELEASE, ACROSS_RELEASES],
    "audit_sample": [BY_RELEASE, ACROSS_RELEASES],
    "publisher_consensus": [
        BY_RELEASE,
        ACROSS_RELEASES,
        "dataset, section, country, period_year",
    ],
    "publisher_reliability": [BY_RELEASE, ACROSS_RELEASES],
    "upsert_latest_figures": [BY_RELEASE, ACROSS_RELEASES],
    "figure_outliers": [BY_RELEASE],
    "interpolate_gaps": [BY_RELEASE],
    "series_coverage": [BY_RELEASE],
    "price_volatility": [BY_RELEASE],
    "world_supply_rollup": [BY_RELEASE],
    "producer_segments": [BY_RELEASE, ACROSS_RELEASES],
    "price_seasonality": [BY_RELEASE],
}


def _explicit_shuffles(rows: DataFrame) -> set[tuple[str, int]]:
    plan = re.sub(r"#\d+L?", "", rows._jdf.queryExecution().executedPlan().toString())
    matches = re.findall(
        r"hashpartitioning\(([^()]*), (\d+)\), REPARTITION_BY_NUM", plan
    )
    return {(keys, int(count)) for keys, count in matches}


def test_max_partition_size_does_not_grow_with_release_count(
    spark, tmp_path, monkeypatch
):
    def make_archive(num_releases: int) -> Archive:
        rows = [
            row
            for i in range(num_releases)
            for row in make_sheet_rows("a", {1: [str(i)]}, (1, i))
        ]
        return Archive(
            spark, write_archive(tmp_path / str(num_releases), report_rows=rows)
        )

    def get_max_partition_size(archive: Archive) -> int:
        sheets_df = archive.sheets().withColumn("task", spark_partition_id())
        return max(size for _, size in sheets_df.groupBy("task").count().collect())

    small = make_archive(1000)
    large = make_archive(6000)
    monkeypatch.setattr(
        execution, "TASK_INPUT_BYTES", execution.input_bytes(small.rows()) // 4 + 1
    )
    assert get_max_partition_size(large) < 1.5 * get_max_partition_size(small)


def test_unknown_input_size_uses_default_partition_count(spark):
    rows = spark.sparkContext.parallelize([(1, 1)]).toDF(
        "publisher_id bigint, release_id bigint"
    )
    assert not _explicit_shuffles(execution.spread(rows, RELEASE))


@pytest.mark.parametrize("name", SIZED_SHUFFLES)
def test_partition_count_scales_with_input_size(spark, awkward, monkeypatch, name):
    rows = Archive(spark, awkward.folder).rows()
    monkeypatch.setattr(
        execution, "TASK_INPUT_BYTES", execution.input_bytes(rows) // TASKS + 1
    )
    get_writer = type(rows).write.fget
    written_dfs = []

    def record_write(df: DataFrame):
        written_dfs.append(df)
        return get_writer(df)

    monkeypatch.setattr(type(rows), "write", property(record_write))
    result = all_jobs()[name](spark, awkward.folder)
    shuffles = set().union(*map(_explicit_shuffles, [*written_dfs, result]))
    assert {(keys, TASKS) for keys in SIZED_SHUFFLES[name]} <= shuffles


def _executed_plan(rows: DataFrame) -> str:
    return re.sub(r"#\d+L?", "", rows._jdf.queryExecution().executedPlan().toString())


def _default_sized_shuffles(plan: str) -> set[str]:
    return set(re.findall(r"partitioning\((.*), \d+\), ENSURE_REQUIREMENTS", plan))


@pytest.fixture
def run_in_many_tasks(spark, awkward, monkeypatch):
    """Run a job with its input sized to ``TASKS`` partitions; return the result and the write and result plans."""

    def run(name: str, **options) -> tuple[DataFrame, str]:
        rows = Archive(spark, awkward.folder).rows()
        get_writer, plans = type(rows).write.fget, []

        def record_write_plan(df: DataFrame):
            plans.append(_executed_plan(df))
            return get_writer(df)

        monkeypatch.setattr(
            execution, "TASK_INPUT_BYTES", execution.input_bytes(rows) // TASKS + 1
        )
        monkeypatch.setattr(type(rows), "write", property(record_write_plan))
        result = all_jobs()[name](spark, awkward.folder, **options)
        return result, "\n".join([*plans, _executed_plan(result)])

    return run


def test_partitioned_sampling_matches_sampling_whole_strata(
    spark, awkward, run_in_many_tasks
):
    sample, plan = run_in_many_tasks("audit_sample", size=3, seed=5)
    assert not _default_sized_shuffles(plan)
    assert ("publisher_id, dataset, part", TASKS) in _explicit_shuffles(sample)

    latest = Archive(spark, awkward.folder).latest_facts()
    stratum_window = Window.partitionBy("publisher_id", "dataset")
    sample_rank = row_number().over(stratum_window.orderBy(xxhash64(lit(5), *FACT_KEY)))
    expected = latest.withColumns(
        {"lot": sample_rank, "stratum_size": F.count("*").over(stratum_window)}
    ).filter("lot <= 3")
    weight = "stratum_size / least(stratum_size, 3) AS weight"
    assert_same_rows(
        sample, expected.selectExpr(*latest.columns, "stratum_size", weight)
    )


def test_upsert_sorts_merges_and_reads_with_explicit_partition_counts(
    spark, awkward, run_in_many_tasks
):
    expected = all_jobs()["upsert_latest_figures"](spark, awkward.folder)
    table, plans = run_in_many_tasks("upsert_latest_figures")
    assert _default_sized_shuffles(plans) == {"publisher_id"}
    assert len(re.findall(r"rangepartitioning.*REPARTITION_BY_NUM", plans)) == 2
    assert len(re.findall(r"SortMergeJoin .*period_year", plans)) == 2
    assert_same_rows(table, expected)


@pytest.mark.parametrize(
    ("task_bytes", "join"), [(256, "SortMergeJoin"), (1 << 22, "BroadcastHashJoin")]
)
def test_read_shuffles_only_for_large_upserts_and_matches_null_keys(
    spark, tmp_path, monkeypatch, task_bytes, join
):
    monkeypatch.setattr(execution, "TASK_INPUT_BYTES", task_bytes)
    store = TableStore(spark, str(tmp_path))
    batches = [
        [(1, "a"), (1, None), (None, None), (0, ""), (2, "b"), (2, "b")],
        [(1, None), (None, None), (None, "")],
        [(None, None), (1, "a")],
    ]
    for load_no, keys in enumerate(batches):
        rows = spark.createDataFrame(
            [(*key, load_no) for key in keys], "id bigint, name string, load_no int"
        )
        with store.transaction() as txn:
            txn.upsert("table", rows.coalesce(1), ["id", "name"])
    table = store.read("table")
    assert join in _executed_plan(table) and not _default_sized_shuffles(
        _executed_plan(table)
    )
    assert ("hashpartitioning" in _executed_plan(table)) == (join == "SortMergeJoin")
    unchanged_rows = [(0, "", 0), (2, "b", 0), (2, "b", 0)]
    assert_same_rows(
        table,
        [*unchanged_rows, (1, None, 1), (None, "", 1), (None, None, 2), (1, "a", 2)],
    )


def test_producer_medians_use_explicit_partition_count(
    spark, awkward, run_in_many_tasks
):
    expected = all_jobs()["producer_segments"](spark, awkward.folder)
    segments, plans = run_in_many_tasks("producer_segments")
    assert not _default_sized_shuffles(plans)
    assert f"hashpartitioning(publisher_id, country, {TASKS})" in plans
    assert_same_rows(segments, expected)


@pytest.fixture
def oversized(spark, tmp_path, monkeypatch) -> Archive:
    """Build a ``TASKS``-partition archive: release 1 is normal; 2 is oversized and repeats a country across blocks."""
    base_rows = {
        4: ["Years", *map(str, range(1990, 2001)), "1990"],
        5: [
            "Chad",
            "1",
            "11",
            "12",
            None,
            "n/a",
            "15",
            "16",
            "17",
            "18",
            "19",
            "20",
            "10",
        ],
    }
    duplicate_key_rows = {
        6: ["Chad", "2", "3"],
        7: ["Chad", None, "1000"],
        8: ["Chad", None, "n/a"],
        9: ["Chad", "4", None, "9"],
        10: ["", "5"],
        11: ["Asia"],
        12: ["Chad", "6", None, "8"],
    }
    rows = make_sheet_rows("imports", base_rows | {6: ["footer"]}) + make_sheet_rows(
        "imports", base_rows | duplicate_key_rows | {13: ["footer"]}, (1, 2)
    )
    layouts = [("imports", "imports", None, ["Asia"], [])]
    archive = Archive(
        spark, write_archive(tmp_path, report_rows=rows, sheet_layouts=layouts)
    )
    monkeypatch.setattr(structure, "MAX_RELEASE_ROWS", 5)
    monkeypatch.setattr(structure, "BLOCK_ROWS", 3)
    monkeypatch.setattr(
        execution,
        "TASK_INPUT_BYTES",
        execution.input_bytes(archive.rows()) // TASKS + 1,
    )
    return archive


def _assert_explicit_series_shuffle(
    rows: DataFrame, key_prefix: str = f"{BY_RELEASE}, dataset"
) -> None:
    assert not [
        keys
        for keys in _default_sized_shuffles(_executed_plan(rows))
        if "country" in keys
    ]
    assert (f"{key_prefix}, section, country", TASKS) in _explicit_shuffles(rows)


def test_outlier_detection_uses_explicit_partition_count_with_oversized_release(
    spark, oversized
):
    outliers = all_jobs()["figure_outliers"](spark, oversized.folder)
    _assert_explicit_series_shuffle(outliers)
    assert_same_rows(
        outliers,
        [(1, 2, "imports", "", "Chad", 1991, 1000.0, 17.0, 983 / (1.4826 * 2))],
    )


def test_splitting_releases_into_blocks_preserves_facts(spark, awkward, monkeypatch):
    expected = Archive(spark, awkward.folder).facts()
    monkeypatch.setattr(structure, "MAX_RELEASE_ROWS", 10)
    monkeypatch.setattr(structure, "BLOCK_ROWS", 3)
    actual = Archive(spark, awkward.folder).facts()
    assert actual.schema == expected.schema
    assert_same_rows(actual, expected)


def test_figures_as_of_uses_explicit_partition_count_with_oversized_release(
    spark, oversized
):
    _assert_explicit_series_shuffle(
        all_jobs()["figures_as_of"](spark, oversized.folder), BY_SHEET
    )


def test_interpolation_uses_explicit_partition_count_with_oversized_release(
    spark, oversized
):
    estimates = all_jobs()["interpolate_gaps"](spark, oversized.folder)
    _assert_explicit_series_shuffle(estimates)
    expected = [
        (1, 1, "imports", "", "Chad", 1993, 1992, 1995, 13.0),
        (1, 1, "imports", "", "Chad", 1994, 1992, 1995, 14.0),
        (1, 2, "imports", "", "Chad", 1993, 1992, 1995, 11.0),
        (1, 2, "imports", "", "Chad", 1994, 1992, 1995, 13.0),
        (1, 2, "imports", "Asia", "Chad", 1991, 1990, 1992, 7.0),
    ]
    assert_same_rows(estimates, expected)


def test_coverage_uses_explicit_partition_count_with_oversized_release(
    spark, oversized
):
    coverage = all_jobs()["series_coverage"](spark, oversized.folder)
    _assert_explicit_series_shuffle(coverage)
    expected = [
        (1, 1, "imports", "", "Chad", 1990, 2000, 9, 2, 1, 2),
        (1, 2, "imports", "", "Chad", 1990, 2000, 9, 2, 1, 2),
        (1, 2, "imports", "Asia", "Chad", 1990, 1992, 2, 1, 1, 1),
    ]
    assert_same_rows(coverage, expected)


def test_interpolation_uses_explicit_partition_count_with_replay_skew(
    spark, tmp_path, monkeypatch
):
    grid = {
        4: ["Years", "1990", "1991", "1992"],
        5: ["Chad", "1", None, "3"],
        6: ["footer"],
    }
    rows = (
        make_sheet_rows("imports", grid) * 2
        + make_sheet_rows("imports", grid, (1, 2)) * 50
    )
    folder = write_archive(
        tmp_path, report_rows=rows, sheet_layouts=[("imports", "imports", None, [], [])]
    )
    archive = Archive(spark, folder)
    monkeypatch.setattr(structure, "MAX_RELEASE_ROWS", 10)
    monkeypatch.setattr(
        execution,
        "TASK_INPUT_BYTES",
        execution.input_bytes(archive.rows()) // TASKS + 1,
    )
    assert archive.skew() is structure.Skew.REPLAYS

    estimates = all_jobs()["interpolate_gaps"](spark, folder)
    assert not _default_sized_shuffles(_executed_plan(estimates))
    assert {count for _, count in _explicit_shuffles(estimates)} == {TASKS}
    assert_same_rows(
        estimates,
        [
            (1, release, "imports", "", "Chad", 1991, 1990, 1992, 2.0)
            for release in (1, 2)
        ],
    )


def _columns_in_default_sized_shuffles(rows: DataFrame) -> set[str]:
    nodes = [rows._jdf.queryExecution().executedPlan().initialPlan()]
    columns = set()
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if (
            node.nodeName() == "Exchange"
            and node.shuffleOrigin().toString() != "REPARTITION_BY_NUM"
        ):
            columns.update(node.schema().fieldNames())
    return columns


@pytest.fixture(params=["10m", "-1"], ids=["broadcast joins", "merge joins"])
def each_kind_of_join(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_row_classification_uses_explicit_partition_count_with_oversized_release(
    spark, oversized, each_kind_of_join
):
    coverage = all_jobs()["series_coverage"](spark, oversized.folder)
    assert "cells" not in _columns_in_default_sized_shuffles(coverage)
    assert (f"{BY_SHEET}, block", TASKS) in _explicit_shuffles(coverage)
    expected = [
        (1, 1, "imports", "", "Chad", 1990, 2000, 9, 2, 1, 2),
        (1, 2, "imports", "", "Chad", 1990, 2000, 9, 2, 1, 2),
        (1, 2, "imports", "Asia", "Chad", 1990, 1992, 2, 1, 1, 1),
    ]
    assert_same_rows(coverage, expected)
