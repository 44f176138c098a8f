"""Test physical plans and check that the code paths for large or skewed input return the same rows."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, spark_partition_id

from cropledger import datasets, execution
from cropledger.archive import Archive
from cropledger.catalog import all_jobs
from cropledger.jobs.incremental import merge_latest_figures
from cropledger.operators import population, proportional, structure
from cropledger.operators.structure import Skew
from cropledger.plans import published
from cropledger.storage.store import TableStore
from tests.support.compare import assert_same_rows
from tests.support.files import LANDED_AT, make_sheet_rows, write_archive, write_table


def _final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def _shuffle_keys(plan: str) -> list[str]:
    partitionings = re.findall(
        r"[-+] Exchange (SinglePartition|\w+partitioning\(.*?\))", plan
    )
    return [
        re.sub(r"#\d+L?|, \d+(?=\))", "", partitioning)
        for partitioning in partitionings
    ]


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Treat every input as too large to broadcast or to run in one wave of tasks."""
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(execution, "ONE_WAVE_LIMIT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "chained_stock_ledger",
        "figure_outliers",
        "indicator_correlations",
        "pooled_shares",
        "series_coverage",
        "subtotal_reconciliation",
        "top_producers",
        "world_supply_rollup",
    ],
)
def test_per_release_jobs_use_one_shuffle_and_no_python_udfs(spark, awkward, name):
    plan = _final_plan(all_jobs()[name](spark, awkward.folder))
    assert _shuffle_keys(plan) == ["hashpartitioning(publisher_id, release_id)"]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_producer_cropyear_shuffles_by_release_only_once(spark, awkward):
    archive = Archive(spark, awkward.folder)
    plan = _final_plan(
        published.producer_cropyear(
            archive.sheets(), archive.population(), archive.lookups
        )
    )
    assert sum("release_id" in keys for keys in _shuffle_keys(plan)) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward, capsys):
    published.stock_ledger(Archive(spark, awkward.folder).sheets()).explain("formatted")
    (scan,) = [
        node for node in capsys.readouterr().out.split("\n\n") if "report_rows" in node
    ]
    assert re.search(rf"PushedFilters: .*In\(dataset, .*{datasets.PRODUCTION}", scan)
    assert "landed_at" not in scan


def test_broadcast_hint_requires_known_small_size(spark, awkward, monkeypatch):
    layouts_df = Archive(spark, awkward.folder).layouts
    unknown_size_df = spark.range(10**12)
    assert execution.broadcast_if_small(layouts_df) is not layouts_df
    assert execution.broadcast_if_small(unknown_size_df) is unknown_size_df
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 100)
    assert execution.broadcast_if_small(layouts_df) is layouts_df


@pytest.mark.parametrize(
    ("row_count", "copies", "expected"),
    [(100, 1, Skew.NONE), (20, 6, Skew.REPLAYS), (101, 1, Skew.OVERSIZED)],
)
def test_detects_skew_from_keys(
    spark, tmp_path, as_if_large, monkeypatch, row_count, copies, expected
):
    monkeypatch.setattr(structure, "MAX_RELEASE_ROWS", 100)
    grid = dict.fromkeys(range(1, row_count + 1), ["a"])
    input_dir = write_archive(
        tmp_path,
        report_rows=make_sheet_rows("a", grid) * copies
        + make_sheet_rows("a", grid, (1, 2)),
    )
    assert structure.measure_skew(Archive(spark, input_dir).rows()) is expected
    assert Archive(spark, input_dir).sheets().count() == 2 * row_count


@pytest.mark.parametrize("keep_superseded", [False, True])
def test_block_and_whole_sheet_classification_match(
    spark, awkward, monkeypatch, keep_superseded
):
    monkeypatch.setattr(structure, "BLOCK_ROWS", 3)
    archive = Archive(spark, awkward.folder)
    assert_same_rows(
        structure.classify_in_blocks(
            archive.rows(), archive.layouts, keep_superseded=keep_superseded
        ),
        structure.classify_rows(
            archive.rows(), archive.layouts, keep_superseded=keep_superseded
        ),
    )


def test_oversized_sheet_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(structure, "BLOCK_ROWS", 1000)
    df = spark.range(1, 200_001).selectExpr(
        "1L AS publisher_id",
        "1L AS release_id",
        "'a' AS dataset",
        "'a.xlsx' AS file_name",
        "id AS row_no",
        "array(md5(string(id)), sha2(string(id), 256)) AS cells",
    )
    classified_df = structure.classify_in_blocks(df, None).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = [
        size for _, size in classified_df.groupBy("task").agg(count("label")).collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 100_000


def test_skew_accounts_for_row_width_in_selected_datasets_only(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(structure, "MAX_RELEASE_ROWS", 100)
    rows = make_sheet_rows(
        "wide", dict.fromkeys(range(1, 11), ["1"] * 700)
    ) + make_sheet_rows("narrow", {1: ["1"]})
    archive = Archive(spark, write_archive(tmp_path, report_rows=rows))
    assert (archive.skew("wide"), archive.skew("narrow")) == (Skew.OVERSIZED, Skew.NONE)


def test_blockwise_gap_fill_handles_wide_and_long_releases(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(structure, "MAX_RELEASE_ROWS", 100)
    monkeypatch.setattr(proportional, "FACTS_PER_BLOCK", 1000)
    rows, expected = [], []
    for release, (num_countries, num_years) in enumerate([(6, 2000), (3000, 5)]):
        grid = {
            4: ["Years", *(str(1000 + year) for year in range(num_years))],
            5 + num_countries: ["footer"],
        }
        for country in range(num_countries):
            amounts = {year: (country + 1) * (year + 2.0) for year in range(num_years)}
            gaps = {year for year in amounts if (country + year) % 11 == 0}
            grid[5 + country] = [
                str(country),
                *(None if year in gaps else str(amounts[year]) for year in amounts),
            ]
            expected += [
                (release, str(country), 1000 + year, amounts[year]) for year in gaps
            ]
        rows += make_sheet_rows("imports", grid, (1, release))
    input_dir = write_archive(
        tmp_path, report_rows=rows, sheet_layouts=[("imports", "imports", None, [], [])]
    )
    filled_df = all_jobs()["proportional_gap_fill"](spark, input_dir)
    assert_same_rows(
        filled_df.select("release_id", "country", "period_year", "estimate"), expected
    )


@pytest.fixture
def stored_rows_read(spark, monkeypatch):
    """Count the Parquet rows scanned by `TableStore.read_related`. Small files simulate a large table."""
    read_related = TableStore.read_related
    captured_dfs = []

    def spy_read_related(*args) -> DataFrame:
        captured_dfs.append(read_related(*args))
        return captured_dfs[-1]

    def count_scanned_rows() -> int:
        spark.conf.set("spark.sql.adaptive.enabled", False)
        total = 0
        for df in (captured_df.select("*") for captured_df in captured_dfs):
            df.collect()
            scans = df._jdf.queryExecution().executedPlan().collectLeaves()
            total += sum(
                scans.apply(i).metrics().apply("numOutputRows").value()
                for i in range(scans.size())
            )
        return total

    monkeypatch.setattr(TableStore, "read_related", spy_read_related)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 200)
    yield SimpleNamespace(count=count_scanned_rows, reset=captured_dfs.clear)
    for setting in ("spark.sql.files.maxRecordsPerFile", "spark.sql.adaptive.enabled"):
        spark.conf.unset(setting)


def test_merge_for_two_publishers_skips_most_stored_rows(
    spark, tmp_path, stored_rows_read
):
    store = TableStore(spark, str(tmp_path))
    facts_df = spark.range(5000).selectExpr(
        "id % 100 AS publisher_id",
        "'a' AS dataset",
        "'' AS section",
        "string(id) AS country",
        "1990 AS period_year",
    )
    for release, updates_df in enumerate(
        [facts_df, facts_df, facts_df.filter("publisher_id IN (3, 96)")]
    ):
        stored_rows_read.reset()
        merge_latest_figures(
            store,
            updates_df.selectExpr("*", "1D AS amount", f"{release}L AS release_id"),
        )
    assert 0 < stored_rows_read.count() < 2000
    assert_same_rows(
        store.read("latest_figures").groupBy("release_id").count(),
        [(1, 4900), (2, 100)],
    )


def test_delivery_for_one_publisher_skips_most_stored_sessions(
    spark, tmp_path, stored_rows_read
):
    def ingest(name: str, publishers: range, days: range) -> DataFrame:
        rows = [
            (pub_id, day, "a", name, 1, [], LANDED_AT + timedelta(day))
            for day in days
            for pub_id in publishers
        ]
        write_table(
            tmp_path / "report_rows.parquet" / f"{name}.parquet", "report_rows", rows
        )
        return all_jobs()["stream_delivery_sessions"](
            spark, str(tmp_path), str(tmp_path / "out")
        )

    ingest("history", range(100), range(50))
    sessions_df = ingest("late", range(42, 43), range(20, 21))
    assert 0 < stored_rows_read.count() < 1000
    assert_same_rows(sessions_df.groupBy("row_count").count(), [(1, 4999), (2, 1)])
