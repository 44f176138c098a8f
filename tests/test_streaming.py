"""Test that streaming jobs match batch results despite out-of-order data, duplicates and restarts."""

import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cropledger.archive import Archive
from cropledger.catalog import all_jobs
from cropledger.storage import files as storage_files
from cropledger.storage.store import TableStore
from cropledger.streaming import arrivals, figures, readiness, releases
from cropledger.streaming.runner import table_stream
from tests.support.awkward import LOOKUPS
from tests.support.compare import DuckDbReference, assert_same_rows
from tests.support.files import LANDED_AT, make_sheet_rows, make_workbook, write_table

# Reference queries for the final output of each workbook stream, run against the decoded workbook rows.
WORKBOOK_STREAM_QUERIES = {
    "stream_workbook_figures": """
        SELECT publisher_id, release_id, file_name, dataset, row_no, col_no, section, country,
               period_year, amount
        FROM any_figures""",
    "stream_latest_figures": """
        SELECT publisher_id, dataset, coalesce(section, ''), country, period_year,
               last(amount ORDER BY release_id, file_name, col_no, row_no), max(release_id),
               last(file_name ORDER BY release_id, file_name)
        FROM any_figures WHERE country <> '' AND amount IS NOT NULL GROUP BY ALL""",
    "stream_grower_benchmark": """
        SELECT publisher_id, release_id, section, country, calendar_year, indicator_name, amount,
               annual_cents
        FROM grower_facts
        LEFT JOIN (FROM annual_prices SEMI JOIN (FROM indicator_cells WHERE first_cell = 'January')
                   USING (publisher_id, release_id, calendar_year))
        USING (publisher_id, release_id, calendar_year, indicator_name)""",
    "stream_release_readiness": """
        SELECT publisher_id, release_id, first_landed_at, count(met_at),
               if(count(met_at) = (SELECT count(*) + 1 FROM sheet_layouts), max(met_at), NULL)
        FROM (SELECT publisher_id, release_id, min(landed_at) AS first_landed_at
              FROM (FROM workbook_files UNION ALL BY NAME FROM population_files) GROUP BY ALL)
        LEFT JOIN (SELECT publisher_id, release_id, min(landed_at) AS met_at
                   FROM report_rows JOIN sheet_layouts USING (dataset) GROUP BY 1, 2, dataset
                   UNION ALL
                   SELECT DISTINCT publisher_id, release_id, landed_at
                   FROM population_files WHERE contains(csv_text, 'TPopulation1Jan'))
        USING (publisher_id, release_id) GROUP BY 1, 2, 3""",
}
STREAMS = [
    *WORKBOOK_STREAM_QUERIES,
    "stream_stock_ledger",
    "stream_daily_arrivals",
    "stream_delivery_sessions",
]


class Inbox:
    """A test archive that appends to its streaming source tables one file at a time."""

    def __init__(self, folder: Path):
        self.folder = folder / "tables"
        self.output = str(folder / "output")
        self.files = 0
        write_table(
            self.folder / "sheet_layouts.parquet",
            "sheet_layouts",
            LOOKUPS["sheet_layouts"],
        )

    def deliver(self, table: str, rows: list[tuple]) -> None:
        self.files += 1
        write_table(
            self.folder / f"{table}.parquet" / f"{self.files}.parquet", table, rows
        )

    def run(self, spark, job):
        return job(spark, str(self.folder), self.output)


def _expected_rows(archive, name: str) -> list[tuple]:
    if name in WORKBOOK_STREAM_QUERIES:
        return DuckDbReference(archive.decoded).rows(
            WORKBOOK_STREAM_QUERIES[name], uses="grower_facts, annual_prices"
        )
    return DuckDbReference(archive.folder).job(name)


def _fail_at_next_commit(monkeypatch, after_commit: bool) -> None:
    commit = storage_files.create_text

    def fail_once(*args, **kwargs):
        if after_commit:
            commit(*args, **kwargs)
        monkeypatch.undo()
        raise OSError("stopped for the test")

    monkeypatch.setattr(storage_files, "create_text", fail_once)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_duplicates_and_restarts(
    spark, awkward, tmp_path, monkeypatch, name
):
    inbox, job = Inbox(tmp_path), all_jobs()[name]
    for table in ("report_rows", "workbook_files", "population_files"):
        rows = random.Random(0).sample(
            awkward.tables[table], len(awkward.tables[table])
        )
        for part in range(3):
            inbox.deliver(table, rows[part::3] + rows[:2])
    for after_commit in (False, True):
        _fail_at_next_commit(monkeypatch, after_commit)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            inbox.run(spark, job)

    assert_same_rows(inbox.run(spark, job), _expected_rows(awkward, name))

    store = TableStore(spark, inbox.output)
    assert (store.commit_no, *store.last_batches.values()) == (3, 2)
    if name == "stream_workbook_figures":
        quarantined_df = store.read(figures.QUARANTINE).select("file_name")
        assert_same_rows(quarantined_df, [("9z - imports.xlsx",), ("~$a.xlsx",)])
    if name == "stream_release_readiness":
        announcements_df = store.read(readiness.ANNOUNCEMENTS).drop("ready_at")
        assert_same_rows(announcements_df, [(7, 2**51), (7, 1), (9, 1)])


def test_sequential_streams_can_share_output_dir(spark, awkward, tmp_path):
    for name in (
        "stream_grower_benchmark",
        "stream_daily_arrivals",
        "stream_grower_benchmark",
    ):
        assert_same_rows(
            all_jobs()[name](spark, awkward.folder, str(tmp_path)),
            _expected_rows(awkward, name),
        )


def test_running_stream_ingests_files_regardless_of_age(spark, tmp_path):
    inbox = Inbox(tmp_path)
    store = TableStore(spark, inbox.output)
    inbox.deliver("workbook_files", [(1, 1, "a.txt", None, LANDED_AT, b"12")])
    sizes_df = table_stream(
        Archive(spark, str(inbox.folder)), "workbook_files", store, arrivals.file_sizes
    )
    query = arrivals.maintain_daily_arrivals(
        sizes_df, store, poll_every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "old.parquet",
            "workbook_files",
            [(1, 1, "b.txt", None, LANDED_AT, b"345")],
        )
        os.utime(tmp_path / "old.parquet", (10**9, 10**9))
        os.link(
            tmp_path / "old.parquet",
            inbox.folder / "workbook_files.parquet" / "old.parquet",
        )
        # Wait twice: the first call may return after a poll that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store.read(arrivals.DAILY_ARRIVALS), [(1, LANDED_AT.date(), 2, 5, 0, 0.0)]
    )


def test_ready_release_is_announced_only_once(spark, awkward, tmp_path):
    inbox = Inbox(tmp_path)
    for _ in range(2):
        for table in ("workbook_files", "population_files"):
            inbox.deliver(
                table, [row for row in awkward.tables[table] if row[:2] == (9, 1)]
            )
        inbox.run(spark, readiness.stream_release_readiness)
    assert TableStore(spark, inbox.output).read(readiness.ANNOUNCEMENTS).count() == 1


def test_grower_rows_are_written_immediately_and_enriched_later(spark, tmp_path):
    inbox = Inbox(tmp_path)

    def ingest(file_name: str, grid: dict):
        inbox.deliver(
            "workbook_files", [(1, 1, file_name, None, LANDED_AT, make_workbook(grid))]
        )
        result_df = inbox.run(spark, releases.stream_grower_benchmark)
        return result_df.select("country", "paid_cents", "benchmark_cents")

    def make_grower_grid(country: str) -> dict:
        return {4: ["Years", "1990"], 5: ["Robustas"], 6: [country, "40"]}

    indicator_grid = {4: [None, "Robustas"], 5: ["1990", "55"], 6: ["January"]}
    assert_same_rows(
        ingest("1a - Prices paid to growers.xlsx", make_grower_grid("Alda")),
        [("Alda", 40.0, None)],
    )
    assert_same_rows(
        ingest("1b - Indicator prices.xlsx", indicator_grid), [("Alda", 40.0, 55.0)]
    )
    assert_same_rows(
        ingest("9z - Prices paid to growers.xlsx", make_grower_grid("Brava")),
        [("Brava", 40.0, 55.0)],
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    inbox = Inbox(tmp_path)
    start = datetime(2006, 3, 26, 1, 45)
    times = {
        minutes: start + timedelta(minutes=minutes) for minutes in (0, 30, 60, 90.001)
    }

    def ingest(*offsets: float):
        rows = [
            row
            for offset in offsets
            for row in make_sheet_rows("a", {int(offset): []}, landed_at=times[offset])
        ]
        inbox.deliver("report_rows", rows)
        return inbox.run(spark, arrivals.stream_delivery_sessions)

    assert ingest(0, 60, 90.001).count() == 3
    assert_same_rows(
        ingest(30),
        [(1, times[0], times[60], 3, 1), (1, times[90.001], times[90.001], 1, 1)],
    )


@pytest.mark.parametrize("name", STREAMS)
def test_empty_input_returns_empty_table(spark, tmp_path, name):
    inbox = Inbox(tmp_path)
    for table in ("report_rows", "workbook_files", "population_files"):
        (inbox.folder / f"{table}.parquet").mkdir()
    result_df = inbox.run(spark, all_jobs()[name])
    assert result_df.isEmpty() and "publisher_id" in result_df.columns


def test_same_size_file_overwrite_ingests_only_new_rows(spark, tmp_path):
    path = tmp_path / "workbook_files.parquet"
    output_dir = tmp_path / "out"
    file_sizes = set()
    for names in ("ab", "bc", "bc"):
        write_table(
            path,
            "workbook_files",
            [(1, 1, name, None, LANDED_AT, b"12") for name in names],
        )
        file_sizes.add(path.stat().st_size)
        arrivals_df = arrivals.stream_daily_arrivals(
            spark, str(tmp_path), str(output_dir)
        )
    assert len(file_sizes) == 1
    assert_same_rows(arrivals_df.select("file_count"), [(3,)])
    assert spark.read.parquet(f"{output_dir}/slices/*").count() == 3
