"""Tests that incremental loads are idempotent and independent of batching and load order."""

from datetime import date
from pathlib import Path

import pytest

from cropledger.archive import Archive
from cropledger.jobs import incremental
from tests.support.compare import DuckDbReference, assert_same_rows
from tests.support.files import LANDED_AT, write_archive

CUT_OFF = date(2009, 1, 1)


def _file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def _query_release_rows(folder: str, table: str, releases_query: str) -> list[tuple]:
    query = (
        f"FROM {table} SEMI JOIN ({releases_query}) USING (publisher_id, release_id)"
    )
    return DuckDbReference(folder).rows(query, uses=f"{table}, complete_releases")


def test_upsert_latest_figures_updates_only_from_newer_releases(
    spark, awkward, tmp_path
):
    def get_latest_facts(folder: str) -> dict[tuple, tuple]:
        facts = DuckDbReference(folder).rows("FROM latest_facts", uses="latest_facts")
        return {(fact[0], *fact[2:6]): (fact[6], fact[1]) for fact in facts}

    expected = {
        key: (*value, "kept") for key, value in get_latest_facts(awkward.folder).items()
    }
    for key, value in get_latest_facts(awkward.decoded).items():
        if key not in expected or value[1] > expected[key][1]:
            expected[key] = (*value, "updated" if key in expected else "inserted")
    assert {value[2] for value in expected.values()} == {"kept", "updated", "inserted"}

    for _ in range(2):
        merged_df = incremental.upsert_latest_figures(
            spark, awkward.folder, str(tmp_path)
        )
        assert_same_rows(merged_df, [(*key, *value) for key, value in expected.items()])


def test_upsert_population_preserves_counts_missing_from_revision(spark, tmp_path):
    header = "Location,Time,TPopulation1Jan,TPopulation1July\n"
    folder = write_archive(
        tmp_path / "tables",
        population_rows=[
            (2, None, None, "Alda", 1990, 9.0, 9.0, None),
            (1, None, None, "Alda", 1990, 1.0, 2.0, None),
            (3, None, None, "Brava", 1990, float("nan"), 4.0, None),
            (4, None, None, "Brava", 1990, 9.0, 9.0, None),
        ],
        population_files=[
            (9, 1, "p.csv", LANDED_AT, header + "Alda,1990,70,70\nalda,1990,,3\n"),
            (1, 2, "p.csv", LANDED_AT, header + "Alda,1990,60,60\n"),
            (2, 2, "p.csv", LANDED_AT, header + "Alda,1990,50,50\nAlda,1990,5,n/a\n"),
        ],
    )
    for _ in range(2):
        assert_same_rows(
            incremental.upsert_population(spark, folder, str(tmp_path / "output")),
            [
                ("Alda", 1990, 5000.0, 2000.0, 2),
                ("alda", 1990, None, 3000.0, 1),
                ("Brava", 1990, None, 4000.0, None),
            ],
        )
