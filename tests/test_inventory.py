"""Tests that one inventory scan of the report rows gives the same results as separate scans. All rows are synthetic."""

from datetime import timedelta

import pytest

from cropledger.archive import Archive
from cropledger.operators import structure
from cropledger.operators.structure import Skew
from tests.support.files import LANDED_AT, make_sheet_rows, write_archive
from tests.support.scans import count_passes

LATER = LANDED_AT + timedelta(days=1)
LAYOUTS = [(name, name, None, [], []) for name in "ab"]


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    regular = [
        *make_sheet_rows("a", {1: ["x"]}),
        *make_sheet_rows("b", {1: []}),
        *make_sheet_rows("unclaimed", {1: [None]}, landed_at=LATER),
    ]
    replayed = make_sheet_rows("a", {1: ["x"]}, (1, 2)) * 30
    oversized = make_sheet_rows("a", {row_no: ["x"] for row_no in range(30)}, (1, 3))
    with_nulls = [
        (1, 4, "a", "a.xlsx", None, None, None),
        (1, 4, "b", "b.xlsx", 1, None, None),
        (1, 2, "b", None, 1, ["x"], LANDED_AT),
        (1, None, "b", "b.xlsx", 1, ["x"], LANDED_AT),
    ]
    rows = regular + replayed + oversized + with_nulls
    return Archive(
        spark, write_archive(tmp_path, report_rows=rows, sheet_layouts=LAYOUTS)
    )


@pytest.mark.parametrize(("take_inventory", "expected_passes"), [(False, 6), (True, 1)])
def test_skew_is_detected_per_release_and_dataset(
    archive, monkeypatch, take_inventory, expected_passes
):
    def get_skew(release: int) -> Skew:
        def filter_release(df):
            return df.filter(f"release_id = {release}")

        return archive.skew_of(filter_release(archive.rows()), filter_release)

    monkeypatch.setattr(structure, "MAX_RELEASE_ROWS", 20)
    call_counts = count_passes(monkeypatch)
    if take_inventory:
        assert archive.inventory.count() == 7

    assert [get_skew(release) for release in (1, 2, 3, 4)] == [
        Skew.NONE,
        Skew.REPLAYS,
        Skew.OVERSIZED,
        Skew.NONE,
    ]
    assert (archive.skew("a"), archive.skew("b")) == (Skew.OVERSIZED, Skew.NONE)
    assert call_counts["sheet_sizes"] == expected_passes
