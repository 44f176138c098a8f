"""Test the side outputs of data quality checks and layout inference for unknown sheets."""

import json

import pytest

from cropledger.jobs import quality, recognition
from cropledger.operators import layouts
from cropledger.storage.store import TableStore
from tests.support.compare import DuckDbReference, assert_same_rows
from tests.support.files import make_sheet_rows, write_archive

LAYOUTS = [("imports", "imports", None, [], ["Total"])]
CLEAN_GRID = {4: ["Years", "1990"], 5: ["Alda", " +1.5e3 "], 6: ["footer"]}


def test_incomplete_releases_are_written_to_hold_list(spark, awkward, tmp_path):
    quality.release_completeness(spark, awkward.folder, str(tmp_path))
    hold_list_df = TableStore(spark, str(tmp_path)).read("hold_list")
    assert_same_rows(hold_list_df.drop("missing_datasets"), [(7, 2**50), (-1, 1)])


def test_strict_mode_fails_after_writing_bad_cells(spark, awkward, tmp_path):
    with pytest.raises(quality.BadCellsError, match="cells are not numbers"):
        quality.bad_cell_quarantine(spark, awkward.folder, str(tmp_path), strict=True)
    bad_cells_df = TableStore(spark, str(tmp_path)).read("bad_cells")
    assert_same_rows(
        bad_cells_df, DuckDbReference(awkward.folder).job("bad_cell_quarantine")
    )


def test_strict_mode_accepts_clean_sheets(spark, tmp_path):
    input_dir = write_archive(
        tmp_path,
        report_rows=make_sheet_rows("imports", CLEAN_GRID),
        sheet_layouts=LAYOUTS,
    )
    assert quality.bad_cell_quarantine(spark, input_dir, strict=True).isEmpty()


def test_numeric_rows_past_layout_cutoff_are_quarantined(spark, tmp_path):
    rows = make_sheet_rows("imports", CLEAN_GRID | {6: ["Brava", "2"], 7: ["note"]}) * 2
    input_dir = write_archive(
        tmp_path / "in",
        report_rows=rows,
        sheet_layouts=[("imports", "imports", 5, [], [])],
    )
    quality.source_number_reconciliation(spark, input_dir, str(tmp_path / "out"))
    quarantined_df = TableStore(spark, str(tmp_path / "out")).read("cut_rows")
    assert_same_rows(
        quarantined_df, [(1, 1, "imports", "imports.xlsx", 6, ["Brava", "2"])]
    )


@pytest.mark.parametrize("rows_per_task", [4, 1 << 14])
def test_detects_subtotal_row_with_many_members(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(layouts, "ROWS_PER_TASK", rows_per_task)
    members = [[f"Member {i}", str(100 + i)] for i in range(27)]
    body = [
        ["Alda", "7"],
        ["Union", str(sum(range(100, 127)))],
        *members,
        ["Brava", "3"],
    ]
    grid = {4: ["Years", "1990"]} | dict(enumerate(body, start=6))
    df = recognition.infer_sheet_layouts(
        spark, write_archive(tmp_path, report_rows=make_sheet_rows("stocks", grid))
    )
    assert_same_rows(df.select("markers", "drop_labels"), [("[]", '["Union"]')])


def test_infers_layout_when_missing_or_mismatched(spark, tmp_path):
    unknown_grid = {
        1: ["Warehouse stocks"],
        3: ["Years", None, "1990/91", "1991/92"],
        5: ["North", None, "10", "20"],
        6: ["Alda", "wet", "3", "5"],
        7: ["Isles", None, "7", "15"],
        8: ["  Port A", None, "6", "11"],
        9: ["  Port B", None, "1", "4"],
        11: ["South"],
        12: ["Brava", None, "2", "n/a"],
        14: ["TOTAL", None, "12", "20"],
        16: ["1 Provisional"],
    }
    shifted_grid = {row_no + 1: cells for row_no, cells in CLEAN_GRID.items()}
    rows = make_sheet_rows("stocks", unknown_grid) * 2 + make_sheet_rows(
        "memo", {1: ["no table here"]}
    )
    rows += make_sheet_rows("imports", CLEAN_GRID) + make_sheet_rows(
        "imports", shifted_grid, (1, 2)
    )
    input_dir = write_archive(tmp_path, report_rows=rows, sheet_layouts=LAYOUTS)

    assert_same_rows(
        recognition.infer_sheet_layouts(spark, input_dir).drop(
            "publisher_id", "file_name"
        ),
        [
            (
                1,
                "stocks",
                "no_layout",
                3,
                2,
                14,
                '["North","South"]',
                '["Isles","TOTAL"]',
            ),
            (1, "memo", "no_layout", None, 0, None, "[]", "[]"),
            (2, "imports", "misfit", 5, 1, 6, "[]", "[]"),
        ],
    )


def test_inferred_layouts_meet_precision_and_recall_thresholds(spark, sample_dir):
    db = DuckDbReference(sample_dir)
    known_labels = {
        name: lists
        for name, *lists in db.rows(
            "SELECT dataset, markers, drop_labels FROM sheet_layouts"
        )
    }
    mismatches = (
        recognition.infer_sheet_layouts(spark, sample_dir)
        .filter("reason = 'misfit'")
        .collect()
    )
    is_correct = [
        label.lower() in map(str.lower, labels)
        for row in mismatches
        for inferred_json, labels in zip(
            (row.markers, row.drop_labels), known_labels[row.dataset]
        )
        for label in json.loads(inferred_json)
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.95 * len(is_correct)

    inferred = {
        row[:3]: json.loads(row.markers) + json.loads(row.drop_labels)
        for row in mismatches
    }
    query = "SELECT publisher_id, release_id, dataset, label FROM sheet_rows WHERE row_role IN ('marker', 'dropped')"
    recalled = [
        row[3] in inferred[row[:3]]
        for row in db.rows(query, "sheet_rows")
        if row[:3] in inferred and row[3]
    ]
    assert sum(recalled) >= 0.8 * len(recalled)
