"""Tests for the CLI, using a plain folder of workbooks and the built-in lookup tables."""

import re
from pathlib import Path

import pytest

from cropledger import cli
from cropledger.storage.store import TableStore
from tests.support.compare import assert_same_rows
from tests.support.files import make_workbook


def _make_sheet(header: list, *body: list) -> dict:
    return {1: ["Title"], 4: header} | dict(
        enumerate([*body, ["Total", "999"]], start=6)
    )


def _make_crop_sheet(*amounts: str) -> dict:
    grid = _make_sheet(
        ["Crop year", None, "1998/99", "1999/00"],
        ["July group"],
        ["  Tanzania ", "A/R", *amounts],
    )
    return grid | {12: ["footer"]}


def _make_member_sheet(combined_amount: str) -> dict:
    body = [
        ["Belgium/Luxembourg", combined_amount],
        ["Belgium", None, "75"],
        ["Luxembourg", None, "25"],
    ]
    return _make_sheet(YEARS, ["European Union", "1"], *body) | {12: ["footer"]}


# The country names are real, but all numbers are synthetic.
YEARS = ["Calendar years", "1998.0", "1999.0"]
NON_MEMBERS = _make_sheet(
    YEARS[:2],
    ["Asia & Oceania"],
    ["Dubai", "3"],
    ["Europe", "4"],
    ["Yugoslavia SFR", "4"],
)
INDICATORS = {
    4: [None, "Other \nMilds"],
    6: ["1998", "90"],
    7: ["January"],
    8: ["1999", "85"],
}
WORKBOOKS = {
    "1a - Total production": _make_crop_sheet("100", "10"),
    "1b - Domestic consumption": _make_crop_sheet("20", "20"),
    "1d - Gross Opening stocks": _make_crop_sheet("10", "25"),
    "1e - Exports - crop year": _make_crop_sheet("70", "30"),
    "2a - Exports - calendar year": _make_sheet(YEARS, ["Tanzania", "1", "n/a"]),
    "2b - Imports": _make_member_sheet("200"),
    "2c - Re-exports": _make_member_sheet("40"),
    "3a - Prices paid to growers": _make_sheet(
        YEARS, ["Other Milds"], ["Tanzania", "70", "65"], ["  "]
    ),
    "3c - Indicator prices": INDICATORS
    | {468: ["2023", "200"], 480: ["December", "210"], 482: ["footer"]},
    "5a - Non-member imports": NON_MEMBERS
    | {131: ["Montenegro", "1"], 132: ["Last row", "2"]},
    "5b - Non-member re-exports": _make_sheet(YEARS[:2]),
}
POPULATION = [
    ("Location", "Time", "TPopulation1Jan", "TPopulation1July"),
    ("Serbia", 1998, 10, 11),
    ("Croatia", 1998, 4, None),
    ("Montenegro", 1998, 1, 1),
    ("United Arab Emirates", 1998, 2, 3),
    ("United Republic of Tanzania", 1998, 25, 26),
    ("United Republic of Tanzania", 1999, 27, 28),
]


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw").mkdir()
    for name, grid in WORKBOOKS.items():
        (tmp_path / "raw" / f"{name}.xlsx").write_bytes(make_workbook(grid))
    return tmp_path / "raw"


def test_missing_input_is_a_usage_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["build", *(str(tmp_path / name) for name in "abcd")])
    assert "Input does not exist" in capsys.readouterr().err


def test_job_runs_on_ingested_workbooks(spark, raw, tmp_path):
    archive = str(tmp_path / "archive")
    output = str(tmp_path / "output")
    cli.main(["ingest", str(raw), archive])
    cli.main(["run", "top_producers", archive, "--output", output])
    ranked_df = (
        TableStore(spark, output)
        .read("top_producers")
        .select("crop_year_beg", "country", "production_1k_bags")
    )
    assert_same_rows(ranked_df, [(1998, "Tanzania", 100.0), (1999, "Tanzania", 10.0)])


def test_incremental_ingest_adds_release_and_stream_processes_it(spark, tmp_path):
    archive = str(tmp_path / "archive")
    output = str(tmp_path / "output")

    def ingest(batch: str, release_id: int, grid: dict) -> None:
        (tmp_path / batch / "7" / str(release_id)).mkdir(parents=True)
        (
            tmp_path / batch / "7" / str(release_id) / "Gross opening stocks.xlsx"
        ).write_bytes(make_workbook(grid))
        cli.main(["ingest", str(tmp_path / batch), archive])

    ingest("first", 1, _make_crop_sheet("9") | {20: ["withdrawn later"]})
    ingest("corrected", 1, _make_crop_sheet("1"))
    cli.main(["run", "stream_stock_ledger", archive, "--output", output])
    ingest("second", 2, _make_crop_sheet("2"))
    cli.main(["run", "stream_stock_ledger", archive, "--output", output])

    assert_same_rows(
        TableStore(spark, archive).read("report_rows").groupBy("release_id").count(),
        [(1, 6), (2, 6)],
    )
    ledger_df = (
        TableStore(spark, output)
        .read("stock_ledger")
        .select("release_id", "openstock_1k_bags")
    )
    assert_same_rows(ledger_df.dropna(), [(1, 1.0), (2, 2.0)])


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["jobs"])
    listed = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.endswith(".")
    ]
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert listed == sorted(documented)
