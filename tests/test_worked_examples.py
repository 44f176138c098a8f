"""Job tests on small sheets with hand-calculated expected results. All names and numbers are synthetic."""

import calendar
import math

import pytest

from cropledger import datasets
from cropledger.catalog import all_jobs
from tests.support.compare import assert_same_rows
from tests.support.files import make_sheet_rows, write_archive

GROUPS = ["April group", "July group"]
LOOKUPS = {
    "sheet_layouts": [
        *[
            (name, measure, None, GROUPS, ["Total"])
            for measure, name in datasets.LEDGER_INPUTS.items()
        ],
        (datasets.CALENDAR_EXPORTS, "exports", None, GROUPS, ["Total"]),
        (datasets.GROWER_PRICES, "price_paid", None, ["Robustas", "Other Milds"], []),
        (datasets.INDICATOR_PRICES, "indicator_price", None, [], []),
        (datasets.IMPORTS, "imports", None, [], ["Total"]),
        (datasets.RE_EXPORTS, "re_exports", None, [], ["Total"]),
        (datasets.NON_MEMBER_IMPORTS, "imports", 6, ["Europe"], ["Total"]),
    ],
    "combined_series": [("Nor/Sud", "Nor", "Sud", 1991)],
    "composite_members": [("Old Union", "Alda"), ("Old Union", "Ost")],
    "country_aliases": [("producer", "Brava", "Republic of Brava")],
    "country_regions": [("Alda", "Europe")],
    "population_rows": [
        (1, None, "Country", "Alda", 1990, 59.0, 60.0, None),
        (2, None, "Country", "Republic of Brava", 1990, 9.0, 10.0, None),
    ],
}
YEARS = ["Years", "1990", "1991", "1992"]


def table(
    dataset: str,
    *body: list,
    release: tuple[int, int] = (1, 1),
    header: list = YEARS,
    **options,
) -> list[tuple]:
    """Build a sheet whose body starts in row 5 and is followed by a footer."""
    return make_sheet_rows(
        dataset,
        dict(enumerate([header, *body, ["Footer"]], start=4)),
        release,
        **options,
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, *sheets: list[tuple], **tables):
        rows = [row for rows in sheets for row in rows]
        return all_jobs()[name](
            spark, write_archive(tmp_path, report_rows=rows, **LOOKUPS | tables)
        )

    return run_job


def make_restated_releases(*amounts: str | None) -> list[list[tuple]]:
    """Build releases 1, 2, ... for one publisher, each with one figure."""
    releases = enumerate(amounts, start=1)
    return [
        table("imports", ["Alda", amount], release=(1, release_id), header=YEARS[:2])
        for release_id, amount in releases
    ]


def test_retail_prices_strip_footnote_markers_and_attach_footnotes(run):
    body = [
        ["Alda 1", "3.5"],
        ["Brava 2", "4"],
        ["Port 12", "5"],
        ["Ost", "n/a"],
        ["1  Soluble"],
        ["1 Later"],
    ]
    assert_same_rows(
        run("tidy_retail_prices", table("retail_prices", *body, header=YEARS[:2])).drop(
            "publisher_id", "release_id"
        ),
        [
            (5, 2, "Alda", 1990, 3.5, "Soluble"),
            (6, 2, "Brava", 1990, 4.0, None),
            (7, 2, "Port 12", 1990, 5.0, None),
        ],
    )


def test_combined_figure_is_split_by_ratio_of_later_totals(run):
    rows = table(
        "imports",
        ["Nor/Sud", "50", "10"],
        ["Nor", None, "10", "70"],
        ["Sud", "0", "10", "10"],
    )
    assert_same_rows(
        run("split_combined_series", rows).select(
            "country", "calendar_year", "estimate", "fills_gap"
        ),
        [
            ("Nor", 1990, 40.0, True),
            ("Sud", 1990, 10.0, False),
            ("Nor", 1991, 8.0, False),
            ("Sud", 1991, 2.0, False),
            ("Nor", 1992, None, False),
            ("Sud", 1992, None, False),
        ],
    )


def test_yearly_shares_start_when_the_pair_reports_separately(run):
    rows = table("imports", ["Nor", "1", "30", "5"], ["Sud", "1", "10"])
    shares = run("yearly_pair_shares", rows).select(
        "calendar_year", "pair_total", "year_share"
    )
    assert_same_rows(shares, [(1991, 40.0, 0.75), (1992, None, None)])


def test_missing_figures_are_forward_filled_across_releases_per_publisher(run):
    other_publisher_sheet = table(
        "imports", ["Alda", "9"], release=(2, 0), header=YEARS[:2]
    )
    patched = run(
        "patch_missing_figures",
        *make_restated_releases(None, "5", "0", "n/a", None, "7"),
        other_publisher_sheet,
    )
    assert_same_rows(
        patched.filter("publisher_id = 1").select(
            "release_id", "amount", "source_release_id"
        ),
        [
            (1, None, None),
            (2, 5.0, 2),
            (3, 0.0, 3),
            (4, 0.0, 3),
            (5, 0.0, 3),
            (6, 7.0, 6),
        ],
    )


def test_revisions_are_relative_to_previous_release(run):
    changes = run(
        "release_revisions", *make_restated_releases("5", "5.0", "6", None, "6")
    )
    assert_same_rows(
        changes.select(
            "release_id",
            "previous_release_id",
            "change_kind",
            "old_amount",
            "new_amount",
        ),
        [
            (3, 2, "revised", 5.0, 6.0),
            (4, 3, "removed", 6.0, None),
            (5, 4, "added", None, 6.0),
        ],
    )


def test_version_spans_gaps_and_reverted_amount_starts_new_version(run):
    history = run(
        "figure_history", *make_restated_releases("12", None, "12.0", "13", "12")
    )
    assert_same_rows(
        history.select(
            "version_no", "amount", "from_release_id", "to_release_id", "times_reported"
        ),
        [(1, 12.0, 1, 4, 2), (2, 13.0, 4, 5, 1), (3, 12.0, 5, None, 1)],
    )


@pytest.mark.parametrize(
    ("amounts", "revised", "change"),
    [(("1", "2", "1"), 1, 0.0), (("1", "1.0"), 0, 0.0), (("2", "1"), 1, -math.log(2))],
)
def test_revision_is_counted_even_if_reverted(run, amounts, revised, change):
    assert_same_rows(
        run("revision_profile", *make_restated_releases(*amounts)),
        [(1, "imports", 1, revised, change, abs(change))],
    )


CROP_SHEETS = [
    table(
        datasets.OPENING_STOCKS,
        ["Alda", "10", "25"],
        ["Brava", "5", "2"],
        ["Ost", "4", "1"],
        header=YEARS[:3],
    ),
    table(datasets.PRODUCTION, ["Alda", "100"], ["Brava", "10"], ["Ost", "6"]),
    table(datasets.CONSUMPTION, ["Alda", "20"], ["Brava", "8"], ["Ost", "n/a"]),
    table(
        datasets.CROP_EXPORTS,
        ["Alda", "60"],
        ["Brava", "10"],
        ["Ost", "1"],
        ["Isles", "3", None, "4"],
    ),
]


def test_waterfall_reconciles_consecutive_opening_stocks(run):
    assert_same_rows(
        run("stock_waterfall", *CROP_SHEETS).drop("publisher_id", "release_id"),
        [
            (1990, 1, "openstock", 15.0, 0.0, 15.0),
            (1990, 2, "production", 110.0, 15.0, 125.0),
            (1990, 3, "imports", 3.0, 125.0, 128.0),
            (1990, 4, "adjusted_up", 2.0, 128.0, 130.0),
            (1990, 5, "consumption", -28.0, 130.0, 102.0),
            (1990, 6, "exports", -70.0, 102.0, 32.0),
            (1990, 7, "adjusted_down", -5.0, 32.0, 27.0),
        ],
    )


def test_incomplete_balance_lists_missing_inputs(run):
    incomplete = run("incomplete_balances", *CROP_SHEETS).filter("crop_year = '1990'")
    assert_same_rows(
        incomplete.select("country", "missing_inputs", "stock_adj_1k_bags"),
        [("Ost", "consumption", 1.0)],
    )


def test_flows_without_opening_stocks_are_reported_as_dropped(run):
    dropped_keys = run("ledger_dropped_keys", *CROP_SHEETS)
    assert_same_rows(
        dropped_keys.select(
            "dataset",
            "country",
            "lost_figures",
            "lost_1k_bags",
            "first_year",
            "last_year",
        ),
        [(datasets.CROP_EXPORTS, "Isles", 2, 7.0, 1990, 1992)],
    )


def test_harvest_group_conflicts_ignore_footnotes(run):
    footnote = ["1 Provisional figures"]
    stocks = table(
        datasets.OPENING_STOCKS,
        ["April group"],
        ["Alda", "1"],
        ["July group"],
        ["Brava", "1"],
        footnote,
    )
    production = table(
        datasets.PRODUCTION, ["April group"], ["Alda", "1"], ["Brava", "1"], footnote
    )
    assert_same_rows(
        run("harvest_group_conflicts", stocks, production),
        [(1, 1, datasets.PRODUCTION, "Brava", "April group", "July group")],
    )


def test_layout_audit_ignores_section_marker_in_footer(run):
    grid = {4: YEARS, 5: ["Alda", "1"], 6: ["Brava", "2"], 7: ["April group"]}
    malformed_sheet = table(
        datasets.CONSUMPTION,
        ["Alda", "1"],
        ["April group"],
        header=["Years", "1990", "1990/91", "Note"],
    )
    assert_same_rows(
        run(
            "sheet_layout_audit",
            make_sheet_rows(datasets.PRODUCTION, grid),
            malformed_sheet,
        ),
        [
            (1, 1, datasets.PRODUCTION, 3, 0, 0, 2, 0, 0, True),
            (1, 1, datasets.CONSUMPTION, 2, 1, 1, 1, 1, 0, False),
        ],
    )


def test_classifies_rows_by_role_and_section(run):
    rows = make_sheet_rows(datasets.PRODUCTION, {1: ["Title"]})
    rows += table(
        datasets.PRODUCTION,
        ["Ost", "1"],
        ["July group"],
        [" Alda\t", "1"],
        [None],
        ["Total", "2"],
    )
    assert_same_rows(
        run("classify_sheet_rows", rows).select(
            "row_no", "row_role", "label", "section"
        ),
        [
            (1, "preamble", "Title", None),
            (4, "header", "Years", None),
            (5, "entry", "Ost", None),
            (6, "marker", "July group", "July group"),
            (7, "entry", "Alda", "July group"),
            (8, "blank", None, None),
            (9, "dropped", "Total", "July group"),
            (10, "footer", "Footer", None),
        ],
    )


def test_tidy_figures_keep_source_cell_lineage(run):
    rows = table(
        "imports",
        ["Alda", "x", "1,5", " 2e1"],
        ["Total", "9"],
        header=["Years", "Note", "1990.0", "1991/92"],
    )
    assert_same_rows(
        run("tidy_reports", rows).select(
            "row_no", "col_no", "header_text", "period_year", "cell_text", "amount"
        ),
        [(5, 3, "1990.0", 1990, "1,5", None), (5, 4, "1991/92", 1991, " 2e1", 20.0)],
    )


def test_reconciliation_assigns_first_matching_outcome_to_each_number(run):
    header = ["Years", "1990", "Note"]
    sheets = [
        table("imports", ["Alda", "1", "2"], file_name="a.xlsx"),
        table(
            "imports",
            ["Alda", "-3", "4"],
            ["Ost", "0"],
            ["Nor/Sud", "5"],
            ["Total", "6", "7"],
            header=header,
        )
        * 2,
        table(
            datasets.NON_MEMBER_IMPORTS,
            ["Europe", "8"],
            ["Nor/Sud", "9"],
            ["Late", "10", "11"],
            header=header,
        ),
        table("memo", ["12", "13", "n/a"]),
    ]
    assert_same_rows(
        run("source_number_reconciliation", *sheets).drop(
            "publisher_id", "release_id", "dataset"
        ),
        [
            ("a.xlsx", "superseded", 2, 1, 3.0),
            ("imports.xlsx", "kept", 2, 2, 3.0),
            ("imports.xlsx", "unused_column", 2, 2, 11.0),
            ("imports.xlsx", "combined", 1, 1, 5.0),
            ("imports.xlsx", "subtotal", 1, 1, 6.0),
            ("non_member_imports.xlsx", "subtotal", 1, 1, 8.0),
            ("non_member_imports.xlsx", "kept", 1, 1, 9.0),
            ("non_member_imports.xlsx", "cut", 2, 1, 21.0),
            ("memo.xlsx", "unclaimed", 1, 1, 13.0),
        ],
    )


def indicators(*years: tuple[str, str, list[float]]) -> list[tuple]:
    """Build a sheet of two identically priced indicators from (year, annual price, monthly quotes from January)."""
    body = []
    for year, annual_price, quotes in years:
        month_rows = [
            [month, str(quote), str(quote)]
            for month, quote in zip(calendar.month_name[1:], quotes)
        ]
        body += [[year, annual_price, annual_price], *month_rows]
    return table(
        datasets.INDICATOR_PRICES,
        *body,
        header=[None, "Robustas", "Composite indicator"],
    )


def make_yearly_sheet(dataset: str, *body: list) -> list[tuple]:
    """Build a sheet with enough year columns, starting at 1990, to fit its longest row."""
    header = ["Years", *map(str, range(1990, 1989 + max(map(len, body))))]
    return table(
        dataset,
        *[[None if cell is None else str(cell) for cell in row] for row in body],
        header=header,
    )


POUNDS_PER_THOUSAND_BAGS = 60_000 * 2.20462262185
TRADE_SHEETS = [
    make_yearly_sheet(datasets.IMPORTS, ["Alda", 6], ["Isles", 1]),
    make_yearly_sheet(datasets.RE_EXPORTS, ["Alda", 2]),
    make_yearly_sheet(datasets.NON_MEMBER_IMPORTS, ["Europe"], ["Ost", 3]),
    make_yearly_sheet(datasets.CALENDAR_EXPORTS, ["Brava", 18]),
]
GROWER_PRICE_SHEET = make_yearly_sheet(
    datasets.GROWER_PRICES,
    ["Robustas"],
    ["Alda", 40],
    ["Brava", 60],
    ["Other Milds"],
    ["Brava", 80],
)
SINGLE_PRICE_SHEET = indicators(("1990", "50", []))

# Job name -> (input sheets for a single release, expected rows without publisher_id and release_id).
EXAMPLES = {
    "annual_indicator_prices": (
        [indicators(("1990", "100", [99, 101.5] * 6), ("1991", "90", []))],
        [
            (name, *row)
            for name in ("robustas", "composite_indicator")
            for row in [
                (1990, 100.0, 12, 100.25, True, True),
                (1991, 90.0, 0, None, False, None),
            ]
        ],
    ),
    "composite_trade_totals": (
        TRADE_SHEETS,
        [
            ("imports", "Old Union", 1990, 2, 9.0, None),
            ("re_exports", "Old Union", 1990, 1, 2.0, None),
        ],
    ),
    "crop_to_calendar_exports": (
        [
            make_yearly_sheet(
                datasets.CROP_EXPORTS,
                ["April group"],
                ["Alda", 4, 8],
                ["July group"],
                ["Brava", 4, 8],
            ),
            make_yearly_sheet(datasets.CALENDAR_EXPORTS, ["Alda", 1, 14]),
        ],
        [
            ("Alda", "April", 1991, 7.0, 14.0, 0.5),
            ("Brava", "July", 1991, 6.0, None, None),
        ],
    ),
    "export_concentration": (
        [
            make_yearly_sheet(
                datasets.CALENDAR_EXPORTS,
                ["Brava", 4],
                ["Alda", 4],
                ["Ost", 1],
                ["Isles", 1],
                ["Nor", -5],
            )
        ],
        [(1990, 4, 0.34, 0.9, "Alda")],
    ),
    "export_value": (
        [
            make_yearly_sheet(datasets.CALENDAR_EXPORTS, ["Brava", 1], ["Ost", 2]),
            GROWER_PRICE_SHEET,
            SINGLE_PRICE_SHEET,
        ],
        [
            (
                "Brava",
                1990,
                POUNDS_PER_THOUSAND_BAGS,
                2,
                0.7 * POUNDS_PER_THOUSAND_BAGS,
                0.5 * POUNDS_PER_THOUSAND_BAGS,
            ),
            ("Ost", 1990, 2 * POUNDS_PER_THOUSAND_BAGS, 0, None, None),
        ],
    ),
    "grower_price_share": (
        [GROWER_PRICE_SHEET, SINGLE_PRICE_SHEET],
        [
            ("Robustas", "Alda", 1990, "robustas", 40.0, 50.0, 10.0, 0.8, 2),
            ("Robustas", "Brava", 1990, "robustas", 60.0, 50.0, -10.0, 1.2, 1),
        ],
    ),
    "interpolate_gaps": (
        [make_yearly_sheet("imports", ["Alda", None, 3, "n/a", None, 9, None])],
        [
            ("imports", "", "Alda", 1992, 1991, 1994, 5.0),
            ("imports", "", "Alda", 1993, 1991, 1994, 7.0),
        ],
    ),
    "net_imports_per_capita": (
        TRADE_SHEETS,
        [
            ("Europe", "Alda", "member", 1990, 240_000.0, 1 / 3, 4.0),
            (None, "Isles", "member", 1990, 60_000.0, None, None),
            ("Europe", "Ost", "non-member", 1990, 180_000.0, None, None),
        ],
    ),
    "per_capita_supply": (
        [make_yearly_sheet(datasets.PRODUCTION, ["Alda", 3], ["Brava", 1], ["Ost", 9])],
        [
            (datasets.PRODUCTION, "", "Alda", 1990, 60_000.0, 3.0, 2),
            (datasets.PRODUCTION, "", "Brava", 1990, 10_000.0, 6.0, 1),
            (datasets.PRODUCTION, "", "Ost", 1990, None, None, None),
        ],
    ),
    "price_pass_through": (
        [
            make_yearly_sheet(
                datasets.GROWER_PRICES,
                ["Robustas"],
                ["Alda", 2, 4, 6, 8, 10],
                ["Brava", 1, 2, 3, 4],
            ),
            indicators(*[(str(1989 + n), str(n * n), []) for n in range(1, 6)]),
        ],
        [("Robustas", "Alda", "robustas", 5, 0.5, 1.0)],
    ),
    "price_forecast": (
        [
            indicators(
                ("1990", "1", [2, 8] * 6), ("1991", "1", [2, 8] * 6), ("1992", "1", [2])
            )
        ],
        [
            (
                name,
                horizon,
                1992 + horizon // 12,
                horizon % 12 + 1,
                24,
                -1.0,
                8.0 if horizon % 2 else 2.0,
            )
            for name in ("robustas", "composite_indicator")
            for horizon in range(1, 13)
        ],
    ),
    "price_seasonality": (
        [
            indicators(
                ("1990", "1", [1, 3] * 6), ("1991", "1", [5] * 12), ("1992", "1", [99])
            )
        ],
        [
            (name, month, 2, *((0.75, 0.5, 1.0) if month % 2 else (1.25, 1.0, 1.5)))
            for name in ("robustas", "composite_indicator")
            for month in range(1, 13)
        ],
    ),
    "price_volatility": (
        [indicators(("1990", "1", [80, 60]))],
        [
            (name, 1990, *row)
            for name in ("robustas", "composite_indicator")
            for row in [
                (1, 80.0, None, None, 0.0),
                (2, 60.0, math.log(0.75), None, 0.25),
            ]
        ],
    ),
    "production_growth": (
        [make_yearly_sheet(datasets.PRODUCTION, ["Alda", 10, 15, None, None, None, 5])],
        [
            ("", "Alda", 1990, 10.0, None, 10.0, 1, False),
            ("", "Alda", 1991, 15.0, 0.5, 12.5, 2, True),
            ("", "Alda", 1995, 5.0, None, 10.0, 2, False),
        ],
    ),
    "production_trend": (
        [
            make_yearly_sheet(
                datasets.PRODUCTION,
                ["Alda", 1, 3, 2, 5, 4],
                ["Brava", *[7] * 5],
                ["Ost", 1, 2, 3, 4],
            )
        ],
        [("", "Alda", 5, 0.8, 0.64, 1995, 5.4), ("", "Brava", 5, 0.0, None, 1995, 7.0)],
    ),
    "regional_trade_cube": (
        TRADE_SHEETS,
        [
            (1990, "Europe", "member", 1, 6.0, 2.0, 0.6),
            (1990, "Europe", "non-member", 1, 3.0, 0.0, 0.3),
            (1990, "none", "member", 1, 1.0, 0.0, 0.1),
            (1990, "Europe", "all", 2, 9.0, 2.0, 0.9),
            (1990, "none", "all", 1, 1.0, 0.0, 0.1),
            (1990, "all", "member", 2, 7.0, 2.0, 0.7),
            (1990, "all", "non-member", 1, 3.0, 0.0, 0.3),
            (1990, "all", "all", 3, 10.0, 2.0, 1.0),
        ],
    ),
    "repeated_key_report": (
        [
            make_yearly_sheet(
                "imports",
                ["Alda", 2],
                ["Alda", "2.0"],
                ["Alda"],
                ["Alda", 5],
                ["Brava", 1],
            )
            * 2
        ],
        [("imports", "", "Alda", 1990, 4, 2, 2.0, 5.0)],
    ),
    "retail_markup": (
        [make_yearly_sheet("retail_prices", ["Alda 1", 2, 3]), SINGLE_PRICE_SHEET],
        [("Alda", 1990, 2.0, 0.5, 1.5, 4.0), ("Alda", 1991, 3.0, None, None, None)],
    ),
    "shortfall_spells": (
        [
            *[
                make_yearly_sheet(name, ["Alda", 1, 1, 1, 1])
                for name in datasets.CROP_YEAR
                if name != datasets.CROP_EXPORTS
            ],
            make_yearly_sheet(datasets.CROP_EXPORTS, ["Alda", 3, 4, 1, 2]),
        ],
        [("Alda", 1990, 1991, 2, 5.0, 3.0), ("Alda", 1993, 1993, 1, 1.0, 1.0)],
    ),
    "world_trade_balance": (TRADE_SHEETS, [(1990, 18.0, 2.0, 10.0, 0.5)]),
    "unmatched_countries": (
        [make_yearly_sheet(datasets.PRODUCTION, ["Brava", 1, 1, 1], ["alda", 1])],
        [
            (
                "producer",
                "Brava",
                "Republic of Brava",
                "missing_year",
                2,
                1,
                1991,
                1992,
            ),
            ("producer", "alda", "alda", "unknown_name", 1, 1, 1990, 1990),
        ],
    ),
    "alias_suggestions": (
        [
            make_yearly_sheet(
                "imports",
                ["Alda", 1],
                ["ALDA", 1, 1],
                ["Bravaa", 1],
                ["Far away land", 1],
            )
        ],
        [("ALDA", 1, "Alda", 0, 2), ("Bravaa", 1, "Brava", 1, 1)],
    ),
    "frequent_labels": (
        [
            make_yearly_sheet("imports", ["Alda"], [" Alda"], [""]) * 2,
            SINGLE_PRICE_SHEET,
        ],
        [("Alda", 2, 3), ("Footer", 1, 3)],
    ),
    "lookup_audit": (
        [make_yearly_sheet("imports", ["Alda", 1], ["Nor", 1], ["Sud"])],
        [
            ("alias_never_reported", "Brava"),
            ("composite_member_unknown", "Ost"),
            ("importer_without_region", "Nor"),
            ("pair_name_never_reported", "Nor/Sud"),
            ("pair_name_never_reported", "Sud"),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(run, name):
    sheets, expected = EXAMPLES[name]
    assert_same_rows(run(name, *sheets).drop("publisher_id", "release_id"), expected)


def test_number_format_change_marks_sheet_as_changed(run):
    assert_same_rows(
        run("changed_sheets", *make_restated_releases("5", "5", "5.0")).drop(
            "publisher_id", "dataset"
        ),
        [(1, None, None, "new"), (2, 1, 0, "unchanged"), (3, 2, 1, "changed")],
    )


def test_consensus_counts_each_publisher_once(run):
    other_publisher_sheet = table(
        "imports", ["Alda", "9"], release=(2, 0), header=YEARS[:2]
    )
    consensus = run(
        "publisher_consensus",
        *make_restated_releases("1", "1", "4", None),
        other_publisher_sheet,
    )
    assert_same_rows(consensus, [("imports", "", "Alda", 1990, 2, 6.5, 4.0, 9.0)])
