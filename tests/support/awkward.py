"""Generate a small edge-case archive in which nearly every sheet has a data quality issue.

All names, numbers and corrupt files are synthetic.
"""

import calendar
import math
import random
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

from cropledger import datasets
from tests.support.files import (
    Grid,
    csv_text,
    make_sheet_rows,
    make_workbook,
    write_archive,
)

GROUPS = ["April group", "July group", "October group"]
COFFEE_TYPES = ["Other Milds", "Robustas"]
REGIONS = ["Africa", "Europe"]

LAYOUTS = [
    *[
        (name, measure, None, GROUPS, ["Total"])
        for measure, name in datasets.LEDGER_INPUTS.items()
    ],
    (datasets.CALENDAR_EXPORTS, "exports", None, GROUPS, ["Total"]),
    (datasets.IMPORTS, "imports", None, [], ["Union", "Total"]),
    (datasets.RE_EXPORTS, "re_exports", None, [], ["Union", "Total"]),
    (datasets.NON_MEMBER_IMPORTS, "imports", 17, REGIONS, ["Total"]),
    (datasets.NON_MEMBER_RE_EXPORTS, "re_exports", 130, REGIONS, ["Total"]),
    (datasets.GROWER_PRICES, "price_paid", 77, COFFEE_TYPES, ["Total", ""]),
    (datasets.INDICATOR_PRICES, "indicator_price", 125, [], []),
    ("tree_counts", "trees", None, ["Old trees", None], []),
]
LOOKUPS = {
    "sheet_layouts": LAYOUTS,
    "country_aliases": [
        ("producer", "Brava", "Republic of Brava"),
        ("producer", "Republic of Brava", "Alda"),
        ("importer", "Port A", "Ports"),
        ("importer", "Port B", "Ports"),
        ("importer", "Alda", "Nowhere"),
    ],
    "country_regions": [
        ("Nor", "Europe"),
        ("Sud", "Europe"),
        ("Nor/Sud", "Europe"),
        ("Ost", "Africa"),
    ],
    "composite_members": [
        ("Old Union", "Ost"),
        ("Old Union", "Ulm"),
        ("Isles", "Ulm"),
        ("Isles", "Old Union"),
    ],
    "combined_series": [
        ("Nor/Sud", "Nor", "Sud", 1999),
        ("Nor/Ost", "Nor", "Ost", 2002),
        ("Vest/Ulm", "Vest", "Ulm", 1999),
    ],
}

PRODUCERS = ["Alda", "Brava", "Côte d'Or", 'Dun, "Upper"', "Esk\\", "Fál\nIsles", "Gur"]
MEMBERS = ["Union", "Nor", "Sud", "Nor/Sud", "Ost", "Nor/Ost", "Vest", "Vest/Ulm"]
NON_MEMBERS = ["Port A", "Port B", "Ulm", "Old Union", "Ost", "Alda"]
SHEET_BODIES = {
    **{
        name: (GROUPS, PRODUCERS)
        for name in (*datasets.CROP_YEAR, datasets.CALENDAR_EXPORTS)
    },
    **{name: ([None], MEMBERS) for name in datasets.MEMBER_TRADE},
    **{name: (REGIONS, NON_MEMBERS) for name in datasets.NON_MEMBER_TRADE},
    datasets.GROWER_PRICES: (COFFEE_TYPES, [*PRODUCERS, "Alda"]),
    datasets.RETAIL_PRICES: (
        [None],
        ["Nor 1", "Sud\xa0 2", "Ost", "Vest 9", "Nor/Sud", "Nor/Ost"],
    ),
    "tree_counts": (["Old trees"], PRODUCERS[:3]),
    "entrepôt_50": ([None], MEMBERS[:3]),
    "2020": ([None], MEMBERS[:1]),
}
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    "April Group",
    "ALDA",
    "Aldá",
    "Bravo 1",
    "Gu",
    "🌱ur",
    "Total",
    "note " * 60,
]
EDGE_CASE_CELLS = [
    *(
        None,
        None,
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "1,5",
        "12f",
        "0x1p3",
        "1e999",
        "(3)",
        "٣",
    ),
    "0",
    "-0",
    "-4.5",
    "+7",
    " 8.5\xa0",
    "1.5E+02",
    ".5",
    "5.",
    "0.125",
    "99999",
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def cell(self, *key: object) -> str | None:
        if self.chance(0.15):
            return self.random.choice(EDGE_CASE_CELLS)
        rng = self.random if self.chance(0.3) else random.Random(repr(key))
        return f"{rng.uniform(20, 90):.3f}"

    def header(self, dataset: str) -> list[str | None]:
        years = [year for year in range(1996, 2007) if not self.chance(0.08)]
        years += [1999] if self.chance(0.3) else []
        if dataset in datasets.CROP_YEAR:
            periods = [None, *[f"{year}/{(year + 1) % 100:02d}" for year in years]]
        else:
            periods = [
                self.random.choice(["{}", "{}.0"]).format(year) for year in years
            ]
        return [
            "Years",
            *periods,
            self.random.choice([None, None, "Remarks", "2003*", " 2008"]),
        ]

    def table(self, dataset: str) -> Grid:
        header = self.header(dataset)
        markers, countries = SHEET_BODIES[dataset]

        def make_row(label: str | None) -> list[str | None]:
            if label == "Gur" and self.chance(0.4):
                return [label, *["0.1"] * len(header)]
            cells = [
                self.cell(dataset, label, str(period)[:4]) for period in header[1:]
            ]
            padded_label = (
                label
                and self.random.choice(["", "  ", "\xa0", "\t\N{IDEOGRAPHIC SPACE}"])
                + label
            )
            return [padded_label, *cells[: self.random.choice([None] * 7 + [4])]]

        body = [make_row("Stray")] if self.chance(0.4) else []
        if dataset == datasets.CONSUMPTION and header[-1] == "Remarks":
            markers = [*markers[:-1], markers[-1].upper()]
        for position, marker in enumerate(markers):
            body += (
                [make_row(marker) if self.chance(0.7) else [marker]] if marker else []
            )
            for country in countries[position :: len(markers)]:
                body += [
                    make_row(country)
                    for _ in range(self.random.choice([0, 2] + [1] * 9))
                ]
            body += [
                make_row(
                    self.random.choice(
                        EDGE_CASE_LABELS[: self.random.choice([1, None])]
                    )
                )
            ]
            body += [self.random.choice([[], [None, None]])]
        body += [
            make_row("Total"),
            ["1  first note "],
            ["1 second note"],
            ['2 \xa0mixed, "blends"'],
        ]
        body += self.random.choice(
            [[["© footer"]], [["© footer"], []], [make_row("Last")]]
        )
        grid = {1: [f"All about {dataset}"], 2: ["Units", None, " a\r\nb "]}
        grid[self.random.choice([4] * 20 + [3])] = header
        return grid | dict(enumerate(body, start=self.random.choice([5, 6])))

    def indicators(self) -> Grid:
        header = [
            None,
            "Composite \nindicator",
            "Other Milds",
            None,
            "Robustas",
            "Flat",
        ]
        header.append(self.random.choice(["Other\nMilds", "Other \nMilds"]))
        labels = ["March"]
        for year in [*range(1997, 2005), 1999, 2006]:
            labels.append(self.random.choice(["{}", "{}.0", "{} avg"]).format(year))
            for month in calendar.month_name[1:]:
                labels += self.random.choice(
                    [[month]] * 14 + [[], [month] * 2, [f" {month}"], [None]]
                )
        body = [
            [
                label,
                *[
                    "50" if name == "Flat" else self.cell(row_index, name)
                    for name in header[1:]
                ],
            ]
            for row_index, label in enumerate(labels)
        ]
        return {1: ["Indicator prices"], 4: header} | dict(enumerate(body, start=5))

    def release(self, is_complete: bool) -> list[tuple[str, str, Grid]]:
        """Return ``(dataset, file name, grid)`` for each sheet in a release. Some datasets have two sheets."""
        names = [datasets.INDICATOR_PRICES, *SHEET_BODIES]
        if not is_complete:
            names.remove(self.random.choice(names[:3]))
        return [
            (
                name,
                f"{prefix} - {name}.xlsx",
                self.table(name) if name in SHEET_BODIES else self.indicators(),
            )
            for name in names
            for prefix in (["1a", "0z"] if self.chance(0.15) else ["1a"])
        ]

    def population(self) -> list[tuple]:
        parent_ids = {
            "World": None,
            "North": 0,
            "Loop A": 3,
            "Loop B": 2,
            "Own": 4,
            "Basin": 1,
        }
        names = [
            *PRODUCERS[2:],
            "Alda",
            "Alda",
            "Republic of Brava",
            "Ports",
            "Nor",
            "Ost",
            "Ulm",
        ]
        locations = [
            *parent_ids.items(),
            *[(name, [2, 4, 5, 99, 5 + i][i % 5]) for i, name in enumerate(names)],
        ]

        def generate_count() -> float | None:
            edge_cases = [None, 0.0, math.nan, math.inf]
            return (
                self.random.choice(edge_cases)
                if self.chance(0.2)
                else self.random.randint(8, 9000) / 8
            )

        return [
            (
                loc_id,
                parent_id,
                None,
                name,
                year,
                generate_count(),
                generate_count(),
                None,
            )
            for loc_id, (name, parent_id) in enumerate(locations)
            for year in range(1997, 2007)
            if not self.chance(0.05)
        ]


@dataclass(frozen=True)
class EdgeCaseArchive:
    """A generated archive at ``folder``, with a copy at ``decoded`` whose report rows are the decoded workbooks."""

    folder: str
    decoded: str
    tables: dict[str, list[tuple]]


def _generate_report_rows(generator: _DataGenerator) -> list[tuple]:
    releases = [
        (7, -5),
        (7, 3),
        (7, 2**21),
        (7, 2**50),
        (8, 3),
        (8, 4),
        (10**10, 9),
        (-1, 1),
    ]
    years = [2006, 2012, 2008, 2009, 2006, 2009, 2008, 2012]
    rows = []
    for position, (release, year) in enumerate(zip(releases, years)):
        for dataset, file_name, grid in generator.release(
            is_complete=position not in (3, 7)
        ):
            minutes = generator.random.choice([0, 30, 60, 120, 150.0001, 1440, 9**6])
            landed_at = datetime(year, 12, 31) + timedelta(
                minutes=minutes * (year != 2008)
            )
            rows += make_sheet_rows(dataset, grid, release, file_name, landed_at)
    rows = [
        (*row[:-1], row[-1] + timedelta(hours=5)) if generator.chance(0.002) else row
        for row in rows
    ]
    rows += generator.random.choices(rows, k=200)
    generator.random.shuffle(rows)
    return rows


def _population_csv(population: list[tuple], columns: list[str]) -> str:
    column_indexes = {
        "Location": 3,
        "Time": 4,
        "TPopulation1Jan": 5,
        "TPopulation1July": 6,
        "Notes": 7,
    }
    return csv_text(
        [
            columns,
            *[[row[column_indexes[name]] for name in columns] for row in population],
        ],
        "\r\n",
    )


def write_edge_case_archive(folder: Path, seed: int = 1) -> EdgeCaseArchive:
    """Write the edge-case archive and its decoded copy. Only the first three landed releases can be built."""
    generator = _DataGenerator(seed)
    population = generator.population()
    start = datetime(2013, 3, 1)
    landed_releases = [(7, 2**51), (7, 1), (9, 1), (8, 5), (8, 6), (8, 7)]
    files, decoded_rows = [], []
    for release in landed_releases:
        for dataset, file_name, grid in generator.release(
            is_complete=release != (8, 5)
        ):
            delay = timedelta(
                seconds=generator.random.choice(
                    [-0.5, 600, 86_400, 86_400.000001, 10**8]
                )
            )
            published_at = None if generator.chance(0.2) else start
            decoded_grid = {
                row_no: [cell or None for cell in cells]
                for row_no, cells in grid.items()
                if any(cells)
            }
            files.append(
                (*release, file_name, published_at, start + delay, make_workbook(grid))
            )
            decoded_rows += make_sheet_rows(
                dataset, decoded_grid, release, file_name, start + delay
            )
    content = files[0][-1]
    invalid_files = {
        "9z - imports.xlsx": content[:-40],
        "~$a.xlsx": b"",
        "old/imports.xlsx": content,
    }
    invalid_files |= {".imports.xlsx": content, "imports.XLSX": content}
    files += [
        (7, 1, name, start, start - timedelta(days=1), data)
        for name, data in invalid_files.items()
    ]
    files += [(11, 1, "read me.txt", None, start, b"hello")]
    valid_header = ["Notes", "TPopulation1July", "Time", "Location", "TPopulation1Jan"]
    headers = {release: valid_header for release in [*landed_releases[:4], (12, 1)]} | {
        (8, 6): valid_header[:-1]
    }
    population_files = [
        (*release, "population.csv", start, _population_csv(population, columns))
        for release, columns in headers.items()
    ]
    tables = LOOKUPS | {
        "report_rows": _generate_report_rows(generator),
        "workbook_files": generator.random.sample(files + files[:9], len(files) + 9),
        "population_files": population_files + population_files[:1],
        "population_rows": population + population[::7],
    }
    return EdgeCaseArchive(
        write_archive(folder / "archive", **tables),
        write_archive(folder / "decoded", **tables | {"report_rows": decoded_rows}),
        tables,
    )
