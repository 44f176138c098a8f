"""Preset lookups for the real-world coffee yearbook tables and United Nations location names.

These let a build run without user-supplied lookup tables.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropledger import datasets
from cropledger.operators.population import IMPORTERS, PRODUCERS
from cropledger.sources.tables import SCHEMAS, Lookups

# Section headers in the producer, grower price and non-member sheets.
HARVEST_GROUPS = ["April group", "July group", "October group"]
COFFEE_TYPES = ["Colombian Milds", "Other Milds", "Brazilian Naturals", "Robustas"]
REGIONS = [
    "Africa",
    "Asia & Oceania",
    "Caribbean",
    "Central America & Mexico",
    "Europe",
    "North America",
    "South America",
]

# Per dataset: measure name, section markers, totals and aggregates to drop. No layout sets a last
# row, since sheets grow between releases.
SHEET_LAYOUTS = [
    (datasets.PRODUCTION, "production", HARVEST_GROUPS, ["Total"]),
    (datasets.CONSUMPTION, "consumption", HARVEST_GROUPS, ["Total"]),
    (datasets.OPENING_STOCKS, "openstock", HARVEST_GROUPS, ["Total"]),
    (datasets.CROP_EXPORTS, "exports", HARVEST_GROUPS, ["Total"]),
    (datasets.CALENDAR_EXPORTS, "exports", HARVEST_GROUPS, ["Total"]),
    (datasets.IMPORTS, "imports", [], ["European Union", "Total"]),
    (datasets.RE_EXPORTS, "re_exports", [], ["European Union", "Total"]),
    (datasets.GROWER_PRICES, "price_paid", COFFEE_TYPES, ["Total", ""]),
    (datasets.INDICATOR_PRICES, "indicator_price", [], []),
    (
        datasets.NON_MEMBER_IMPORTS,
        "imports",
        REGIONS,
        ["China, People's Republic of", "Total"],
    ),
    (
        datasets.NON_MEMBER_RE_EXPORTS,
        "re_exports",
        REGIONS,
        ["China, People's Republic of", "Total"],
    ),
]

# Maps country names in the reports to location names in the population source.
COUNTRY_ALIASES = {
    PRODUCERS: {
        "Democratic Republic of Congo": "Democratic Republic of the Congo",
        "Tanzania": "United Republic of Tanzania",
        "Trinidad & Tobago": "Trinidad and Tobago",
        "Venezuela": "Venezuela (Bolivarian Republic of)",
    },
    IMPORTERS: {
        "Abu Dhabi": "United Arab Emirates",
        "China (Mainland)": "China",
        "Democratic People's Republic of Korea": "Dem. People's Republic of Korea",
        "Dubai": "United Arab Emirates",
        "Hong Kong": "China, Hong Kong SAR",
        "Macao": "China, Macao SAR",
        "Micronesia (Federated States of)": "Micronesia",
        "Saint Vincent & the Grenadines": "Saint Vincent and the Grenadines",
        "Taiwan": "China, Taiwan Province of China",
        "Turkey": "Türkiye",
        "USSR": "Russian Federation",
    },
}

# Member importers by region.
MEMBER_IMPORTERS = {
    "Africa": ["Tunisia"],
    "Asia & Oceania": ["Japan"],
    "Europe": [
        "Austria",
        "Belgium",
        "Belgium/Luxembourg",
        "Bulgaria",
        "Croatia",
        "Cyprus",
        "Czechia",
        "Denmark",
        "Estonia",
        "Finland",
        "France",
        "Germany",
        "Greece",
        "Hungary",
        "Ireland",
        "Italy",
        "Latvia",
        "Lithuania",
        "Luxembourg",
        "Malta",
        "Netherlands",
        "Norway",
        "Poland",
        "Portugal",
        "Romania",
        "Russian Federation",
        "Slovakia",
        "Slovenia",
        "Spain",
        "Sweden",
        "Switzerland",
        "United Kingdom",
    ],
    "North America": ["United States of America"],
}

# Maps each former state to the locations that are summed to get its population.
FORMER_STATES = {
    "Netherlands Antilles (former)": [
        "Aruba",
        "Bonaire",
        "Curacao",
        "Netherlands Antilles",
        "Saba",
        "Sint Eustatius",
        "Sint Maarten (Dutch part)",
    ],
    "Yugoslavia SFR": [
        "Bosnia and Herzegovina",
        "Croatia",
        "Macedonia",
        "Serbia",
        "Slovenia",
    ],
}

# Country pairs reported as a single series, with the first year they report separately.
COMBINED_SERIES = [("Belgium/Luxembourg", "Belgium", "Luxembourg", 1999)]


def _literal_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan so Spark knows their size."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema=schema))


def coffee_lookups(spark: SparkSession) -> Lookups:
    rows_by_table = {
        "sheet_layouts": [
            (dataset, measure, None, *labels)
            for dataset, measure, *labels in SHEET_LAYOUTS
        ],
        "country_aliases": [
            (alias_set, *alias)
            for alias_set, aliases in COUNTRY_ALIASES.items()
            for alias in aliases.items()
        ],
        "country_regions": [
            (country, region)
            for region, countries in MEMBER_IMPORTERS.items()
            for country in countries
        ],
        "composite_members": [
            (state, member)
            for state, members in FORMER_STATES.items()
            for member in members
        ],
        "combined_series": COMBINED_SERIES,
    }
    return Lookups(
        **{
            name: _literal_table(spark, name, rows)
            for name, rows in rows_by_table.items()
        }
    )
