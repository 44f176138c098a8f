"""Names of the datasets that the jobs recognize."""

OPENING_STOCKS = "gross_opening_stocks"
PRODUCTION = "total_production"
CONSUMPTION = "domestic_consumption"
CROP_EXPORTS = "exports_crop_year"
CALENDAR_EXPORTS = "exports_calendar_year"

IMPORTS = "imports"
RE_EXPORTS = "re_exports"
NON_MEMBER_IMPORTS = "non_member_imports"
NON_MEMBER_RE_EXPORTS = "non_member_re_exports"

GROWER_PRICES = "prices_paid_to_growers"
INDICATOR_PRICES = "indicator_prices"
RETAIL_PRICES = "retail_prices"

# Maps each of the four stock ledger inputs to its source dataset.
LEDGER_INPUTS = {
    "openstock": OPENING_STOCKS,
    "production": PRODUCTION,
    "consumption": CONSUMPTION,
    "exports": CROP_EXPORTS,
}

CROP_YEAR = tuple(LEDGER_INPUTS.values())
MEMBER_TRADE = (IMPORTS, RE_EXPORTS)
NON_MEMBER_TRADE = (NON_MEMBER_IMPORTS, NON_MEMBER_RE_EXPORTS)
TRADE = MEMBER_TRADE + NON_MEMBER_TRADE
