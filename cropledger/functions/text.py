"""Parse labels, numbers and years from cell text.

Invalid input yields null instead of raising an error, regardless of the session's ANSI
setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

# Every code point with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)

_PLAIN_NUMBER = r"\A[0-9]{1,30}+(?:\.[0-9]*+)?+\z"
_ANY_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def row_label(cells: Column | str = "cells") -> Column:
    """Return the first cell of a sheet row, stripped of surrounding whitespace."""
    return strip(get(cells, 0))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def number_of(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, ignoring surrounding whitespace.

    A plain cast is too lenient: it accepts ``12f``, ``0x1p3``, ``NaN`` and ``inf``. This runs once per
    cell, so a fast path skips stripping and the overflow check for the common unsigned, unpadded form.
    """
    stripped = strip(text)
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double")).when(
        stripped.rlike(_ANY_NUMBER), finite(stripped.try_cast("double"))
    )


def year_of(text: Column | str) -> Column:
    """Parse the leading four-digit year, so ``1994``, ``1994.0`` and ``1994/95`` all yield 1994."""
    prefix = substring(text, 1, 4)
    return when(prefix.rlike("[0-9]{4}"), prefix.try_cast("int"))


def snake_name(text: Column | str) -> Column:
    """Convert to snake case, e.g. ``Other Milds`` to ``other_milds``. Newlines are removed, not replaced."""
    return lower(translate(text, " \n", "_"))


def harvest_group(section: Column | str) -> Column:
    """Extract the month from a harvest section name, e.g. ``April`` from ``April group``."""
    return replace(section, lit(" group"), lit(""))


def is_workbook_name(file_name: Column) -> Column:
    """Check whether a path relative to a release directory is a non-hidden, top-level ``.xlsx`` file."""
    return (
        file_name.endswith(".xlsx")
        & ~file_name.contains("/")
        & ~file_name.startswith(".")
    )


def dataset_name(file_name: Column | str) -> Column:
    """``1e - Exports - crop year.xlsx`` as ``exports_crop_year``."""
    title = regexp_replace(file_name, r"\A[0-9][a-z] - |\.xlsx\z", "")
    return lower(regexp_replace(title, r"[^\p{L}\p{N}_]+", "_"))
