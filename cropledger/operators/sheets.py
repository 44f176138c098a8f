"""Filter classified sheet rows and unpivot them into cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, posexplode

from cropledger.datasets import INDICATOR_PRICES
from cropledger.execution import broadcast_if_small
from cropledger.functions.text import number_of
from cropledger.keys import REPORT, SHEET

# Numeric sort key that puts a sheet's cells in column-major order.
SHEET_POSITION = "shiftleft(CAST(col_no AS bigint), 40) + row_no"


def current_sheets(rows: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each report's current sheet, without reading the ``cells`` column."""
    return rows.groupBy(*REPORT).agg(F.max("file_name").alias("file_name"))


def filter_rows_with_layout(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the rows whose ``dataset`` has a layout."""
    return rows.join(broadcast_if_small(layouts), "dataset", "left_semi")


def unclaimed(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the rows whose ``dataset`` has no layout."""
    return rows.join(broadcast_if_small(layouts), "dataset", "left_anti")


def has_numeric_cell(cells: Column | None = None) -> Column:
    """Check whether any of ``cells`` is numeric. Defaults to all cells in the row except the first."""
    cells = expr("slice(cells, 2, size(cells))") if cells is None else cells
    return exists(cells, lambda cell: number_of(cell).isNotNull())


def cut_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows that contain a number but are excluded from the tidy tables as footer rows."""
    return (
        sheets.filter("has_layout AND row_role = 'footer'")
        .filter(has_numeric_cell())
        .select(*SHEET, "row_no", "cells")
    )


def unpivot(sheets: DataFrame, headers_col: str, variable_col: str) -> DataFrame:
    """Unpivot to one row per sheet row and value column with a non-null header in the ``headers_col`` array.

    The header is output as ``variable_col``, along with ``col_no``, ``header_text``, ``cell_text`` and
    ``amount``. Empty cells and cells past the end of the row still produce a row, with nulls.
    """
    cell = expr("get(cells, offset)")
    return (
        sheets.select("*", posexplode(headers_col).alias("offset", variable_col))
        .filter(f"offset > 0 AND {variable_col} IS NOT NULL")
        .withColumns(
            {
                "col_no": expr("offset + 1"),
                "header_text": expr("get(header, offset)"),
                "cell_text": cell,
                "amount": number_of(cell),
            }
        )
        .drop("offset", "cells", "header", "header_years")
    )


def unpivot_years(sheets: DataFrame) -> DataFrame:
    """Unpivot the columns whose header starts with a year, which becomes ``period_year``."""
    return unpivot(sheets, "header_years", "period_year")


def filter_year_by_country(sheets: DataFrame, *datasets: str) -> DataFrame:
    """Return the classified rows of year-by-country sheets, restricted to ``datasets`` if given."""
    tabular = sheets.filter(f"has_layout AND dataset != '{INDICATOR_PRICES}'")
    return tabular.filter(col("dataset").isin(*datasets)) if datasets else tabular


def filter_entry_rows(sheets: DataFrame, *datasets: str) -> DataFrame:
    """Return the entry rows of year-by-country sheets, excluding headings, totals and rows outside the body."""
    return filter_year_by_country(sheets, *datasets).filter("row_role = 'entry'")


def figures(sheets: DataFrame, *datasets: str) -> DataFrame:
    """Unpivot to one row per entry and year column, renaming ``label`` to ``country``.

    Duplicates and empty cells are preserved.
    """
    return unpivot_years(filter_entry_rows(sheets, *datasets)).withColumnRenamed(
        "label", "country"
    )


def explode_cells(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per non-empty cell, with ``keys``, ``row_no``, ``col_no`` and ``cell_text``."""
    return (
        rows.select(*keys, "row_no", posexplode("cells").alias("offset", "cell_text"))
        .filter("cell_text != ''")
        .selectExpr(*keys, "row_no", "offset + 1 AS col_no", "cell_text")
    )
