"""Infer a sheet's structure from the position of its rows.

A sheet has a title, a header, a body split into sections by marker rows, and a footer. The header is
stored as an array column on each row, so the schema is fixed and a new year only adds rows.

Classification needs one shuffle of whole sheet rows. Downstream steps keyed by release (selecting
facts, aligning measures, windows over a series) reuse that partitioning, so the far more numerous
cells are not shuffled. A large publisher is distributed across its many releases; a single release
that is too large for one task is detected by its row count and split into blocks.
"""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    lit,
    spark_partition_id,
    transform,
)

from cropledger.datasets import INDICATOR_PRICES
from cropledger.execution import (
    broadcast_if_small,
    is_known_small,
    build_key_filter,
    spread,
    union_copartitioned,
)
from cropledger.functions.text import row_label, snake_name, year_of
from cropledger.keys import RELEASE, REPORT, SHEET
from cropledger.storage.scratch import materialize

HEADER_ROW = 4

# Maximum rows of one release per task. Sheets of larger releases are split into blocks of ``BLOCK_ROWS``.
# A wide row counts once for every ``ROW_CELLS`` cells.
MAX_RELEASE_ROWS = 1 << 18
ROW_CELLS = 64
BLOCK_ROWS = 1 << 14

_ROW_KEY = (*SHEET, "row_no")

_NO_LAYOUT_DEFAULTS = (
    "false AS has_layout",
    "CAST(NULL AS int) AS last_row",
    "CAST(NULL AS array<string>) AS markers",
    "CAST(NULL AS array<string>) AS drop_labels",
)

_ROLE_BY_CONTENT = f"""
    CASE WHEN array_max(cells) IS NULL THEN 'blank'
         WHEN row_no < {HEADER_ROW} THEN 'preamble'
         WHEN row_no = {HEADER_ROW} THEN 'header'
         WHEN row_no > last_row THEN 'footer'
         WHEN dataset = '{INDICATOR_PRICES}' THEN if(label_year IS NULL, 'month', 'year')
         WHEN array_contains(markers, label) THEN 'marker'
         WHEN array_contains(drop_labels, label) THEN 'dropped'
         ELSE 'entry' END"""

_ROLE_BY_POSITION = f"""
    if(last_row IS NULL AND is_last AND row_no > {HEADER_ROW} AND role != 'blank', 'footer', role)"""

# Output column -> (source role, source column), filled from the nearest row at or above with that role.
_FORWARD_FILL_COLUMNS = {
    "section": ("marker", "label"),
    "marker_row": ("marker", "row_no"),
    "block_year": ("year", "label_year"),
    "header": ("header", "cells"),
    "header_years": ("header", "years"),
    "header_names": ("header", "names"),
}


def _with_row_attributes(rows: DataFrame, layouts: DataFrame | None) -> DataFrame:
    """Add the columns that depend only on the row itself and its layout."""
    if layouts is None:
        rows = rows.selectExpr("*", *_NO_LAYOUT_DEFAULTS)
    else:
        rules = layouts.selectExpr(
            "dataset", "true AS has_layout", "last_row", "markers", "drop_labels"
        )
        rows = rows.join(broadcast_if_small(rules), "dataset", "left")
    header = expr(f"if(row_no = {HEADER_ROW}, cells, NULL)")
    return rows.withColumns(
        {
            "label": row_label(),
            "label_year": year_of(get("cells", 0)),
            "years": transform(header, year_of),
            "names": transform(header, snake_name),
        }
    ).selectExpr("*", f"{_ROLE_BY_CONTENT} AS role")


def _deduplicate_and_forward_fill(
    annotated_rows: DataFrame, group: tuple[str, ...]
) -> DataFrame:
    """Forward-fill each ``group`` in a single pass, dropping duplicate rows and superseded sheets.

    The current sheet sorts first, so it is never filled with values from another sheet.
    """
    window_spec = (
        f"PARTITION BY {', '.join(group)}, has_layout ORDER BY file_name DESC, row_no"
    )
    running_window = f"({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        annotated_rows.selectExpr(
            "*",
            f"file_name = first(file_name) OVER {running_window} AS is_current",
            f"lead(file_name) OVER ({window_spec}) IS DISTINCT FROM file_name AS is_last",
            f"lead(row_no) OVER ({window_spec}) AS next_row",
            *[
                f"last(if(role = '{role}', {source_col}, NULL), true) OVER {running_window} AS {output_col}"
                for output_col, (role, source_col) in _FORWARD_FILL_COLUMNS.items()
            ],
        )
        .filter("is_current AND (is_last OR next_row != row_no)")
        .selectExpr(
            *dict.fromkeys([*SHEET, *group, "has_layout", "row_no", "cells", "label"]),
            f"{_ROLE_BY_POSITION} AS row_role",
            *_FORWARD_FILL_COLUMNS,
        )
    )


def classify_rows(
    rows: DataFrame, layouts: DataFrame | None, *, keep_superseded: bool = False
) -> DataFrame:
    """Assign a role to each distinct report row and forward-fill context from the rows above it.

    The result has the sheet's keys, ``row_no``, ``cells`` and:

    - ``label``: the stripped first cell.
    - ``row_role``: blank, preamble, header, footer, year, month, marker, dropped or entry. Without
      a fixed ``last_row`` in the layout, the sheet's final row is its footer.
    - ``section`` and ``marker_row``: the label and row number of the nearest marker at or above.
    - ``block_year``: in an indicator sheet, the year of the nearest year row at or above.
    - ``header``, ``header_years`` and ``header_names``: the header cells as raw text, as years
      and in snake_case.
    - ``has_layout``: true if ``layouts`` contains the dataset.

    Only the current sheet of each report is kept, and the result is partitioned by release. With
    ``keep_superseded``, every sheet is kept and the result is partitioned by sheet. Downstream
    filters on ``dataset`` are pushed down to the scan.

    Call this directly only when partitions are known to be small, such as for a sheet just read from
    a workbook. Use ``classify_stored_rows`` for inputs of any size.
    """
    partition_keys, group_keys = (
        (SHEET, SHEET) if keep_superseded else (RELEASE, REPORT)
    )
    return _deduplicate_and_forward_fill(
        _with_row_attributes(spread(rows, partition_keys), layouts), group_keys
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Return distinct rows, partitioned by sheet and ``row_no`` with a partition count sized to the input.

    Rows are first deduplicated per input partition, so a heavily duplicated row can't overload a single task.
    """
    salted = rows.select(*_ROW_KEY, "cells", spark_partition_id().alias("reader"))
    distinct_per_partition = (
        spread(salted, [*_ROW_KEY, "reader"]).distinct().drop("reader")
    )
    return spread(distinct_per_partition, _ROW_KEY).distinct()


def classify_in_blocks(
    rows: DataFrame, layouts: DataFrame | None, *, keep_superseded: bool = False
) -> DataFrame:
    """Classify rows like ``classify_rows``, but in independent blocks of ``BLOCK_ROWS`` rows.

    The four rows a block depends on elsewhere in its sheet are replicated into it: the header,
    the last marker and last year row before the block, and the sheet's last row. Shuffles of
    whole rows always use a partition count sized to the input.
    """
    rows = rows.select(*_ROW_KEY, "cells")
    block_key = (*SHEET, "block")
    row_block_expr = f"row_no DIV {BLOCK_ROWS}"
    sheet_window = Window.partitionBy(*SHEET)
    preceding_window = sheet_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    version_window = sheet_window if keep_superseded else Window.partitionBy(*REPORT)
    context_row_nos = [
        lit(HEADER_ROW),
        F.max("marker").over(preceding_window),
        F.max("year").over(preceding_window),
    ]
    blocks = (
        _with_row_attributes(rows, layouts)
        .groupBy(*SHEET, expr(f"{row_block_expr} AS block"))
        .agg(
            expr("max(if(role = 'marker', row_no, NULL)) AS marker"),
            expr("max(if(role = 'year', row_no, NULL)) AS year"),
            F.max("row_no").alias("last"),
        )
        .withColumn("needs", array(*context_row_nos, F.max("last").over(sheet_window)))
        .withColumn("current_file", F.max("file_name").over(version_window))
        .filter("file_name = current_file")
    )
    replication_targets = (
        blocks.selectExpr(*SHEET, "block AS borrower", "explode(needs) AS row_no")
        .selectExpr(*_ROW_KEY, f"explode(array(borrower, {row_block_expr})) AS block")
        .distinct()
    )
    replicated_rows = (
        _deduplicate_rows(rows)
        .join(replication_targets, list(_ROW_KEY), "left")
        .withColumn("block", expr(f"coalesce(block, {row_block_expr})"))
    )
    # Use an inner join: Spark would push a semi join below the repartition and use the session's partition count.
    current_rows = spread(replicated_rows, block_key).join(
        blocks.select(*block_key), list(block_key)
    )
    classified = _deduplicate_and_forward_fill(
        _with_row_attributes(current_rows, layouts), block_key
    )
    return classified.filter(f"block = {row_block_expr}").drop("block")


def repartition_by_block(sheets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition classified rows by ``by`` and a new ``block`` column that indexes ranges of ``BLOCK_ROWS`` rows."""
    return spread(
        sheets.selectExpr("*", f"row_no DIV {BLOCK_ROWS} AS block"), [*by, "block"]
    )


class Skew(Enum):
    """Whether any release has too many rows for one task, and why."""

    NONE = auto()
    REPLAYS = auto()
    OVERSIZED = auto()


def sheet_sizes(rows: DataFrame, *extras: Column) -> DataFrame:
    """Compute each sheet's row count (``stored``) and row number range (``span``), weighted by row width.

    ``extras`` are additional aggregates to compute in the same pass.
    """
    row_weight = f"greatest(1, ceil(size(cells) / {ROW_CELLS}))"
    return rows.groupBy(*SHEET).agg(
        expr(f"sum({row_weight}) AS stored"),
        expr(f"(max(row_no) - min(row_no) + 1D) * max({row_weight}) AS span"),
        *extras,
    )


def _release_sizes(sizes: DataFrame) -> DataFrame:
    """Roll up ``sheet_sizes`` into each release's ``stored`` row count and an upper bound on its distinct rows."""
    return sizes.groupBy(*RELEASE).agg(
        expr("sum(stored) AS stored"),
        expr("sum(least(stored, span)) AS at_most_distinct"),
    )


def split_oversized_releases(
    rows: DataFrame, *, count_replays: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of releases that fit in one task, and the rest. Duplicates count only with ``count_replays``."""
    size = col("stored" if count_replays else "at_most_distinct")
    oversized_releases = _release_sizes(sheet_sizes(rows)).filter(
        size > MAX_RELEASE_ROWS
    )
    oversized_keys = materialize(oversized_releases.select(*RELEASE))
    regular_rows = rows.join(
        broadcast_if_small(oversized_keys), list(RELEASE), "left_anti"
    )
    return regular_rows, rows.transform(build_key_filter(oversized_keys))


def measure_skew(rows: DataFrame, sizes: DataFrame | None = None) -> Skew:
    """Detect skew from release sizes, skipping the check if the input is known to have few rows and cells.

    Pass precomputed ``sheet_sizes`` as ``sizes`` to avoid scanning the rows.
    """
    if is_known_small(
        rows, max_rows=MAX_RELEASE_ROWS, max_values=MAX_RELEASE_ROWS * ROW_CELLS
    ):
        return Skew.NONE
    sizes = sheet_sizes(rows) if sizes is None else sizes
    max_sizes = _release_sizes(sizes).selectExpr(
        "nvl(max(stored), 0)", "nvl(max(at_most_distinct), 0)"
    )
    max_stored, max_distinct = max_sizes.first()
    if max_distinct > MAX_RELEASE_ROWS:
        return Skew.OVERSIZED
    return Skew.REPLAYS if max_stored > MAX_RELEASE_ROWS else Skew.NONE


def classify_stored_rows(
    rows: DataFrame,
    layouts: DataFrame | None,
    *,
    keep_superseded: bool = False,
    skew: Skew | None = None,
) -> DataFrame:
    """Classify rows like ``classify_rows``, with skew handling. ``skew`` is measured if not provided.

    Releases skewed by replayed rows are deduplicated first; oversized releases are split into blocks.
    """
    skew = skew or measure_skew(rows)
    if skew is Skew.OVERSIZED:
        regular_rows, oversized_rows = split_oversized_releases(rows)
        return classify_stored_rows(
            regular_rows, layouts, keep_superseded=keep_superseded
        ).unionByName(
            classify_in_blocks(oversized_rows, layouts, keep_superseded=keep_superseded)
        )
    if skew is Skew.REPLAYS:
        regular_rows, skewed_rows = split_oversized_releases(
            rows.select(*_ROW_KEY, "cells"), count_replays=True
        )
        rows = regular_rows.unionByName(_deduplicate_rows(skewed_rows))
    return classify_rows(rows, layouts, keep_superseded=keep_superseded)
