"""Validate sheets against their layouts and infer layouts from sheet contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    expr,
    last,
    lit,
    size,
    transform,
)

from cropledger.functions.text import number_of, row_label
from cropledger.keys import REPORT
from cropledger.operators.running import with_offset
from cropledger.operators.sheets import has_numeric_cell, filter_year_by_country
from cropledger.storage.scratch import materialize

_PERIOD_HEADER = r"\A(19|20)[0-9]{2}(\.0|/[0-9]{2,4})?\*?\z"
_TOTAL_LABEL = r"(?i)\A(grand |sub-?|world )?totals?\z"
# Allowed difference between a total row's sum and the sum of its components, relative to the former.
_SUM_TOLERANCE = 1e-4
ROWS_PER_TASK = 1 << 14


def audit_layouts(sheets: DataFrame) -> DataFrame:
    """Return one row per year-by-country sheet with layout validation counts and an ``is_valid`` flag."""

    def header_count(count_expr: str) -> Column:
        return expr(f"CAST(max(if(row_role = 'header', {count_expr}, 0)) AS bigint)")

    years = "array_compact(slice(header_years, 2, size(cells)))"
    headers = "array_compact(slice(cells, 2, size(cells)))"
    unsectioned_count = "count_if(row_role = 'entry' AND marker_row IS NULL)"
    error_count = "repeated_years + text_columns + unsectioned_rows + lost_rows"
    return (
        filter_year_by_country(sheets)
        .groupBy(*REPORT)
        .agg(
            header_count(f"size({years})").alias("year_columns"),
            header_count(f"size({years}) - size(array_distinct({years}))").alias(
                "repeated_years"
            ),
            header_count(f"size({headers}) - size({years})").alias("text_columns"),
            expr("count_if(row_role = 'entry') AS entry_rows"),
            expr(
                f"if(count_if(row_role = 'marker') > 0, {unsectioned_count}, 0L) AS unsectioned_rows"
            ),
            count_if((col("row_role") == "footer") & has_numeric_cell()).alias(
                "lost_rows"
            ),
        )
        .withColumn(
            "is_valid",
            expr(f"year_columns > 0 AND entry_rows > 0 AND {error_count} = 0"),
        )
    )


def _row_profiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each non-blank row as its label, period header count and sum of numeric cells."""
    values = expr("slice(cells, 2, size(cells))")
    return (
        df.filter("exists(cells, cell -> cell IS NOT NULL)")
        .select(
            *keys,
            "row_no",
            row_label().alias("label"),
            size(F.filter(values, lambda cell: cell.rlike(_PERIOD_HEADER))).alias(
                "periods"
            ),
            array_compact(transform(values, number_of)).alias("numbers"),
        )
        .selectExpr(
            *keys,
            "row_no",
            "label",
            "periods",
            "if(size(numbers) > 0, aggregate(numbers, 0D, (sum, x) -> sum + x), NULL) AS row_sum",
        )
    )


def _detect_table_bounds(profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each sheet's header (the first row with the most period-like cells) and its last numeric row."""
    header = "max(if(periods > 0, struct(periods, -row_no AS above), NULL))"
    return profiles.groupBy(*keys).agg(
        expr(f"-{header}.above AS header_row"),
        expr(f"coalesce({header}.periods, 0) AS year_columns"),
        expr("max(if(row_sum IS NULL, NULL, row_no)) AS last_body_row"),
    )


def _with_row_offset(df: DataFrame, group: Sequence[str], weight: Column) -> DataFrame:
    return with_offset(
        df,
        group=group,
        cell=expr(f"row_no div {ROWS_PER_TASK}"),
        order=["row_no"],
        weight=weight,
    )


def _body_rows_with_running_sum(
    profiles: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split labelled body rows into blocks at blank rows and add each block's running sum as ``sum_so_far``."""
    body = profiles.join(bounds, list(keys)).filter(
        "row_no > header_row AND row_no <= last_body_row AND label != ''"
    )
    with_blocks = _with_row_offset(body, keys, lit(1)).selectExpr(
        *keys, "row_no - offset AS block_no", "row_no", "label", "row_sum"
    )
    with_sums = _with_row_offset(
        materialize(with_blocks), [*keys, "block_no"], col("row_sum")
    )
    return with_sums.withColumn(
        "sum_so_far", expr("offset + coalesce(row_sum, 0)")
    ).drop("offset")


def _find_subtotal_rows(body: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Find rows that equal the sum of the next two or more rows, with no upper limit on their number.

    A row is a subtotal if the running sum later reaches a target: the running sum at that row plus the row's
    own sum. Running sums and targets are bucketed by value range, with the bucket count scaled to the block
    size, and sorted together. Each target is then compared with the nearest preceding running sum.
    """

    def bucket_expr(value: str) -> str:
        return f"coalesce(floor(try_divide({value}, largest_sum) * (block_rows div {ROWS_PER_TASK})), 0)"

    running_sums = body.selectExpr(
        *block_keys,
        "row_no",
        "sum_so_far AS value",
        f"{bucket_expr('sum_so_far')} AS range_no",
        "double(NULL) AS at_least",
    )
    targets = (
        body.filter("row_sum != 0 AND row_no > first_row")
        .selectExpr(
            "*",
            "sum_so_far + row_sum AS goal",
            f"{_SUM_TOLERANCE} * abs(row_sum) AS slack",
        )
        .selectExpr(
            *block_keys,
            "row_no",
            "goal + slack",
            f"explode(array_distinct(array({bucket_expr('goal - slack')}, {bucket_expr('goal + slack')})))",
            "goal - slack",
        )
    )
    value_window = Window.partitionBy(*block_keys, "range_no").orderBy(
        "value", "at_least", "row_no"
    )
    preceding_sum = last(
        expr("if(at_least IS NULL, struct(value, row_no), NULL)"), True
    ).over(value_window)
    return (
        running_sums.union(targets)
        .withColumn("below", preceding_sum)
        .filter("below.value > at_least AND below.row_no > row_no + 1")
        .selectExpr(*block_keys, "row_no", "true AS is_aggregate")
        .distinct()
    )


def _with_inferred_roles(body: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's inferred role as ``looks_like``: ``marker``, ``total``, or null for a data row.

    A total either has a total label, or is inside a block and equals the sum of the rows directly below it.
    A block's first row is a heading if it has no numbers or equals the sum of the block's data rows. Multiple
    headings in a sheet are section markers. A single heading separates no sections, so it counts as a total.
    """
    block_keys = [*keys, "block_no"]
    block_stats = body.groupBy(*block_keys).agg(
        F.min("row_no").alias("first_row"),
        count("*").alias("block_rows"),
        F.max(F.abs("sum_so_far")).alias("largest_sum"),
    )
    body = materialize(body.join(block_stats, block_keys))
    is_total = col("label").rlike(_TOTAL_LABEL) | col("is_aggregate").isNotNull()
    flagged = materialize(
        body.join(
            _find_subtotal_rows(body, block_keys), [*block_keys, "row_no"], "left"
        ).withColumn("is_total", is_total)
    )
    headings = (
        flagged.groupBy(*block_keys, "first_row", "block_rows")
        .agg(
            expr("bool_or(row_no = first_row AND is_total) AS opens_with_total"),
            expr("max(if(row_no = first_row, row_sum, NULL)) AS own"),
            expr("sum(if(row_no = first_row OR is_total, NULL, row_sum)) AS rest"),
        )
        .filter("block_rows > 1 AND NOT opens_with_total")
        .filter(f"own IS NULL OR abs(own - rest) < {_SUM_TOLERANCE} * abs(own)")
        .selectExpr(*keys, "first_row AS row_no")
    )
    headings_with_count = headings.join(
        headings.groupBy(*keys).agg(count("*").alias("head_count")), list(keys)
    )
    role_expr = "CASE WHEN head_count > 1 THEN 'marker' WHEN head_count = 1 OR is_total THEN 'total' END"
    return flagged.join(headings_with_count, [*keys, "row_no"], "left").withColumn(
        "looks_like", expr(role_expr)
    )


def propose_layouts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer each sheet's header row, last body row, section markers and total labels to drop.

    Returns one row per sheet, identified by ``keys``. A typo can hide a subtotal and a coincidental sum
    can make a country look like one, so a label is assigned a role only if one is inferred in at least a
    third of its occurrences in the dataset. No step requires a whole sheet to fit in one task.
    """
    profiles = materialize(_row_profiles(df, keys))
    bounds = _detect_table_bounds(profiles, keys)
    classified = _with_inferred_roles(
        materialize(_body_rows_with_running_sum(profiles, bounds, keys)), keys
    )
    labels = materialize(classified.select(*keys, "label", "looks_like"))
    roles = (
        labels.groupBy("dataset", "label")
        .agg(
            expr(
                "if(3 * count(looks_like) >= count(*), mode(looks_like, true), NULL) AS role"
            )
        )
        .filter("role IS NOT NULL")
    )
    return (
        bounds.join(labels.join(roles, ["dataset", "label"]), list(keys), "left")
        .groupBy(*bounds.columns)
        .agg(
            expr(
                "sort_array(collect_set(if(role = 'marker', label, NULL))) AS markers"
            ),
            expr(
                "sort_array(collect_set(if(role = 'total', label, NULL))) AS drop_labels"
            ),
        )
    )
