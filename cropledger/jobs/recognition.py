"""Jobs that infer a sheet's layout and dataset from its cell contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    explode_outer,
    expr,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    to_json,
    translate,
    when,
)

from cropledger.archive import Archive
from cropledger.execution import union_copartitioned
from cropledger.functions.text import row_label
from cropledger.keys import FILE, REPORT, SHEET
from cropledger.operators.layouts import audit_layouts, propose_layouts
from cropledger.operators.learning import classify_documents
from cropledger.operators.sheets import current_sheets, unclaimed
from cropledger.operators.structure import HEADER_ROW
from cropledger.sources import workbooks


def infer_sheet_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer a layout for each current sheet whose layout is missing or fails validation.

    Each output row contains the ``reason``, the ``header_row`` and its number of ``year_columns``,
    the ``last_body_row``, the section ``markers`` and the labels of the total rows to drop. Both
    label lists are JSON arrays that can be pasted into the layout table.
    """
    tables = Archive(spark, tables_dir)
    current = current_sheets(tables.rows())
    invalid_layouts = audit_layouts(tables.sheets()).filter("NOT is_valid")
    sheets_to_infer = union_copartitioned(
        unclaimed(current, tables.layouts).withColumn("reason", lit("no_layout")),
        current.join(invalid_layouts, list(REPORT), "left_semi").withColumn(
            "reason", lit("misfit")
        ),
    )
    rows = (
        tables.rows()
        .join(sheets_to_infer, list(SHEET))
        .select(*SHEET, "reason", "row_no", "cells")
    )
    return propose_layouts(rows.distinct(), [*SHEET, "reason"]).withColumns(
        {name: to_json(name) for name in ("markers", "drop_labels")}
    )


def _sheet_tokens(rows: DataFrame) -> DataFrame:
    """Tokenize sheets for classification, returning one row per ``token``.

    Tokens are title words, row labels and the character pattern of every other cell. Digits are masked
    so that the years a sheet covers don't affect classification. Each pattern also encodes its position:
    header or body, and adjacent to the label or further right.
    """
    label = lower(row_label())
    words = regexp_extract_all(label, lit(r"\p{L}+"), 0)
    masked_label = array(translate(label, "012345678", "999999999"))
    # Allow for a header that is shifted down by one row.
    is_header = f"row_no <= {HEADER_ROW + 1}"
    pattern_sql = f"concat({is_header}, ':', at = 0, ':', mask(cell, 'x', 'x', '9'))"
    patterns = expr(
        f"array_distinct(transform(slice(cells, 2, size(cells)), (cell, at) -> {pattern_sql}))"
    )
    tokens = flatten(
        array_compact(
            array(when(expr(is_header), words).otherwise(masked_label), patterns)
        )
    )
    return rows.select(*SHEET, explode_outer(tokens).alias("token"))


def sheet_dataset_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each landed workbook's dataset from its cells, so misnamed files can be routed.

    The model is trained on the stored sheets and does not use file names as features.
    """
    tables = Archive(spark, tables_dir)
    current = current_sheets(tables.rows())
    training_tokens = _sheet_tokens(tables.rows()).join(
        current, list(SHEET), "left_semi"
    )
    decoded = workbooks.decode_workbooks(
        workbooks.workbooks_among(tables.table("workbook_files"))
    )
    known_datasets = current.selectExpr("dataset", "true AS is_known").distinct()
    return (
        classify_documents(
            training_tokens,
            _sheet_tokens(workbooks.sheet_rows(decoded)),
            SHEET,
            "dataset",
        )
        .join(known_datasets, "dataset", "left")
        .selectExpr(
            *FILE,
            "dataset AS named_dataset",
            "is_known IS NOT NULL AS is_known",
            "predicted AS predicted_dataset",
        )
    )
