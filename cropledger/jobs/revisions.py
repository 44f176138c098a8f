"""Jobs that compare figures across releases and publishers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    ln,
    max_by,
    median,
    min_by,
    row_number,
)

from cropledger.archive import Archive
from cropledger.execution import spread
from cropledger.keys import FACT_KEY, REPORT, SERIES, SHEET
from cropledger.operators.consensus import source_weights
from cropledger.operators.facts import across_releases, latest_facts, sheet_facts
from cropledger.operators.releases import beside_previous_release, previous_releases
from cropledger.operators.sheets import (
    SHEET_POSITION,
    current_sheets,
    filter_entry_rows,
    figures,
)
from cropledger.operators.structure import classify_stored_rows
from cropledger.storage.scratch import materialize
from cropledger.storage.store import publish

AUDIT_DATES = (date(2007, 1, 1), date(2010, 1, 1), date(2013, 1, 1))

_ITEM = ("dataset", "section", "country", "period_year")


def figure_history(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with the release range in which each version is valid.

    A release that omits the figure doesn't close a version. All windows are partitioned by fact key, so
    they share one shuffle and one sort, and a large publisher is distributed over thousands of groups.
    """
    release_window = Window.partitionBy(*FACT_KEY).orderBy("release_id")
    unbounded_window = release_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        Archive(spark, tables_dir)
        .facts()
        .withColumns(
            {
                "previous_amount": lag("amount").over(release_window),
                "report_no": row_number().over(release_window),
                "reports": count("*").over(unbounded_window),
            }
        )
        .filter("amount IS DISTINCT FROM previous_amount")
    )
    next_change_report_no = coalesce(
        lead("report_no").over(release_window), col("reports") + 1
    )
    history = changes.select(
        *FACT_KEY,
        row_number().over(release_window).alias("version_no"),
        "amount",
        col("release_id").alias("from_release_id"),
        lead("release_id").over(release_window).alias("to_release_id"),
        (next_change_report_no - col("report_no")).alias("times_reported"),
    )
    return publish(history, "figure_history", output_dir)


def release_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the facts added, removed or revised in each release relative to the previous one.

    The two sheets are paired before unpivoting, so whole rows are shuffled instead of individual figures.
    """
    tables = Archive(spark, tables_dir)
    release_pairs = previous_releases(tables.rows().select(*REPORT).distinct())
    paired_rows = spread(
        beside_previous_release(filter_entry_rows(tables.sheets()), release_pairs),
        [*REPORT, "label"],
    )
    old_amount, new_amount = (
        expr(
            f"max_by(amount, if({side_predicate} AND amount IS NOT NULL, {SHEET_POSITION}, NULL))"
        )
        for side_predicate in ("NOT is_new", "is_new")
    )
    return (
        figures(paired_rows)
        .filter("country != ''")
        .fillna("", "section")
        .groupBy(*SERIES, "period_year", "previous_release_id")
        .agg(old_amount.alias("old_amount"), new_amount.alias("new_amount"))
        .filter("old_amount IS DISTINCT FROM new_amount")
        .selectExpr(
            *SERIES,
            "period_year",
            "previous_release_id",
            """CASE WHEN old_amount IS NULL THEN 'added'
                    WHEN new_amount IS NULL THEN 'removed'
                    ELSE 'revised' END AS change_kind""",
            "old_amount",
            "new_amount",
        )
    )


def revision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the change from first to last reported values, per publisher and dataset.

    This indicates how reliable a newly published figure is. ``mean_log_change`` is the bias of first
    reports and ``mean_abs_log_change`` is their error, over restated figures whose first and last values
    are both positive. A figure counts as revised even if a later release reverted the revision.
    """
    log_change_sql = "if(first_amount > 0 AND last_amount > 0, ln(last_amount) - ln(first_amount), NULL)"
    return (
        Archive(spark, tables_dir)
        .facts()
        .transform(across_releases)
        .groupBy(*FACT_KEY)
        .agg(
            count("*").alias("reports"),
            min_by("amount", "release_id").alias("first_amount"),
            max_by("amount", "release_id").alias("last_amount"),
            expr("min(amount) < max(amount) AS was_revised"),
        )
        .filter("reports > 1")
        .groupBy("publisher_id", "dataset")
        .agg(
            count("*").alias("restated_figures"),
            expr("count_if(was_revised) AS revised_figures"),
            expr(f"avg({log_change_sql}) AS mean_log_change"),
            expr(f"avg(abs({log_change_sql})) AS mean_abs_log_change"),
        )
    )


def changed_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect which sheets changed since the previous release, so unchanged ones can skip a rebuild."""
    rows = Archive(spark, tables_dir).rows()
    current = materialize(current_sheets(rows))
    release_pairs = previous_releases(current)
    paired_sheets = beside_previous_release(
        current.withColumn("source_id", col("release_id")), release_pairs
    )
    cell_diff_sql = (
        "zip_with(nvl(old, array()), nvl(new, array()), (a, b) -> a IS DISTINCT FROM b)"
    )
    change_counts = (
        rows.withColumnRenamed("release_id", "source_id")
        .join(paired_sheets, ["publisher_id", "source_id", "dataset", "file_name"])
        .groupBy(*REPORT, "previous_release_id", "row_no")
        .agg(
            expr("first(if(is_new, NULL, cells), true) AS old"),
            expr("first(if(is_new, cells, NULL), true) AS new"),
        )
        .groupBy(*REPORT, "previous_release_id")
        .agg(expr(f"sum(size(array_remove({cell_diff_sql}, false))) AS changed_cells"))
    )
    return current.join(change_counts, list(REPORT), "left").selectExpr(
        *REPORT,
        "previous_release_id",
        "changed_cells",
        """CASE WHEN changed_cells IS NULL THEN 'new'
                WHEN changed_cells = 0 THEN 'unchanged'
                ELSE 'changed' END AS status""",
    )


def figures_as_of(
    spark: SparkSession, tables_dir: str, dates: Sequence[date] = AUDIT_DATES
) -> DataFrame:
    """Build point-in-time snapshots of the latest figures as of the start of each date, in UTC.

    A sheet is available once all its rows have landed. Each sheet is tidied once for all dates.
    """
    tables = Archive(spark, tables_dir)
    rows = tables.rows()
    as_of_dates = lit([as_of_date.isoformat() for as_of_date in dates]).cast(
        "array<date>"
    )
    sheets_as_of = (
        rows.groupBy(*SHEET)
        .agg(F.max("landed_at").alias("known_at"))
        .withColumn("as_of", explode(as_of_dates))
        .filter("known_at < CAST(as_of AS timestamp_ntz)")
        .groupBy("as_of", *REPORT)
        .agg(F.max("file_name").alias("file_name"))
    )
    sheets = classify_stored_rows(
        rows, tables.layouts, keep_superseded=True, skew=tables.skew()
    )
    facts_as_of = sheet_facts(sheets, tables.skew(), by=SHEET).join(
        sheets_as_of, list(SHEET)
    )
    return latest_facts(facts_as_of, by=["as_of"])


def publisher_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the median and range of the latest figures across publishers, weighted equally."""
    return (
        Archive(spark, tables_dir)
        .latest_facts()
        .transform(spread, _ITEM)
        .groupBy(*_ITEM)
        .agg(
            count("*").alias("publisher_count"),
            median("amount").alias("median_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def publisher_reliability(
    spark: SparkSession, tables_dir: str, iterations: int = 10
) -> DataFrame:
    """Score publishers by their agreement with a reliability-weighted consensus.

    Amounts are compared on a log scale so that large and small countries contribute equally.
    """
    positive_facts = Archive(spark, tables_dir).latest_facts().filter("amount > 0")
    weights = source_weights(
        positive_facts.withColumn("log_amount", ln("amount")),
        source="publisher_id",
        item=_ITEM,
        value="log_amount",
        iterations=iterations,
        error_floor=0.0001,
    )
    return weights.withColumn(
        "weight_share", col("weight") / weights.agg(F.sum("weight")).scalar()
    )
