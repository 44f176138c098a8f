"""Deduplicate reported figures, which may be null or repeated, into exactly one value per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from cropledger.execution import range_partition_and_sort, copartition_for_join, spread
from cropledger.keys import FACT_KEY, REPORT
from cropledger.operators.sheets import SHEET_POSITION, figures
from cropledger.operators.structure import Skew, repartition_by_block


def last_in_sheet_order(
    cells: DataFrame, keys: Sequence[Column | str], value_col: str, condition: str
) -> DataFrame:
    """Return ``value_col`` from the last cell matching ``condition`` for each key, omitting keys with no match.

    The condition is applied inside the aggregate because a filter would parse each cell twice.
    """
    last_value = expr(
        f"max_by({value_col}, if({condition}, {SHEET_POSITION}, NULL)) AS {value_col}"
    )
    return cells.groupBy(*keys).agg(last_value).filter(f"{value_col} IS NOT NULL")


def facts(figures: DataFrame, by: Sequence[str] = REPORT) -> DataFrame:
    """Per ``by``, section, country and year, the last figure that has a country and an amount.

    A missing section becomes ``''``, so that no key of a fact is null.
    """
    keys = [*by, expr("coalesce(section, '') AS section"), "country", "period_year"]
    country_figures = figures.filter("country != ''")
    return last_in_sheet_order(country_figures, keys, "amount", "amount IS NOT NULL")


def sheet_facts(sheets: DataFrame, skew: Skew, by: Sequence[str] = REPORT) -> DataFrame:
    """Extract ``facts`` from classified rows, keeping each series in a single partition.

    The partition count scales with the input, and rows normally stay partitioned by release. If a release is
    oversized, each block is instead deduplicated to its last figure per key before shuffling by series, so a
    heavily repeated country cannot overload a task.
    """
    if skew is not Skew.OVERSIZED:
        return facts(figures(sheets), by)
    series_keys = [*by, "section", "country"]
    position = f"if(amount IS NOT NULL, {SHEET_POSITION}, NULL)"
    candidates = (
        figures(repartition_by_block(sheets, by))
        .fillna("", "section")
        .groupBy(*series_keys, "period_year", "block")
        .agg(
            *[
                expr(f"max_by({name}, {position}) AS {name}")
                for name in ("row_no", "col_no", "amount")
            ]
        )
        .filter("amount IS NOT NULL")
    )
    return facts(spread(candidates, series_keys), by)


def across_releases(facts: DataFrame) -> DataFrame:
    """Repartition to colocate all releases of each fact key, scaling the partition count with the input.

    All years of a series go to the same partition, which keeps the shuffle small. Aggregating by fact key
    then needs only one entry per key, regardless of how many releases a publisher has.
    """
    return spread(facts, [key for key in FACT_KEY if key != "period_year"])


def latest_facts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``amount`` and ``release_id`` from the latest release containing each fact key."""
    return (
        across_releases(facts)
        .groupBy(*by, *FACT_KEY)
        .agg(
            max_by("amount", "release_id").alias("amount"),
            F.max("release_id").alias("release_id"),
        )
    )


def _latest_in_key_order(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Keep ``incoming`` rows with the latest version across both inputs, adding each key's max ``stored_version``."""
    stored_versions = stored.select(*keys, *version_cols, lit(True).alias("is_stored"))
    combined = incoming.withColumn("is_stored", lit(False)).unionByName(
        stored_versions, allowMissingColumns=True
    )
    row_version = struct(*version_cols)
    key_window = Window.partitionBy(*keys)
    return (
        range_partition_and_sort(combined, keys, sides=2)
        .withColumns(
            {
                "is_newest": row_version == F.max(row_version).over(key_window),
                "stored_version": F.max(when(col("is_stored"), row_version)).over(
                    key_window
                ),
            }
        )
        .filter("is_newest AND NOT is_stored")
        .select(*incoming.columns, "stored_version")
    )


def filter_new_or_updated(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = ("release_id",),
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return the ``incoming`` rows that have a new key or a higher version than the stored one.

    ``is_stored`` distinguishes updates from inserts. Unless ``ordered`` is set, each input must have at most
    one row per key.

    With ``ordered``, either input may have several versions of a key, the highest is used, and the result is
    sorted by key. A single shuffle handles deduplication, comparison and sorting. Both inputs should be plain
    scans, since Spark reads them again to sample the range boundaries. Null keys match each other in this mode.
    """
    if ordered:
        matched = _latest_in_key_order(incoming, stored, keys, version_cols)
    else:
        stored_versions = stored.select(
            *keys, struct(*version_cols).alias("stored_version")
        )
        incoming, stored_versions = copartition_for_join(
            incoming, stored_versions, keys
        )
        matched = incoming.join(stored_versions, list(keys), "left")
    return (
        matched.withColumn("is_stored", col("stored_version").isNotNull())
        .filter(~col("is_stored") | (struct(*version_cols) > col("stored_version")))
        .drop("stored_version")
    )
