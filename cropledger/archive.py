"""Access to an archive's source tables and the derived views that most jobs use."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cropledger.datasets import INDICATOR_PRICES, RETAIL_PRICES
from cropledger.keys import SHEET
from cropledger.operators.facts import latest_facts, sheet_facts
from cropledger.operators.population import locations, with_former_state_totals
from cropledger.operators.sheets import figures
from cropledger.operators.structure import (
    Skew,
    classify_stored_rows,
    measure_skew,
    sheet_sizes,
)
from cropledger.sources.tables import Lookups, read_table
from cropledger.storage.scratch import materialize

# Spark infers these not-null filters from joins, but only on some branches of a plan. Applying them
# at the scan keeps the branches identical, so they reuse one scan and one shuffle.
_HAS_KEYS = " AND ".join(f"{key} IS NOT NULL" for key in SHEET)


@dataclass(frozen=True)
class Archive:
    """Reader for the tables stored at ``<folder>/<name>.parquet``.

    View methods take the names of the datasets to read and default to all datasets.
    """

    spark: SparkSession
    folder: str
    _skews: dict[tuple[str, ...], Skew] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def layouts(self) -> DataFrame:
        return self.table("sheet_layouts")

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups.read(self.spark, self.folder)

    def rows(self, *datasets: str) -> DataFrame:
        """Return raw report rows, including replayed rows and superseded sheets."""
        df = self.table("report_rows").filter(_HAS_KEYS)
        return df.filter(col("dataset").isin(*datasets)) if datasets else df

    @cached_property
    def inventory(self) -> DataFrame:
        """One row per sheet with its size and latest ``landed_at``, computed in one pass over all report rows.

        Useful for jobs that load the archive in batches: once computed, measuring a batch's skew needs no rescan.
        """
        return materialize(
            sheet_sizes(self.rows(), F.max("landed_at").alias("landed_at"))
        )

    @cached_property
    def _inventory_skew(self) -> Skew:
        return measure_skew(self.rows(), self.inventory)

    def skew_of(
        self, rows: DataFrame, sheet_filter: Callable[[DataFrame], DataFrame]
    ) -> Skew:
        """Measure the skew of ``rows``, the report rows that ``sheet_filter`` selects by sheet key."""
        has_inventory = "inventory" in vars(self)
        if not has_inventory:
            return measure_skew(rows)
        return (
            Skew.NONE
            if self._inventory_skew is Skew.NONE
            else measure_skew(rows, sheet_filter(self.inventory))
        )

    def skew(self, *datasets: str) -> Skew:
        """Measure whether any release is too large for one task, in these datasets only. The result is cached."""
        if datasets not in self._skews:
            dataset_filter = col("dataset").isin(*datasets) if datasets else lit(True)
            self._skews[datasets] = self.skew_of(
                self.rows(*datasets), lambda sheets: sheets.filter(dataset_filter)
            )
        return self._skews[datasets]

    def sheets(self, *datasets: str) -> DataFrame:
        """Return the classified rows of the current sheets."""
        return classify_stored_rows(
            self.rows(*datasets), self.layouts, skew=self.skew(*datasets)
        )

    def indicator_sheets(self) -> DataFrame:
        return self.sheets(INDICATOR_PRICES)

    def retail_sheets(self) -> DataFrame:
        """Return the retail price sheets, which are always read without a layout."""
        return classify_stored_rows(
            self.rows(RETAIL_PRICES), None, skew=self.skew(RETAIL_PRICES)
        )

    def figures(self, *datasets: str) -> DataFrame:
        return figures(self.sheets(*datasets))

    def facts(self, *datasets: str) -> DataFrame:
        return sheet_facts(self.sheets(*datasets), self.skew(*datasets))

    def latest_facts(self, *datasets: str) -> DataFrame:
        return latest_facts(self.facts(*datasets))

    def locations(self) -> DataFrame:
        return locations(self.table("population_rows"))

    def population(self) -> DataFrame:
        """Return population in persons by country and year, including former states."""
        return with_former_state_totals(
            self.locations(), self.table("composite_members")
        )

    @cached_property
    def shared_population(self) -> DataFrame:
        """The ``population`` view, materialized once for reuse across tables and loads."""
        return materialize(self.population())
