"""Prepare population counts by country and year, and join them to the country names used in reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from cropledger.datasets import TRADE
from cropledger.execution import broadcast_if_small, can_broadcast, spread
from cropledger.functions.numbers import to_persons, total
from cropledger.functions.text import finite
from cropledger.keys import RELEASE
from cropledger.operators.measures import left_join_by_window

COUNTS = ("population_boy", "population_mid")
PRODUCERS = "producer"
IMPORTERS = "importer"


def locations(raw_population: DataFrame) -> DataFrame:
    """Deduplicate the stored population data and convert the 1 January and 1 July counts to persons."""
    return raw_population.select(
        "loc_id",
        "parent_id",
        col("location_name").alias("country"),
        col("time_year").alias("year"),
        to_persons(finite(col("tpopulation1jan"))).alias("population_boy"),
        to_persons(finite(col("tpopulation1july"))).alias("population_mid"),
    ).distinct()


def with_former_state_totals(
    population: DataFrame, members: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Append a row per former state and year with the sum of its members' populations. Member rows are kept."""
    population = population.select(*by, "country", "year", *COUNTS)
    membership = members.selectExpr(
        "composite_name", "member_name AS country"
    ).distinct()
    former_state_totals = (
        population.join(broadcast_if_small(membership), "country")
        .groupBy(*by, col("composite_name").alias("country"), "year")
        .agg(*[total(count_col).alias(count_col) for count_col in COUNTS])
    )
    return population.unionByName(former_state_totals)


def alias_set_for_dataset(dataset: Column) -> Column:
    """Return the name of the country alias set that applies to a dataset."""
    return when(dataset.isin(*TRADE), IMPORTERS).otherwise(PRODUCERS)


def resolve_aliases(
    df: DataFrame, aliases: DataFrame, alias_set: Column | str
) -> DataFrame:
    """Add ``alias_set`` and ``population_name``, the country's alias in that set, falling back to ``country``."""
    return (
        df.withColumn("alias_set", lit(alias_set))
        .join(broadcast_if_small(aliases.distinct()), ["alias_set", "country"], "left")
        .withColumn("population_name", coalesce("country_pop", "country"))
        .drop("country_pop")
    )


def attach_population(
    df: DataFrame,
    population: DataFrame,
    year_col: str,
    count_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Left-join population counts on ``population_name`` and ``year_col``; unmatched rows get nulls.

    ``count_cols`` maps each requested count column to its output name, and defaults to both counts under
    their own names. If ``population`` has release columns, they are added to the join keys. Such a table
    grows with each release, so it is co-partitioned with ``df`` when too large to broadcast. Duplicate
    location names fan out rows.
    """
    count_cols = count_cols or {count_col: count_col for count_col in COUNTS}
    release_keys = [key for key in RELEASE if key in population.columns]
    lookup = population.selectExpr(
        *release_keys,
        "country AS population_name",
        f"year AS {year_col}",
        *[f"{count_col} AS {name}" for count_col, name in count_cols.items()],
    )
    keys = [*release_keys, "population_name", year_col]
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), keys, "left")
    return (
        left_join_by_window(df, spread(lookup, release_keys, like=df), keys)
        if release_keys
        else df.join(lookup, keys, "left")
    )
