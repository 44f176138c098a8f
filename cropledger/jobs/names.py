"""Jobs for maintaining the lookup tables that reconcile country names."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    expr,
    lit,
    lower,
    regexp_replace,
)

from cropledger.archive import Archive
from cropledger.datasets import MEMBER_TRADE
from cropledger.execution import broadcast_if_small
from cropledger.operators.graph import connected_components
from cropledger.operators.population import alias_set_for_dataset, resolve_aliases
from cropledger.operators.sheets import filter_entry_rows, has_numeric_cell
from cropledger.operators.spelling import near_matches, one_edit_edges, text_id
from cropledger.storage.scratch import materialize


def unmatched_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report country names whose facts have no matching population record, with the reason."""
    archive = Archive(spark, tables_dir)
    population_keys = archive.population().selectExpr(
        "country AS population_name", "year AS period_year"
    )
    known_names = population_keys.selectExpr(
        "population_name", "true AS is_known"
    ).distinct()
    aliases = archive.table("country_aliases")
    return (
        resolve_aliases(archive.facts(), aliases, alias_set_for_dataset(col("dataset")))
        .join(broadcast_if_small(population_keys), population_keys.columns, "left_anti")
        .groupBy("alias_set", "country", "population_name")
        .agg(
            count("*").alias("fact_count"),
            countDistinct("publisher_id").alias("publisher_count"),
            F.min("period_year").alias("first_year"),
            F.max("period_year").alias("last_year"),
        )
        .join(broadcast_if_small(known_names), "population_name", "left")
        .selectExpr(
            "alias_set",
            "country",
            "population_name",
            "if(is_known, 'missing_year', 'unknown_name') AS reason",
            "fact_count",
            "publisher_count",
            "first_year",
            "last_year",
        )
    )


def lookup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the manually maintained lookup tables for unused, unmatched and ambiguous names.

    A misspelt member understates a former state's population, an importer without a region is dropped
    from regional totals, and a name shared by two locations causes join fan-out. None of these
    fails a build.
    """
    archive = Archive(spark, tables_dir)
    lookups = archive.lookups
    population = archive.population()
    country_rows = (
        filter_entry_rows(archive.sheets())
        .filter("label != ''")
        .filter(has_numeric_cell())
    )
    reported = materialize(country_rows.select("dataset", "label").distinct())
    importers = reported.filter(col("dataset").isin(*MEMBER_TRADE)).select("label")
    aliases = lookups.country_aliases
    regions = lookups.country_regions.select("country")
    members = lookups.composite_members.select("member_name")
    pair_names = lookups.combined_series.selectExpr(
        "explode(array(combined_name, first_country, second_country))"
    )
    reported_keys = reported.select(alias_set_for_dataset(col("dataset")), "label")
    duplicate_keys = population.groupBy("country", "year").count().filter("count > 1")
    findings = {
        "alias_never_reported": aliases.select("alias_set", "country")
        .subtract(reported_keys)
        .select("country"),
        "alias_target_unknown": aliases.select("country_pop").subtract(
            population.select("country")
        ),
        "composite_member_unknown": members.subtract(
            archive.locations().select("country")
        ),
        "importer_without_region": importers.subtract(regions),
        "region_never_reported": regions.subtract(importers),
        "pair_name_never_reported": pair_names.subtract(importers),
        "population_name_ambiguous": duplicate_keys.select("country"),
    }
    finding_dfs = [
        names.select(lit(finding), "*").toDF("finding", "name")
        for finding, names in findings.items()
    ]
    return reduce(DataFrame.union, finding_dfs).distinct()


def _name_counts(archive: Archive) -> DataFrame:
    return (
        archive.facts()
        .groupBy(col("country").alias("name"))
        .agg(expr("count(*) AS fact_count"))
    )


def alias_suggestions(
    spark: SparkSession, tables_dir: str, max_distance: int = 3, per_name: int = 3
) -> DataFrame:
    """Suggest the closest known names by edit distance for each misspelt or footnoted country."""
    archive = Archive(spark, tables_dir)
    known_names = (
        archive.table("population_rows")
        .selectExpr("location_name AS known_name")
        .union(archive.table("composite_members").select("composite_name"))
        .union(archive.table("country_aliases").select("country"))
        .distinct()
    )
    unmatched = _name_counts(archive).join(
        broadcast_if_small(known_names), expr("name = known_name"), "left_anti"
    )
    rank = "row_number() OVER (PARTITION BY name ORDER BY distance, known_name)"
    return (
        near_matches(unmatched, known_names, max_distance)
        .selectExpr(
            "name AS country",
            f"{rank} AS suggestion_rank",
            "known_name AS suggestion",
            "distance",
            "fact_count",
        )
        .filter(col("suggestion_rank") <= per_name)
    )


def _normalize_name(col_name: str) -> Column:
    """Lowercase a name and strip its trailing footnote marker."""
    return lower(regexp_replace(col_name, r" [0-9]\z", ""))


def country_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster a country's spellings, footnoted forms and aliases under its most frequent name.

    Clusters are the connected components of a graph whose edges are aliases and single-character edits.
    """
    archive = Archive(spark, tables_dir)
    aliases = archive.table("country_aliases")
    alias_names = aliases.selectExpr(
        "explode(array(country, country_pop)) AS name", "0L AS fact_count"
    )
    names = materialize(
        _name_counts(archive)
        .union(alias_names)
        .groupBy("name")
        .agg(F.sum("fact_count").alias("fact_count"))
        .withColumn("text", _normalize_name("name"))
    )
    alias_edges = aliases.select(
        text_id(_normalize_name("country")).alias("a"),
        text_id(_normalize_name("country_pop")).alias("b"),
    )
    components = connected_components(
        one_edit_edges(names.select("text").distinct()).union(alias_edges)
    )
    members = (
        names.withColumn("node", text_id("text"))
        .join(components, "node", "left")
        .selectExpr("name", "fact_count", "coalesce(root, node) AS cluster")
    )
    clusters = members.groupBy("cluster").agg(
        expr("min_by(name, struct(-fact_count, name)) AS cluster_name"),
        count("*").alias("cluster_size"),
    )
    return members.join(clusters, "cluster").selectExpr(
        "name AS country", "fact_count", "cluster_name", "cluster_size"
    )
