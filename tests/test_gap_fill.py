"""Tests that proportional fitting shuffles a typical report once and gives the same estimates when run in blocks."""

import random

import pytest
from pyspark.sql.functions import lit, nanvl

from cropledger.operators import proportional
from cropledger.storage.scratch import materialize
from tests.support.compare import assert_same_rows


@pytest.fixture
def facts(spark):
    rng = random.Random(0)
    rows = [
        (
            1,
            release,
            "imports",
            "",
            f"country {country}",
            year,
            rng.choice([0.0, -1.0, *[rng.random()] * 5]),
        )
        for release in range(3)
        for country in range(6)
        for year in range(1990 + release, 1997)
        if rng.random() < 0.6
    ]
    # Synthetic edge cases: a year and a series without a factor, and amounts whose factors underflow to 0.
    extremes = [
        ("a", 0, 5e-324),
        ("a", 5, -1.0),
        ("b", 1, 0.0),
        ("c", 1, 5e-324),
        ("d", 1, 1e300),
        ("d", 9999, 1e-300),
    ]
    rows += [(2, 1, "imports", "", *fact) for fact in extremes]
    key_schema = "publisher_id bigint, release_id bigint, dataset string, section string, country string"
    return spark.createDataFrame(rows, f"{key_schema}, period_year int, amount double")


def test_extra_iterations_add_no_shuffles_or_writes(facts, monkeypatch):
    def count_shuffles_and_writes(iterations: int) -> int:
        stages = []
        monkeypatch.setattr(
            proportional, "materialize", lambda df: stages.append(df) or materialize(df)
        )
        stages.append(proportional.fill_gaps(facts, iterations))
        return sum(
            1 + df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            for df in stages
        )

    assert count_shuffles_and_writes(20) == count_shuffles_and_writes(1)


def test_estimates_are_independent_of_block_size(facts, monkeypatch):
    def collect_estimates() -> list:
        return (
            proportional.fill_gaps(facts, 20)
            .withColumn("estimate", nanvl("estimate", lit(-1.0)))
            .collect()
        )

    single_block_estimates = collect_estimates()
    monkeypatch.setattr(proportional, "FACTS_PER_BLOCK", 3)
    assert {row.publisher_id for row in single_block_estimates} == {1, 2}
    assert_same_rows(single_block_estimates, collect_estimates())
