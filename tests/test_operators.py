"""Unit tests for operators, using worked examples and random input checked against reference algorithms."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import coalesce, col, expr
from cropledger.operators.consensus import source_weights
from cropledger.operators.graph import ancestors, connected_components
from cropledger.operators.learning import cluster
from cropledger.operators.measures import attach_measures, pair_measures
from cropledger.operators.regression import solve_two_slopes, within_group_moments
from cropledger.operators.spelling import near_matches, one_edit_edges, text_id
from tests.support.compare import assert_same_rows
from tests.support.naive import components, edit_distance


def _words(seed: int, count: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("abé🌱", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def test_measure_operators_match_null_safe_joins(spark):
    rng = random.Random(0)
    df = spark.createDataFrame(
        [
            (
                rng.choice([None, *range(30)]),
                rng.choice("abc"),
                rng.choice([None, 1, 2]),
            )
            for _ in range(150)
        ],
        "key int, kind string, x int",
    )
    a, b, c = (
        df.filter(col("kind") == kind).toDF(f"{kind}_key", f"{kind}_kind", kind)
        for kind in "abc"
    )

    assert_same_rows(
        attach_measures(
            df, ["key"], "kind = 'a'", {"b": "kind = 'b'", "c": "kind = 'c'"}, "x"
        ).drop("kind"),
        a.join(b, expr("a_key <=> b_key"), "left")
        .join(c, expr("a_key <=> c_key"), "left")
        .select("a_key", *"abc"),
    )
    assert_same_rows(
        pair_measures(df.filter("kind != 'c'"), ["key"], "kind = 'a'", "x"),
        a.join(b, expr("a_key <=> b_key"), "full").select(
            coalesce("a_key", "b_key"), *"ab"
        ),
    )


def test_near_matches_finds_all_pairs_within_edit_distance(spark):
    names = _words(1, 150, 11)
    known_names = [word.upper() for word in _words(2, 100, 11)]
    known_names_df = spark.createDataFrame(zip(known_names), ["known_name"])
    matches_df = near_matches(
        spark.createDataFrame(zip(names), ["name"]), known_names_df, 3
    )
    pairs = [
        (name, other, edit_distance(name, other.lower()))
        for name in names
        for other in known_names
    ]
    assert_same_rows(matches_df, [pair for pair in pairs if pair[2] <= 3])


def test_one_edit_edges_give_same_components_as_brute_force(spark):
    long_text = "".join(random.Random(0).choices("abc ", k=400))
    words = [
        *_words(3, 250, 8),
        long_text,
        long_text[:200] + long_text[201:],
        long_text[::-1],
    ]
    texts_df = spark.createDataFrame(zip(words), ["text"])
    word_by_digest = {
        bytes(digest): word
        for word, digest in texts_df.select("text", text_id("text")).collect()
    }

    edges = [
        (word_by_digest[bytes(a)], word_by_digest[bytes(b)])
        for a, b in one_edit_edges(texts_df).collect()
    ]

    all_edges = [
        (a, b)
        for a, b in combinations(words, 2)
        if abs(len(a) - len(b)) < 2 and edit_distance(a, b) == 1
    ]
    assert components(words, edges) == components(words, all_edges)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(300), 300))) + [
        (999, leaf) for leaf in range(300, 500)
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = [
        (node, min(nodes))
        for node, nodes in components(range(1000), edges).items()
        if node != min(nodes)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"])), expected
    )


def test_ancestors_handles_deep_chain_ending_in_cycle(spark):
    nodes_df = spark.createDataFrame(
        [(node, node - 1 if node else 4) for node in range(70)], ["node", "parent"]
    )
    expected = [
        (node, ancestor) for node in range(70) for ancestor in range(max(node, 4) + 1)
    ]
    assert_same_rows(ancestors(nodes_df, "node", "parent"), expected)


def test_source_weights_match_with_and_without_broadcast(spark):
    rng = random.Random(0)
    df = spark.createDataFrame(
        [
            (source, item, rng.gauss(item, source))
            for source in range(1, 6)
            for item in rng.sample(range(12), 6)
        ],
        ["who", "what", "value"],
    )
    options = {
        "source": "who",
        "item": ["what"],
        "value": "value",
        "iterations": 3,
        "error_floor": 0.01,
    }
    assert_same_rows(
        source_weights(df, **options, max_broadcast_sources=2),
        source_weights(df, **options),
    )


def test_slopes_are_null_without_a_unique_solution(spark):
    price_fns = {
        "free": lambda year: 0.1 * year**2,
        "constant": lambda year: 0.1,
        "collinear": lambda year: 0.1 * year,
    }
    df = spark.createDataFrame(
        [
            (case, size, price_fn(year), year, size - 2 * price_fn(year) + 0.5 * year)
            for year in range(7)
            for case, price_fn in price_fns.items()
            for size in (1, 9)
        ],
        ["case", "size", "price", "year", "volume"],
    )
    moments_df = within_group_moments(
        df, ["case"], "size", a=col("price"), b=col("year"), y=col("volume")
    )
    assert_same_rows(
        moments_df.select("case", *solve_two_slopes()),
        [("free", -2.0, 0.5), ("constant", None, None), ("collinear", None, None)],
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_clustering_handles_few_points_and_constant_features(spark, size):
    points_df = spark.range(size).selectExpr("id", "id * 2D AS x", "7D AS flat")
    assert sorted(
        row.segment for row in cluster(points_df, ["id"], ["x", "flat"], 5).collect()
    ) == list(range(size))
