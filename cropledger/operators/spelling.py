"""Fuzzy name matching by edit distance, using equi-joins to avoid a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, levenshtein, lower, sha2, unhex

from cropledger.execution import broadcast_if_small


def _with_segments(df: DataFrame, num_segments: int) -> DataFrame:
    """Split ``known_length`` into ``num_segments`` near-equal segments, one row each with ``start`` and ``size``."""
    return df.selectExpr(
        "*", f"explode(sequence(0, {num_segments - 1})) AS segment_no"
    ).withColumns(
        {
            "start": expr(f"segment_no * known_length DIV {num_segments}"),
            "size": expr(
                f"(segment_no + 1) * known_length DIV {num_segments} - segment_no * known_length DIV {num_segments}"
            ),
        }
    )


def near_matches(
    names: DataFrame, known_names: DataFrame, max_distance: int
) -> DataFrame:
    """Join each row of ``names`` to every ``known_name`` within ``max_distance`` edits of its ``name``.

    Matching is case-insensitive. If a known name is split into ``max_distance + 1`` segments, at least
    one is unchanged in any match, and its shift is bounded by the edits before and after it (Li
    et al., "Pass-Join", 2011). Only names that share such a segment are compared.
    """
    num_segments = max_distance + 1
    known_names = known_names.selectExpr(
        "known_name", "length(lower(known_name)) AS known_length"
    )
    segment_index = _with_segments(known_names, num_segments).selectExpr(
        "known_name",
        "known_length",
        "segment_no",
        "substr(lower(known_name), start + 1, size) AS segment",
    )
    delta_range = f"sequence(-{max_distance}, {max_distance})"
    candidates = (
        names.selectExpr("*", "lower(name) AS folded")
        .selectExpr("*", f"explode({delta_range}) AS surplus")
        .withColumn("known_length", expr("length(folded) - surplus"))
        .join(
            broadcast_if_small(known_names.select("known_length")),
            "known_length",
            "left_semi",
        )
    )
    probes = (
        _with_segments(candidates, num_segments)
        .selectExpr("*", f"explode({delta_range}) AS shift")
        .filter(
            f"abs(shift) + abs(surplus - shift) <= {max_distance} AND start + shift >= 0"
        )
        .withColumn("segment", expr("substr(folded, start + shift + 1, size)"))
    )
    distance = levenshtein("folded", lower("known_name"), max_distance)
    return (
        probes.join(
            broadcast_if_small(segment_index), ["known_length", "segment_no", "segment"]
        )
        .select(*names.columns, "known_name", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )


def text_id(text: Column | str) -> Column:
    """Return the SHA-256 digest of a string, for use as a fixed-length key."""
    return unhex(sha2(text, 256))


def _filter_one_edit_candidates(texts: DataFrame) -> DataFrame:
    """Keep strings that share their first or last half with another whose length differs by at most 1.

    A single edit leaves one half of the shorter string unchanged, so there are no false negatives. This
    avoids the quadratic cost of generating every single-character deletion of a long, unique note.
    """
    half_hashes = texts.selectExpr(
        "text", "explode(array(length(text), length(text) - 1)) AS span"
    ).selectExpr(
        "text",
        """explode(array(xxhash64(span, 'first', left(text, span DIV 2)),
                         xxhash64(span, 'last', right(text, span DIV 2)))) AS half""",
    )
    shared_hashes = half_hashes.groupBy("half").count().filter("count > 1")
    return (
        half_hashes.join(shared_hashes, "half", "left_semi").select("text").distinct()
    )


def one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting the distinct ``text`` values at edit distance 1.

    Each vertex is a ``text_id``. Strings that match after deleting the same position are all one
    substitution apart, so each is linked only to the group's minimum ID instead of to every member;
    the group's size is bounded by the alphabet. If deleting a character from one string yields
    another, the two are linked as one deletion apart.
    """
    deletion_variants = (
        _filter_one_edit_candidates(texts)
        .filter("text != ''")
        .withColumn("a", text_id("text"))
        .selectExpr("*", "explode(sequence(1, length(text))) AS gap")
        .select(
            "a",
            "gap",
            text_id(expr("overlay(text PLACING '' FROM gap FOR 1)")).alias("rest"),
        )
    )
    substitution_edges = deletion_variants.select(
        "a", F.min("a").over(Window.partitionBy("rest", "gap")).alias("b")
    )
    text_ids = texts.select(text_id("text").alias("b"))
    deletion_edges = deletion_variants.selectExpr("a", "rest AS b").join(
        text_ids, "b", "left_semi"
    )
    return substitution_edges.filter("a != b").unionByName(deletion_edges)
