"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, spark_partition_id

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "row",
    "row_key",
    "row_no",
    "cell",
    "offset",
    "position",
    "turn",
    "arc",
    "first",
    "last",
    "size",
    "weight",
    "block",
    "bucket",
    "content",
    "salt",
    "part",
    "run",
    "times",
    "guess",
    "toxic",
    "Score",
    "threshold",
    "shard",
    "n_hit",
    "a.b",
)


def random_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate reproducible random words. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, wordless and very long texts, and duplicate rows and ids."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\n", "en", None),
        (9004, "?! ...", None, None),
        (None, random_text("no id", 30), "en", "web"),
        (None, None, None, None),
        (9005, random_text("twice", 30), "en", "web"),
        (9005, random_text("twice", 30), "en", "web"),
        (9005, random_text("same id", 30), "de", "news"),
        (9006, "Ünïcödé straße 日本語 😀 \x00 İ", "de", "news"),
        (9007, random_text("long", 60_000), "en", "books"),
        (9008, "x" * 20_000, "en", "books"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(name).alias(name)
        for name in CLASHING_NAMES
        if name.lower() not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("extras"))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_executed_plan(df)
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``df``."""
    counts = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(counts.values()) / counts.total()


def ascii_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = ascii_words(
        re.sub("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]", " ", (text or "").lower())
    )
    ngrams = {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    }
    return frozenset(ngrams if words else {text or ""})


def all_pairs_join(
    rows: Sequence[Sequence], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    """Return ``(doc_id, class_id, n_links, class_size)`` per row using a brute-force Jaccard similarity join."""
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if min(len(left), len(right)) >= 0.99 * threshold * max(
                len(left), len(right)
            ):
                overlap = len(left & right)
                if overlap / (len(left) + len(right) - overlap) >= threshold:
                    degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                    for member in (merged := clusters[i] | clusters[j]):
                        clusters[member] = merged
    member_ids = [
        [rows[member][0] for member in cluster if rows[member][0] is not None]
        for cluster in clusters
    ]
    return [
        (row[0], min(ids, default=None), degree, len(cluster))
        for row, ids, degree, cluster in zip(rows, member_ids, degrees, clusters)
    ]
