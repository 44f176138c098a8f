"""Test decontamination against a brute-force n-gram search. Benchmark items and documents are synthetic."""

import math
import random

import pytest

from cropledger.llm import decontamination
from cropledger.llm.decontamination import (
    decontaminate,
    find_contamination,
    index_benchmark,
)
from cropledger.llm.queries import contamination_report, reference_sql
from cropledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    ascii_words,
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import DuckDbReference, assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def word_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


@pytest.mark.parametrize("coverage", [1.0, 0.6])
def test_automaton_matches_brute_force_search(coverage):
    rng = random.Random(0)
    for _ in range(400):
        items = [
            (str(i), rng.choices("abc", k=rng.randint(0, 12)))
            for i in range(rng.randint(0, 6))
        ]
        text = rng.choices("abcd", [5, 5, 5, 1], k=40)
        automaton = SuffixAutomaton(items, 5, coverage)
        expected_hits = {
            (item_id, start, start + n)
            for item_id, words in items
            if (n := min(5, math.ceil(coverage * len(words))))
            for start, ngram in enumerate(word_ngrams(text, n))
            if ngram in word_ngrams(words, n)
        }
        spans, item_ids, _ = automaton.find(text)
        assert (set(spans), item_ids) == (
            {hit[1:] for hit in expected_hits},
            {hit[0] for hit in expected_hits},
        )

        item_ngrams = {
            ngram
            for _, words in items
            for n in range(1, 13)
            for ngram in word_ngrams(words, n)
        }
        expected_lengths = {
            end: n
            for end in range(1, 41)
            for n in range(1, end + 1)
            if tuple(text[end - n : end]) in item_ngrams
        }
        assert {
            end: length for end, length, _ in automaton.longest_matches(text)
        } == expected_lengths


def test_sample_matches_reference_sql_without_shuffle(spark, sample_dir):
    report = contamination_report(spark, sample_dir)
    assert (
        "Exchange" not in get_executed_plan(report)
        and not report.filter("contaminated").isEmpty()
    )
    DuckDbReference(sample_dir).assert_matches(
        report, reference_sql("contamination_report")
    )


def test_edge_cases_match_reference_sql_with_multiple_automata(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_PER_AUTOMATON", 100)
    items = [
        (9, NUMBER_WORDS_TEXT),
        (10, NUMBER_WORDS_TEXT),
        (10, "straße 日本語"),
        (None, random_text("no id", 12)),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "日本語"),
        (6, random_text("twice", 9)),
        (6, random_text("twice", 9)),
        (7, random_text("long", 60_000)[-300:]),
    ]
    rows = [
        (1, NUMBER_WORDS_TEXT.upper()),
        (2, NUMBER_WORDS_TEXT[:-18]),
        (3, f"x_{NUMBER_WORDS_TEXT}-{NUMBER_WORDS_TEXT}é"),
        *edge_case_rows(),
    ]
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report = contamination_report(spark, str(tmp_path))
    DuckDbReference(tmp_path).assert_matches(
        report, reference_sql("contamination_report")
    )


def test_removes_matches_iteratively_and_drops_mostly_contaminated_documents(spark):
    prefix, suffix, (left, right) = (
        random_text("before", 20),
        random_text("after", 20),
        NUMBER_WORDS_TEXT.split(" six "),
    )
    rows = [
        (1, f"{prefix} é: {NUMBER_WORDS_TEXT.title()}! {suffix}"),
        (2, f"{prefix} {left} six {NUMBER_WORDS_TEXT} {right} {suffix}"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (3, f"Say {NUMBER_WORDS_TEXT}"), *edge_case_rows()])
    )
    index = index_benchmark(
        spark.createDataFrame([(1, NUMBER_WORDS_TEXT)], ITEMS_SCHEMA)
    )
    first_doc = find_contamination(docs, index).filter("doc_id = 1").first()
    assert (
        first_doc.n_words,
        first_doc.n_hit,
        first_doc.longest_match,
        first_doc.spans,
    ) == (53, 12, 12, [(21, 33)])

    cleaned = decontaminate(docs, index, length_column="n_chars")
    assert get_executed_plan(cleaned).count("ArrowEvalPython") == 1
    expected = [
        (1, f"{prefix} é: ! {suffix}"),
        (2, f"{prefix}  {suffix}"),
        *edge_case_rows(),
    ]
    assert_same_rows(cleaned, with_clashing_columns(documents(spark, expected)))


def test_handles_empty_tables(spark):
    index = index_benchmark(spark.createDataFrame([], ITEMS_SCHEMA))
    actual = find_contamination(documents(spark, edge_case_rows()), index).select(
        "n_words", "n_hit", "clean_text"
    )
    assert_same_rows(
        actual, [(len(ascii_words(row[1])), 0, row[1]) for row in edge_case_rows()]
    )
    assert decontaminate(documents(spark, []), index).isEmpty()
