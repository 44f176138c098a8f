"""Tests for toxicity scoring on held-out documents. The small tests use synthetic offensive words."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cropledger.llm import toxicity
from cropledger.llm.queries import read_table, toxicity_scores
from cropledger.llm.text_cnn import TextCnn, train_cnn, word_features
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = random_text("vocabulary", 200).split()


def sentence(seed: int, *inserted: str) -> str:
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(10, 30))
    for index, phrase in zip(
        rng.sample(range(0, len(words), 2), len(inserted)), inserted
    ):
        words[index] = phrase
    return " ".join(words)


def insult(seed: int) -> str:
    return sentence(seed, "Grumb" + random_text(seed, 1))


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = read_table(spark, sample_dir, "labels")
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    rows = toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (row.predicted, true_labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        len(outcomes) == len(held_out_ids)
        and np.mean([predicted == label for predicted, label in outcomes]) >= 0.92
    )
    assert outcomes.count((1, 1)) > outcomes.count((0, 1)) + outcomes.count((1, 0))

    flipped_label = when(col("doc_id").isin(held_out_ids), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), rows)


def test_gradients_match_finite_differences():
    features = word_features([sentence(seed).encode() for seed in range(4)])
    vocabulary = np.unique(np.concatenate(features))
    labels = np.array([0, 1, 1, 0])
    model = TextCnn(
        vocabulary, np.linspace(0, 0.2, len(vocabulary)), np.random.default_rng(0)
    )
    param_names = ["embeddings", "filters", "weights", "bias"]
    for name in param_names:
        setattr(model, name, getattr(model, name).astype(float))

    def compute_loss() -> float:
        scores = np.array(model.score([sentence(seed).encode() for seed in range(4)]))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in zip(
        param_names,
        model.gradients([model.embedding_rows(f) for f in features], labels),
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        getattr(model, name).flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        sentence(
            seed, *(["soggy turnip"] if seed % 2 else ["turnip", "soggy"])
        ).encode()
        for seed in range(1400)
    ]
    labels = np.arange(1400) % 2 == 1
    model = train_cnn([texts[:1200]], labels[:1200], epochs=30, seed=0)
    assert (
        np.mean((np.array(model.score(texts[1200:])) >= 0.5) == labels[1200:]) >= 0.95
    )


def test_detects_toxic_stem_with_unseen_suffix_anywhere_in_long_text():
    texts = [(sentence if seed % 4 else insult)(seed).encode() for seed in range(400)]
    model = train_cnn([texts], np.arange(400) % 4 == 0, epochs=3, seed=0)
    words = random.Random(0).choices(VOCABULARY, k=30_000)
    toxic_texts = [
        " ".join([*words[:i], "“grumbish”", *words[i:]]).encode()
        for i in (0, 8190, 8191, 8192, 30_000)
    ]
    assert min(model.score(toxic_texts)) > 0.9
    assert max(model.score([" ".join(words).encode(), b"", b"?"])) < 0.1


def test_thresholds_are_calibrated_per_language(spark):
    scores = {
        "low": (0.05, 0.32),
        "high": (0.72, 0.9),
        None: (0.1, 0.9),
        "rare": (0.6, 0.9),
    }
    rows = [
        (lang, toxic, scores[lang][toxic])
        for lang in scores
        for toxic in (0, 1)
        for _ in range(25)
    ][:-10]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    scored_df = spark.createDataFrame(
        rows_with_ids, "doc_id bigint, lang string, toxic int, score double"
    )
    thresholds_df = toxicity.calibrate_thresholds(
        scored_df, scored_df.select("doc_id", "toxic")
    )
    assert dict(thresholds_df.collect()) == {"low": 0.3, "high": 0.75, None: 0.5}
    result = toxicity.apply_thresholds(with_clashing_columns(scored_df), thresholds_df)
    assert result.filter("rejected != (toxic = 1)").select(
        "lang", "threshold"
    ).distinct().collect() == [("rare", 0.5)]


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark):
    doc_rows = [(seed, (sentence if seed % 4 else insult)(seed)) for seed in range(400)]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(300)]
    labels += [(None, 1), (1, None), (0, 0), (77_777, 1), (9001, 0)]
    docs_df = with_clashing_columns(
        documents(
            spark,
            [*doc_rows, (None, insult(500)), (9005, insult(501)), *edge_case_rows()],
        )
    )
    expected_df = documents(
        spark, [*(row for row in doc_rows if row[0] % 4), *edge_case_rows()]
    )
    filtered_df = toxicity.drop_toxic(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_same_rows(filtered_df, with_clashing_columns(expected_df))


@pytest.mark.parametrize(
    "bounds", [{"max_training_rows": 30}, {"max_training_bytes": 4000}]
)
def test_training_sample_is_bounded_with_duplicate_doc_ids(spark, monkeypatch, bounds):
    training_texts = []

    def train_cnn_spy(groups, labels, **kwargs):
        training_texts.extend(text for group in groups for text in group)
        return train_cnn(groups, labels, **kwargs)

    monkeypatch.setattr(toxicity, "train_cnn", train_cnn_spy)
    docs_df = documents(spark, [(1, sentence(seed)) for seed in range(300)])
    toxicity.fit_toxicity_model(
        docs_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA), **bounds
    )
    assert 20 < len(training_texts) <= bounds.get("max_training_rows", 300)
    assert sum(map(len, training_texts)) <= bounds.get("max_training_bytes", 10_000)


def test_empty_tables(spark):
    docs_df = documents(spark, edge_case_rows())
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    assert_same_rows(toxicity.drop_toxic(docs_df, empty_labels_df), docs_df)
    assert toxicity.drop_toxic(
        documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    ).isEmpty()
