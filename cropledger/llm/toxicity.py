"""Score documents for toxicity with a CNN and filter them using per-language thresholds."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    sequence,
)

from cropledger.execution import broadcast_if_small
from cropledger.llm.rows import MAX_RANDOM_HASH, random_hash, pack_row, unpack_row
from cropledger.llm.tasks import batch_by_bytes, map_texts, share, utf8
from cropledger.llm.text_cnn import TextCnn, train_cnn
from cropledger.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 20


def _aggregate_labels_by_document(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )


def split_labels(
    labels: DataFrame, calibration_fraction: float = 0.2, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split labels into training and calibration sets. Calibrating on training data would be over-optimistic."""
    is_calibration = (
        random_hash(seed, lit("calibration"), "doc_id")
        < calibration_fraction * MAX_RANDOM_HASH
    )
    return labels.filter(~is_calibration), labels.filter(is_calibration)


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample distinct, whole texts within both limits, up to ``max_rows // 3`` toxic. Shuffles only sampled texts."""
    permuted = labels.orderBy(random_hash(seed, "doc_id"))
    ids = (
        permuted.filter("toxic")
        .limit(max_rows // 3)
        .union(permuted.filter("NOT toxic").limit(max_rows - max_rows // 3))
    )
    texts = materialize(
        docs.select("doc_id", utf8("text").alias("text"))
        .join(broadcast(ids), "doc_id")
        .filter(length("text") <= max_bytes // 16)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select(
            "*", random_hash(seed, "text").alias("turn"), length("text").alias("size")
        )
    )
    within_limits = (
        texts.select("turn", "size")
        .orderBy("turn")
        .limit(max_rows)
        .withColumn("total", F.sum("size").over(Window.orderBy("turn")))
        .filter(col("total") <= max_bytes)
    )
    return texts.filter(col("turn") <= lit(within_limits.agg(F.max("turn")).first()[0]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 9_000,
    max_training_bytes: int = 24 << 20,
    epochs: int = 3,
    seed: int = 0,
) -> TextCnn:
    """Train a model on the ``text`` of documents that have a ``(doc_id, toxic)`` row in ``labels``.

    Training runs on the driver, on a sample of at most ``max_training_rows`` distinct texts totalling at most
    ``max_training_bytes``, each at most 1/16 of that. Toxic texts are oversampled, and the bias is corrected to
    the true class prior. Null labels and ids are ignored, and conflicting labels resolve to toxic.
    """
    labels = materialize(_aggregate_labels_by_document(labels))
    sample = _training_sample(docs, labels, max_training_rows, max_training_bytes, seed)
    rows = sorted(sample.select("turn", "toxic", "text").toLocalIterator())
    is_toxic = np.array([row.toxic for row in rows], bool)
    model = train_cnn(
        list(batch_by_bytes(bytes(row.text) for row in rows)),
        is_toxic,
        epochs=epochs,
        seed=seed,
    )
    if 0 < is_toxic.sum() < len(is_toxic):
        prior_odds = labels.selectExpr("count_if(toxic) / count_if(NOT toxic)").first()[
            0
        ]
        model.bias += math.log(prior_odds * (~is_toxic).sum() / is_toxic.sum())
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace ``score`` (0 to 1), based only on each row's full ``text``. Nulls are scored as empty text."""
    broadcast_model = share(docs.sparkSession, model)
    return docs.withColumn(
        "score",
        map_texts("text", lambda texts: broadcast_model.value.score(texts), "double"),
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, *, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximises F1 over all labelled ``(doc_id, lang, score)`` rows.

    Candidates are multiples of 0.05. Ties prefer the one closest to 0.5, then the higher one. A null ``lang``
    is treated as a separate language. Languages with fewer than ``min_examples`` of either class are omitted.
    """
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.select("doc_id", "lang", score_bin)
        .join(_aggregate_labels_by_document(labels), "doc_id")
        .groupBy("lang", "step")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
    )
    metrics = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(
            expr("least(sum(toxic), sum(clean)) AS examples"),
            expr("sum(if(step >= cut, toxic, 0)) AS caught"),
            expr("sum(if(step >= cut, clean, toxic)) AS errors"),
        )
        .filter(col("examples") >= max(min_examples, 1))
    )
    sort_key = f"struct(2 * caught / (2 * caught + errors), -abs(cut - {THRESHOLD_STEPS * DEFAULT_THRESHOLD}), cut)"
    return materialize(
        metrics.groupBy("lang").agg(
            expr(f"max_by(cut, {sort_key}) / {THRESHOLD_STEPS} AS threshold")
        )
    )


def _flag_rejected(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` and a ``rejected`` flag to ``(row, lang, score)`` rows."""
    lookup = broadcast_if_small(
        thresholds.selectExpr("lang AS calibrated", "threshold")
    )
    joined = scored.join(lookup, expr("lang <=> calibrated"), "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return joined.withColumn("rejected", col("score") >= col("threshold"))


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace ``threshold`` (0.5 for uncalibrated languages) and ``rejected`` (``score >= threshold``)."""
    return unpack_row(
        _flag_rejected(scored.select(pack_row(), "lang", "score"), thresholds),
        "threshold",
        "rejected",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train and calibrate a model, score ``docs``, and return the non-rejected rows unchanged.

    Each row is classified only by its text and language, so duplicates and null ids need no special handling.
    With no toxic labels, nothing is rejected. The corpus is shuffled only if the labels are too large to broadcast.
    """
    training, calibration = split_labels(labels)
    model = fit_toxicity_model(docs, training)
    calibration = materialize(_aggregate_labels_by_document(calibration))
    labelled = docs.select("doc_id", "lang", "text").join(
        broadcast_if_small(calibration), "doc_id", "left_semi"
    )
    thresholds = calibrate_thresholds(
        materialize(score_toxicity(labelled, model).drop("text")), calibration
    )
    scored = score_toxicity(docs.select(pack_row(), "lang", "text"), model)
    return unpack_row(_flag_rejected(scored, thresholds).filter("NOT rejected"))
