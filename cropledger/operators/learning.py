"""Clustering and text classification with MLlib, arranged so that reruns agree."""

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from cropledger.execution import cached
from cropledger.storage.scratch import materialize

_POINTS_PER_PARTITION = 500_000
_HASHED_FEATURES = 1 << 15


def cluster(
    points: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    count: int,
    seed: int = 0,
) -> DataFrame:
    """Add a k-means ``segment`` from 0 to ``count - 1``, with each feature scaled to variance 1.

    MLlib draws its starting centres partition by partition. The points are therefore arranged by
    their unique ``keys`` alone, which makes the result independent of the cluster and of row order.
    """
    points = materialize(points)
    size = points.count()
    if size < 2:
        return points.withColumn("segment", lit(0))
    steps = [
        VectorAssembler(inputCols=list(features), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=count, seed=seed, maxIter=100, tol=1e-6, predictionCol="segment"),
    ]
    arranged = points.repartition(math.ceil(size / _POINTS_PER_PARTITION), *keys)
    with cached(arranged.sortWithinPartitions(*keys)) as training:
        model = Pipeline(stages=steps).fit(training)
    return model.transform(points).select(*points.columns, "segment")


def _vectorize_tokens(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per document. Hashing comes first, which bounds the set however long the document is."""
    buckets = collect_set(pmod(xxhash64("token"), lit(_HASHED_FEATURES)).cast("string"))
    hashing = HashingTF(
        inputCol="buckets", outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return hashing.transform(tokens.groupBy(*keys).agg(buckets.alias("buckets")))


def classify_documents(
    training: DataFrame, unknown: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """The ``keys`` of each ``unknown`` document with the ``predicted`` label, by naive Bayes.

    Both inputs have a row per ``token`` of a document, and ``label`` is one of the ``keys``. The
    model's size doesn't depend on the vocabulary. With nothing to train on, predictions are null.
    """
    examples = materialize(
        _vectorize_tokens(training, keys).select(
            col(label).alias("class_name"), "features"
        )
    )
    documents = _vectorize_tokens(unknown, keys)
    if examples.isEmpty():
        return documents.select(*keys, lit(None).cast("string").alias("predicted"))
    classes = StringIndexer(inputCol="class_name", outputCol="label").fit(examples)
    model = NaiveBayes(smoothing=0.01).fit(classes.transform(examples))
    names = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes.labels
    )
    return names.transform(model.transform(documents)).select(*keys, "predicted")
