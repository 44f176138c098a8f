"""Language identification using string kernels.

The kernel counts the character n-grams, up to a maximum length, that two texts share, normalized so that
self-similarity is 1. This is the blended-spectrum presence kernel of Ionescu, Popescu and Cahill (2014).
One-vs-rest ridge regression is solved in the span of a few landmark texts (the Nyström method), so
fitting is a sum over texts and scoring is a matrix product.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from cropledger.llm.arrays import flatten, sorted_distinct
from cropledger.llm.rows import MAX_RANDOM_HASH, random_hash, pack_row, unpack_row
from cropledger.llm.tasks import map_texts, share, batch_arrow_texts, utf8
from cropledger.llm.words import fold
from cropledger.storage.scratch import materialize

UNDETERMINED = "und"
NGRAM_BITS = 20
FITTING_TASKS = 16
CHARACTERS_AT_ONCE = 1 << 18
_TEXTS_PER_PRODUCT = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACES = re.compile(b"  +")
_LETTER = r"\p{L}"


def _ngram_hashes(code_points: np.ndarray, longest_ngram: int) -> np.ndarray:
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, longest_ngram):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[length:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(hashes) >> (32 - NGRAM_BITS)


def ngram_set(text: bytes, longest_ngram: int) -> np.ndarray:
    """Return the distinct hashes of all 1- to ``longest_ngram``-character n-grams in the folded, single-spaced text."""
    normalized = _SPACES.sub(b" ", b" " + fold(text) + b" ").decode()
    hashes = np.zeros(0, np.uint32)
    for start in range(0, len(normalized), CHARACTERS_AT_ONCE):
        window = normalized[
            start : start + CHARACTERS_AT_ONCE + longest_ngram - 1
        ].encode("utf-32-le")
        hashes = sorted_distinct(
            np.append(
                hashes, _ngram_hashes(np.frombuffer(window, "<u4"), longest_ngram)
            )
        )
    return hashes


def _presence_matrix(ngram_sets: list[np.ndarray], ngrams: np.ndarray) -> np.ndarray:
    """Build a matrix with a row per set and a column per n-gram, scaled so row dot products are kernel values."""
    ngram_to_column = np.zeros(1 << NGRAM_BITS, np.int32)
    ngram_to_column[ngrams] = np.arange(1, len(ngrams) + 1)
    matrix = np.zeros((len(ngram_sets), len(ngrams) + 1), np.float32)
    for row, hashes in zip(matrix, ngram_sets):
        row[ngram_to_column.take(hashes)] = len(hashes) ** -0.5
    return matrix[:, 1:]


def _presence_batches(
    ngram_sets: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and the corresponding presence matrix for each batch of sets."""
    for start in range(0, len(ngram_sets), _TEXTS_PER_PRODUCT):
        batch = ngram_sets[start : start + _TEXTS_PER_PRODUCT]
        ngrams = sorted_distinct(np.concatenate(batch))
        yield ngrams, _presence_matrix(batch, ngrams)


class Landmarks:
    """Bitmap index of the n-grams in each landmark, using at most ``2 ** NGRAM_BITS`` bits per landmark."""

    def __init__(self, ngram_sets: list[np.ndarray]):
        set_ids, ngrams = flatten(ngram_sets)
        vocabulary = sorted_distinct(ngrams)
        self.row_of = np.zeros(1 << NGRAM_BITS, np.int32)
        self.row_of[vocabulary] = np.arange(1, len(vocabulary) + 1)
        self._bits = np.zeros((len(vocabulary) + 1, len(ngram_sets) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (self.row_of[ngrams], set_ids // 8),
            (128 >> set_ids % 8).astype(np.uint8),
        )
        self._scales = np.array([len(hashes) ** -0.5 for hashes in ngram_sets])

    def _holders(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self._bits[rows], axis=1, count=len(self._scales)).astype(
            np.float32
        )

    def kernel(
        self, ngram_sets: list[np.ndarray], chunk_size: int = 4096
    ) -> np.ndarray:
        """Compute the kernel between each n-gram set and each landmark."""
        blocks = []
        for ngrams, presence in _presence_batches(ngram_sets):
            chunks = (
                slice(start, start + chunk_size)
                for start in range(0, len(ngrams), chunk_size)
            )
            blocks.append(
                sum(
                    presence[:, chunk] @ self._holders(self.row_of[ngrams[chunk]])
                    for chunk in chunks
                )
            )
        return np.concatenate(blocks) * self._scales

    def ngram_weights(
        self, coefficients: np.ndarray, chunk_size: int = 4096
    ) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights, so that ``presence @ weights = kernel @ coefficients``."""
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(self._bits), chunk_size)
        )
        scaled = coefficients * self._scales[:, None]
        return np.concatenate(
            [(self._holders(chunk) @ scaled).astype(np.float32) for chunk in chunks]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. ``weights[row_of[ngram]]`` holds an n-gram's weight for each of ``languages``."""

    languages: list[str]
    longest_ngram: int
    row_of: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> Iterator[tuple[str, float]]:
        """Yield each text's highest-scoring language and its score as a fraction of the sum of positive scores."""
        for ngrams, presence in _presence_batches(
            [ngram_set(text, self.longest_ngram) for text in texts]
        ):
            scores = (presence @ self.weights[self.row_of[ngrams]]).astype(float)
            clipped_scores = np.maximum(scores, 1e-9)
            confidences = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1)
            yield from zip(
                (self.languages[best] for best in scores.argmax(axis=1)),
                confidences.tolist(),
            )


def _training_sample(
    labelled_df: DataFrame, counts: dict[str, int], max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts with an equal quota per language. ``place`` is the per-language rank."""
    quota = max(1, max_rows // len(counts))
    limits = map_from_arrays(
        lit(list(counts)),
        lit([1.1 * MAX_RANDOM_HASH * quota / n for n in counts.values()]),
    )
    sample_df = labelled_df.withColumn("turn", random_hash(seed, "text")).filter(
        col("turn") <= limits[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("turn"))
    return (
        sample_df.dropDuplicates(["lang", "turn"])
        .withColumn("place", rank)
        .filter(col("place") <= quota)
    )


def _compute_normal_equations(
    sample_df: DataFrame, landmarks: Landmarks, languages: list[str], longest_ngram: int
) -> np.ndarray:
    """Sum ``[K'K | K'Y]`` across tasks, where ``K`` is the sample's kernel matrix and ``Y`` its one-hot labels."""
    shared_landmarks = share(sample_df.sparkSession, landmarks)

    def accumulate_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = []
        for batch in batches:
            groups = (
                [ngram_set(text, longest_ngram) for text in group]
                for group in batch_arrow_texts(batch["text"])
            )
            kernel = np.concatenate(
                [shared_landmarks.value.kernel(ngram_sets) for ngram_sets in groups]
            )
            targets = np.eye(len(languages))[
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            ]
            sums = [sum(sums) + kernel.T @ np.hstack([kernel, targets])]
        yield pa.record_batch(
            {"sums": pa.array([total.tobytes() for total in sums], pa.binary())}
        )

    train_df = sample_df.repartition(FITTING_TASKS).select(
        "lang", utf8("text").alias("text")
    )
    return sum(
        np.frombuffer(row.sums)
        for row in train_df.mapInArrow(accumulate_moments, "sums binary").collect()
    )


def fit_language_model(
    docs: DataFrame,
    *,
    max_training_rows: int = 16_000,
    n_landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 1e-6,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Fitting runs on the executors, over a sample of at most ``max_training_rows`` distinct, untruncated texts.
    The sample and the landmarks are both balanced across languages, and ``n_landmarks`` must be at least the
    number of languages. The model has at most ``2 ** NGRAM_BITS`` weights per language. Without training
    data, it labels every text as undetermined.
    """
    labelled_df = docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select("text", "lang")
    counts_df = labelled_df.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(sorted(counts_df.limit(n_landmarks + 1).collect()))
    if len(counts) > n_landmarks:
        raise ValueError(f"There are more languages than the {n_landmarks} landmarks")
    if not counts:
        return LanguageModel(
            [UNDETERMINED],
            1,
            np.zeros(1 << NGRAM_BITS, np.int32),
            np.zeros((1, 1), np.float32),
        )

    sample_df = materialize(
        _training_sample(labelled_df, counts, max_training_rows, seed)
    )
    ngrams_col = map_texts(
        "text",
        lambda texts: [ngram_set(text, longest_ngram).tobytes() for text in texts],
        "binary",
    )
    landmark_rows = (
        sample_df.orderBy("place", "lang")
        .limit(n_landmarks)
        .select(ngrams_col)
        .collect()
    )
    ngram_sets = [np.frombuffer(row[0], np.uint32) for row in landmark_rows]
    landmarks = Landmarks(ngram_sets)
    moments = _compute_normal_equations(
        sample_df, landmarks, list(counts), longest_ngram
    ).reshape(len(ngram_sets), -1)
    penalty = ridge * sample_df.count() * landmarks.kernel(ngram_sets)
    coefs = np.linalg.lstsq(
        moments[:, : len(ngram_sets)] + penalty,
        moments[:, len(ngram_sets) :],
        rcond=1e-9,
    )[0]
    return LanguageModel(
        list(counts), longest_ngram, landmarks.row_of, landmarks.ngram_weights(coefs)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, using only each row's full ``text`` and no shuffle.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the first language in code
    point order. All rows are kept regardless of their other columns, and existing columns with the added
    names are replaced.
    """
    shared_model = share(docs.sparkSession, model)
    prediction_col = map_texts(
        "text",
        lambda texts: shared_model.value.predict(texts),
        "lang string, score double",
    )
    is_identified = col("row.text").rlike(_LETTER) & (col("guess.lang") != UNDETERMINED)
    predictions_df = docs.select(pack_row(), prediction_col.alias("guess")).select(
        "row",
        when(is_identified, col("guess.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_identified, col("guess.score")).otherwise(0.0).alias("score"),
    )
    return unpack_row(predictions_df, "lang_pred", "score")
