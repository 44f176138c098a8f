"""Tests that processing long texts in chunks does not affect the result."""

import numpy as np

from cropledger.llm import language, words
from tests.llm.support import random_text

TEXTS = [
    text.encode()
    for text in [
        "",
        random_text(1, 500),
        "?",
        "Ä b",
        random_text(2, 300).upper(),
        " ä,b ",
    ]
]


def test_word_hashes_are_independent_of_chunk_size(monkeypatch):
    hashes, offsets = words.word_hashes(TEXTS, (None, 4))
    assert offsets.tolist() == [0, 0, 500, 500, 502, 802, 804] and np.array_equal(
        hashes[500:502], hashes[802:]
    )
    monkeypatch.setattr(words, "PIECE_BYTES", 20)
    assert all(
        map(np.array_equal, words.word_hashes(TEXTS, (None, 4)), (hashes, offsets))
    )


def test_word_longer_than_chunk_is_fully_hashed_and_preserves_stem():
    long_word = b"x" * 3 * words.PIECE_BYTES
    hashes, offsets = words.word_hashes(
        [long_word + b"a", b"xxxxx " + long_word + b"a", long_word + b"b"], (None, 4)
    )
    assert offsets.tolist() == [0, 1, 3, 4]
    assert hashes[0, 0] == hashes[2, 0] != hashes[3, 0] and len(set(hashes[:, 1])) == 1


def test_ngrams_are_independent_of_chunk_size(monkeypatch):
    unchunked = [language.ngram_set(text, 4) for text in TEXTS]
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert all(
        np.array_equal(language.ngram_set(text, 4), expected)
        for text, expected in zip(TEXTS, unchunked)
    )
