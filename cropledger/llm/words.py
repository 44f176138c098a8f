"""Vectorized word tokenization and hashing for batches of texts."""

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np

from cropledger.llm.arrays import splitmix64

PIECE_BYTES = 64 << 10

_SPACE = ord(" ")
_ASCII_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# The Unicode ranges for Latin-1 symbols, general punctuation and CJK punctuation, including wide spaces.
_UNICODE_SEPARATORS = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
_HASH_BASE = 0x9E3779B97F4A7C15


def fold_ascii(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace non-alphanumeric ASCII with spaces, preserving byte offsets."""
    return text.translate(_ASCII_FOLD_TABLE)


def fold(text: bytes) -> bytes:
    """Lowercase the text and replace whitespace and punctuation with spaces, so words are space-delimited."""
    if not text.isascii():
        text = _UNICODE_SEPARATORS.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return fold_ascii(text)


def _split_into_chunks(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Split space-padded text at word boundaries, yielding ``(offset, chunk)`` pairs.

    Each chunk starts and ends with a space. A word too long to fit in a chunk is replaced by its
    prefix and a digest of the full word.
    """
    start = 0
    while start < len(text) - 1:
        if (stop := text.rfind(b" ", start + 1, start + PIECE_BYTES)) >= 0:
            yield start, text[start : stop + 1]
        else:
            stop = text.index(b" ", start + 1)
            yield start, text[start : start + 16] + hashlib.sha256(
                text[start:stop]
            ).hexdigest().encode() + b" "
        start = stop


def _hash_chunk(
    chunk: bytes, prefix_lengths: Sequence[int | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of the space before each word, and the word's hash for each prefix length."""
    data = np.frombuffer(chunk, np.uint8)
    in_word = data != _SPACE
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()

    # Prefix sums of byte * power give the polynomial hash of any span with a single subtraction.
    # A scale factor then makes the hash independent of the span's offset.
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    sums = np.cumsum(powers * data)
    start_sums = sums[starts]
    scale = powers[len(data) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(data), 1 << 64)
    )
    hashes = np.empty((len(starts), len(prefix_lengths)), np.uint64)
    for column, limit in enumerate(prefix_lengths):
        prefix_ends = np.minimum(ends, starts + limit) if limit else ends
        hashes[:, column] = splitmix64(
            (sums[prefix_ends] - start_sums) * scale + np.uint64(limit or 0)
        )
    return starts, hashes


def word_hashes(
    texts: list[bytes], prefix_lengths: Sequence[int | None] = (None,)
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize the texts and return their 64-bit word hashes, one row per word, and each text's row bounds.

    Each entry of ``prefix_lengths`` produces a column that hashes that many leading bytes of each word.
    ``None`` hashes the whole word.
    """
    normalized = [fold(text) for text in texts]
    text_offsets = np.cumsum([0] + [len(text) + 1 for text in normalized])
    chunk_hashes = []
    bounds = np.zeros(len(text_offsets), np.int64)
    for offset, chunk in _split_into_chunks(b" ".join([b"", *normalized, b""])):
        word_offsets, hashes = _hash_chunk(chunk, prefix_lengths)
        bounds += np.searchsorted(word_offsets, text_offsets - offset)
        chunk_hashes.append(hashes)
    return np.concatenate(chunk_hashes), bounds
