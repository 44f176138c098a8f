"""Encode text as token IDs using a ``tokenizers`` file, with a per-word cache where the tokenizer allows it."""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

# Pipeline steps of byte-level tokenizers that lowercase and drop whitespace, as serialized in their JSON files.
_WORD_LEVEL_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Equivalent of those steps for printable ASCII and Latin-1 letters. "<" is excluded as it starts special tokens.
_PLAIN_WORD = re.compile("[!-;=-~À-ÖØ-öø-ÿ]+")
_PLAIN_PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-ÿ]+|[0-9]|[^a-zß-ÿ0-9]+")
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}
# Special tokens are matched, and combining accents (UTF-8 lead byte CC or CD) are composed, before lowercasing.
_CASE_SENSITIVE_MARKERS = (b"<|", b"\xcc", b"\xcd")
_PERIOD_AFTER_LETTER = re.compile(rb"\.(?<=[a-z]\.)")
_COMMA_AFTER_LETTER = re.compile(rb",(?<=[a-z],)")


def _encodes_words_independently(config: dict) -> bool:
    has_simple_added_tokens = all(
        re.fullmatch(r"<\|\w+\|>", token["content"]) and not token["normalized"]
        for token in config["added_tokens"]
    )
    has_word_level_steps = all(
        config[step] == expected for step, expected in _WORD_LEVEL_STEPS.items()
    )
    return (
        has_word_level_steps
        and has_simple_added_tokens
        and not config["model"].get("dropout")
    )


def _encode_packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _normalize_for_cache(text: bytes) -> bytes:
    """Lowercase where safe and split off periods and commas to increase cache hits without changing token IDs."""
    if not any(marker in text for marker in _CASE_SENSITIVE_MARKERS):
        text = text.lower()
    return _COMMA_AFTER_LETTER.sub(b" ,", _PERIOD_AFTER_LETTER.sub(b" .", text))


class _WordCache(dict):
    """Cache of packed token IDs by word. Evicts the newest half when full, since frequent words appear early."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._split_piece = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not _PLAIN_WORD.fullmatch(text):
            ids = _encode_packed_ids(self._tokenizer, text)
        elif (pieces := _PLAIN_PIECE.findall(text.lower())) != [text]:
            ids = b"".join([self[piece.encode()] for piece in pieces])
        else:
            piece = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = array("I", [token.id for token in self._split_piece(piece)]).tobytes()
        if len(self) >= MAX_REMEMBERED_WORDS:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


class TextEncoder:
    """Produces the same IDs as ``Tokenizer.encode`` without added special tokens, truncation or padding.

    If the tokenizer's steps never cross whitespace, each distinct word is encoded once, which is several
    times faster. Broadcast the encoder so that each worker's word cache persists across tasks.
    """

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._is_wordwise = _encodes_words_independently(json.loads(tokenizer_json))
        self._tokenizer: Tokenizer | None = None
        self._words: _WordCache | None = None

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token IDs of each UTF-8 text, packed as unsigned 32-bit integers."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._json)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._words = _WordCache(self._tokenizer)
        if not self._is_wordwise:
            return [
                _encode_packed_ids(self._tokenizer, text.decode(errors="replace"))
                for text in texts
            ]
        normalized = pa.array(
            [_normalize_for_cache(text) for text in texts], pa.binary()
        )
        words = pc.ascii_split_whitespace(normalized.view(pa.string()))
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        distinct_ids = pa.array(
            list(map(self._words.__getitem__, np.asarray(dict_encoded.dictionary))),
            pa.binary(),
        )
        ids_by_word = pa.ListArray.from_arrays(
            words.offsets, distinct_ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_word, b"").to_pylist()
