"""Test token shards against direct tokenizer output, and the wavelet matrix against the raw token array."""

import io
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cropledger.llm import encoding
from cropledger.llm.queries import TOKENIZER_FILE, read_table, token_checksums
from cropledger.llm.token_shards import TokenShards, write_token_shards
from cropledger.llm.wavelet import BLOCK_BITS, WaveletMatrix, write_matrix
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def encode_texts(tokenizer_file: Path, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_file, monkeypatch, name):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_WORDS", 50)
    fragments = [
        *map(chr, range(0x100)),
        *"İΣς\u0301\u2003\u3000日😀ﬁ",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += ["The", "straße", "Été", ".", ",", "?!", " ", " ", " "] * 30
    # These letter and combining mark pairs have a precomposed form only in lowercase.
    fragments += ["J\u030c", "T\u0344", "W\u030a"]
    rng = random.Random(0)
    texts = (
        ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
        + [f"a{fragment}b." for fragment in fragments]
        + [""]
    )
    encoder = encoding.TextEncoder(
        tokenizer_file.with_name(name).read_text(encoding="utf-8")
    )
    actual = [
        np.frombuffer(ids, np.uint32).tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == encode_texts(tokenizer_file.with_name(name), texts)


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [
        (1, 1),
        (100, 1),
        (64, 2),
        (BLOCK_BITS, 256),
        (BLOCK_BITS + 1, 257),
        (300_000, 90_000),
    ],
)
def test_wavelet_matrix_queries_match_raw_array(length, alphabet):
    rng = np.random.default_rng(length)
    tokens = (rng.integers(alphabet, size=length) * 3).astype(np.uint32)
    write_matrix(stream := io.BytesIO(), tokens)
    matrix = WaveletMatrix(io.BytesIO(stream.getvalue()))
    assert np.array_equal(matrix.decode(), tokens)
    positions = np.append(rng.integers(length, size=500), [0, length - 1])
    assert np.array_equal(matrix.access(positions), tokens[positions])
    for token in [1, *tokens[positions[:5]]]:
        start, stop = sorted(rng.integers(length + 1, size=2))
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )
        assert matrix.count(token, start, stop) == (tokens[start:stop] == token).sum()
    with pytest.raises(IndexError):
        matrix.access([length])


def test_sample_round_trip_matches_tokenizer_output(
    spark, sample_dir, tokenizer_file, tmp_path
):
    doc_ids, texts = zip(
        *sorted(
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, encode_texts(tokenizer_file, texts)):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert_same_rows(token_checksums(spark, sample_dir, str(tmp_path)), expected)
    assert sum(path.stat().st_size for path in tmp_path.glob("*.wavelet")) < 1.5 * start


def test_edge_case_rows_and_cross_shard_lookups(spark, tokenizer_file, tmp_path):
    rows = edge_case_rows() + [(-i, f"the {random_text(i, 40)} the") for i in range(60)]
    docs = with_clashing_columns(documents(spark, rows))
    write_token_shards(docs, str(tmp_path), tokenizer_file, end_id=2, shard_tokens=1000)
    shards = TokenShards(spark, str(tmp_path))
    assert shards.manifest.count() > 5

    stored_docs = shards.documents().orderBy("start").collect()
    encoded = encode_texts(tokenizer_file, [row[1] for row in rows])
    assert_same_rows(
        [(doc.doc_id, doc.ids) for doc in stored_docs],
        [(row[0], [*ids, 2]) for row, ids in zip(rows, encoded)],
    )
    assert [doc.doc_id for doc in stored_docs] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [doc.start for doc in stored_docs] == [
        0,
        *np.cumsum([doc.n_tokens for doc in stored_docs[:-1]]),
    ]

    tokens = [token for doc in stored_docs for token in doc.ids]
    ((query_token,),) = encode_texts(tokenizer_file, ["the"])
    assert (
        sorted(shards.tokens_between(990, 3500).collect())
        == list(enumerate(tokens))[990:3500]
    )
    assert dict(shards.count_tokens([query_token, 49_000]).collect()) == {
        token: tokens.count(token) for token in (query_token, 49_000)
    }
    occurrences = [
        (doc.start + offset, doc.doc_id, offset)
        for doc in stored_docs
        for offset, token in enumerate(doc.ids)
        if token == query_token
    ]
    assert_same_rows(shards.find_token(query_token), occurrences)


@pytest.mark.usefixtures("unmerged_partitions")
def test_heavily_duplicated_row_does_not_skew_shards(spark, tokenizer_file, tmp_path):
    docs = spark.range(0, 3000, 1, 16).selectExpr(
        "if(id % 3 = 0, id, 1000) AS doc_id", "'the' AS text"
    )
    shards = write_token_shards(docs, str(tmp_path), tokenizer_file, end_id=2)
    assert max(shard.n_documents for shard in shards.manifest.collect()) < 900
    expected = [(doc.doc_id, 2 * i) for i, doc in enumerate(sorted(docs.collect()))]
    assert_same_rows(shards.documents().select("doc_id", "start"), expected)


def test_handles_empty_input(spark, tokenizer_file, tmp_path):
    assert (
        write_token_shards(
            documents(spark, []), str(tmp_path), tokenizer_file, end_id=2
        )
        .documents()
        .isEmpty()
    )
