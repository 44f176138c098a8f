"""Store a sequence of token IDs as a compressed wavelet matrix in a single file.

Based on Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). Tokens are encoded by frequency rank.
Bit plane 0 holds the most significant bit of each code. The codes are then stably partitioned on that bit,
zeros first, and the next plane holds their next bit in the new order. *Rank* maps a position to the next
plane and *select* maps it back to the previous one.

The file contains ``MAGIC``, the planes in Zstandard blocks of ``BLOCK_BITS`` bits, a footer in NumPy's
``npz`` format, and the footer's offset as a little-endian 64-bit integer. The footer stores the alphabet and
each block's offset and count of preceding set bits, so a lookup decompresses only the blocks it needs.
"""

import io
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16
_BLOCK_BYTES = BLOCK_BITS // 8


def write_matrix(
    stream: BinaryIO, tokens: np.ndarray, **extra_arrays: np.ndarray
) -> None:
    """Write a non-empty sequence of token IDs as a wavelet matrix, storing ``extra_arrays`` in the footer."""
    counts = np.bincount(tokens)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
        np.uint32
    )
    token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code.take(tokens)

    codec = pa.Codec("zstd")
    sizes = [stream.write(MAGIC)]
    ones = []
    for shift in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
        bits = codes & (1 << shift) != 0
        plane = np.packbits(bits, bitorder="little")
        blocks = np.pad(plane, (0, _BLOCK_BYTES - len(plane) % _BLOCK_BYTES)).reshape(
            -1, _BLOCK_BYTES
        )
        ones.append(
            np.cumsum(
                [
                    0,
                    *np.bitwise_count(blocks.view(np.uint64)).sum(
                        axis=1, dtype=np.int64
                    ),
                ]
            )
        )
        sizes += [stream.write(codec.compress(block, asbytes=True)) for block in blocks]
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])

    footer = io.BytesIO()
    np.savez_compressed(
        footer,
        length=len(tokens),
        alphabet=alphabet,
        ones=ones,
        offsets=np.cumsum(sizes),
        **extra_arrays,
    )
    stream.write(footer.getvalue() + sum(sizes).to_bytes(8, "little"))


def _group_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct block ID with the indices at which it occurs."""
    order = np.argsort(block_ids, kind="stable")
    unique_ids, starts = np.unique(block_ids[order], return_index=True)
    return zip(unique_ids, np.split(order, starts[1:]))


class _BitPlane:
    """A compressed bit vector that supports rank and select queries."""

    def __init__(
        self,
        stream: BinaryIO,
        length: int,
        offsets: np.ndarray,
        ones_before: np.ndarray,
    ):
        self._stream = stream
        self._length = length
        self._offsets = offsets
        self._ones_before = ones_before
        self._codec = pa.Codec("zstd")
        self.zeros = length - int(ones_before[-1])

    def _block(self, block_id: int) -> np.ndarray:
        start, stop = self._offsets[block_id : block_id + 2].tolist()
        self._stream.seek(start)
        return np.frombuffer(
            self._codec.decompress(self._stream.read(stop - start), _BLOCK_BYTES),
            np.uint8,
        )

    def bits(self) -> np.ndarray:
        plane = np.concatenate(
            [self._block(block_id) for block_id in range(len(self._offsets) - 1)]
        )
        return np.unpackbits(plane, count=self._length, bitorder="little").view(bool)

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position, and the bit at that position."""
        ones = np.zeros(len(positions), np.int64)
        bits = np.zeros(len(positions), bool)
        for block_id, indices in _group_by_block(positions // BLOCK_BITS):
            words = self._block(block_id).view("<u8")
            word_idx, shift = np.divmod(positions[indices] % BLOCK_BITS, 64)
            high_bits = words[word_idx] >> shift.astype(np.uint64)
            cumulative_ones = self._ones_before[block_id] + np.cumsum(
                np.bitwise_count(words), dtype=np.int64
            )
            ones[indices], bits[indices] = (
                cumulative_ones[word_idx] - np.bitwise_count(high_bits),
                high_bits & 1,
            )
        return ones, bits

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the nth occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * BLOCK_BITS - self._ones_before
        )
        positions = np.zeros(len(ranks), np.int64)
        for block_id, indices in _group_by_block(
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ):
            bit_offsets = np.flatnonzero(
                np.unpackbits(self._block(block_id), bitorder="little") == bit
            )
            positions[indices] = (
                block_id * BLOCK_BITS
                + bit_offsets[ranks[indices] - block_ranks[block_id]]
            )
        return positions


class WaveletMatrix:
    """Read a wavelet matrix from a seekable stream, which must stay open.

    Any extra arrays passed to ``write_matrix`` are available in ``footer``.
    """

    def __init__(self, stream: BinaryIO):
        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError("Not a wavelet matrix file")
        footer_end = stream.seek(-8, io.SEEK_END)
        footer_start = stream.seek(int.from_bytes(stream.read(8), "little"))
        self.footer = dict(np.load(io.BytesIO(stream.read(footer_end - footer_start))))
        self.length, self._alphabet = (
            int(self.footer["length"]),
            self.footer["alphabet"],
        )
        offsets = self.footer["offsets"]
        num_blocks = self.footer["ones"].shape[1] - 1
        self._planes = [
            _BitPlane(
                stream,
                self.length,
                offsets[level * num_blocks : (level + 1) * num_blocks + 1],
                ones_before,
            )
            for level, ones_before in enumerate(self.footer["ones"])
        ]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.length)).any():
            raise IndexError(f"Positions run from 0 to {self.length - 1}")
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ones, bits = plane.rank(positions)
            codes = 2 * codes + bits
            positions = np.where(bits, plane.zeros + ones, positions - ones)
        return self._alphabet[codes]

    def _descend(
        self, token: int, start: int, stop: int | None
    ) -> tuple[list[int], int, int]:
        """Return the token's code bits and the leaf-level range of its occurrences in ``[start, stop)``."""
        codes = np.flatnonzero(self._alphabet == token)
        bounds = np.clip([start, self.length if stop is None else stop], 0, self.length)
        if not len(codes) or bounds[0] >= bounds[1]:
            return [], 0, 0
        bits = [
            int(codes[0]) >> shift & 1 for shift in reversed(range(len(self._planes)))
        ]
        for plane, bit in zip(self._planes, bits):
            ones, _ = plane.rank(bounds)
            bounds = plane.zeros + ones if bit else bounds - ones
        return bits, *bounds.tolist()

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, stop)``."""
        _, first, end = self._descend(token, start, stop)
        return end - first

    def occurrences(
        self, token: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the positions of ``token`` in ``[start, stop)``, in ascending order."""
        bits, first, end = self._descend(token, start, stop)
        positions = np.arange(first, end)
        for plane, bit in reversed(list(zip(self._planes, bits))):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partition of each plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits, partitioned = plane.bits(), codes
            codes = np.empty_like(partitioned)
            codes[np.flatnonzero(~bits)] = partitioned[: plane.zeros]
            codes[np.flatnonzero(bits)] = partitioned[plane.zeros :] | (1 << shift)
        return self._alphabet.take(codes)
