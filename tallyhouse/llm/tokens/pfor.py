"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers in blocks of 128.

Each block stores its minimum and every value's delta from it, bit-packed at a width that fits a
given percentile of the deltas. Deltas that don't fit are exceptions: their high bits are stored
after the packed data and patched in during decoding. All integers are little-endian.

=========================  ==========================================================
4 bytes                    block minimum
1 byte each                bit width, exception count, high bytes per exception
16 x width bytes           low bits of the 128 deltas
exceptions x (1 + bytes)   each exception's position in the block, then its high bits
=========================  ==========================================================
"""

from __future__ import annotations

import math

import numpy as np

from tallyhouse.llm.common.arrays import sizes_to_offsets, rank_in_run, find_run_starts

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_SIZE // 8


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. The final block is padded by repeating the last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), mode="edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    width = _bit_length(
        sorted_blocks[:, max(1, math.ceil(BLOCK_SIZE * percentile / 100)) - 1] - minimum
    )
    high_bytes = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    max_packed_delta = ((1 << width) - 1).astype(np.uint32)[:, None]
    block_indices, positions = np.nonzero(deltas > max_packed_delta)
    exception_counts = np.bincount(block_indices, minlength=len(blocks))

    offsets = sizes_to_offsets(
        _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * width
        + exception_counts * (1 + high_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    header = np.asarray(
        np.rec.fromarrays(
            [minimum, width, exception_counts, high_bytes], dtype=_HEADER_DTYPE
        )
    )
    data[_ranges(starts, _HEADER_DTYPE.itemsize)] = header.view(np.uint8).reshape(
        -1, _HEADER_DTYPE.itemsize
    )
    for bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == bits)
        data[_ranges(starts[rows] + _HEADER_DTYPE.itemsize, _BYTES_PER_BIT * bits)] = (
            _pack_bits(deltas[rows], bits)
        )

    exception_offsets = _exception_offsets(header, starts, block_indices)
    high_bits = deltas[block_indices, positions] >> width[block_indices]
    data[exception_offsets] = positions
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_indices] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets and return their values, including padding."""
    header = data[_ranges(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE).ravel()
    width = header["width"]
    deltas = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for bits in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == bits)
        deltas[rows] = _unpack_bits(
            data[_ranges(starts[rows] + _HEADER_DTYPE.itemsize, _BYTES_PER_BIT * bits)],
            bits,
        )

    block_indices = np.repeat(np.arange(len(starts)), header["exceptions"])
    exception_offsets = _exception_offsets(header, starts, block_indices)
    high_bits = np.zeros(len(block_indices), np.uint32)
    for byte in range(header["high_bytes"].max(initial=0)):
        has_byte = header["high_bytes"][block_indices] > byte
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_indices, data[exception_offsets]] |= high_bits << width[block_indices]
    return (deltas + header["minimum"][:, None]).ravel()


def _pack_bits(deltas: np.ndarray, bits: int) -> np.ndarray:
    """Pack the low bits of each row's deltas into bytes. Bits that overflow a 32-bit word carry into the next."""
    word_indices, shift = np.divmod(np.arange(BLOCK_SIZE, dtype=np.uint64) * bits, 32)
    words_u64 = np.bitwise_or.reduceat(
        (deltas & (1 << bits) - 1) << shift, find_run_starts(word_indices), axis=1
    )
    words = words_u64.astype("<u4", order="C")
    words[:, 1:] |= (words_u64[:, :-1] >> 32).astype("<u4")
    return words.view(np.uint8)


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    word_indices, shift = np.divmod(np.arange(BLOCK_SIZE, dtype=np.uint64) * bits, 32)
    words_u64 = packed.view("<u4").astype(np.uint64)
    words_u64[:, :-1] |= words_u64[:, 1:] << 32
    return (
        words_u64.take(word_indices.astype(np.intp), axis=1) >> shift & (1 << bits) - 1
    )


def _exception_offsets(
    header: np.ndarray, starts: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    """Return each exception's byte offset from its block index. `block_indices` must be sorted ascending."""
    exception_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BYTES_PER_BIT * header["width"].astype(np.int64)
    )
    return exception_starts[block_indices] + rank_in_run(block_indices) * (
        1 + header["high_bytes"][block_indices]
    )


def _ranges(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
