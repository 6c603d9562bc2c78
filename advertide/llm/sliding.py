"""Sliding-window hashes and minima, computed in a logarithmic number of vectorised steps."""

import zlib
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


def _reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


@cache
def _build_crc32_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the CRC-32 of 0-16 zero bytes and an XOR table per byte pair of the last 16 bytes."""
    zero_crcs = np.array([zlib.crc32(bytes(size)) for size in range(17)], np.uint32)
    byte_crcs = [
        [zlib.crc32(bytes([byte]) + bytes(padding)) for byte in range(256)]
        for padding in range(16)
    ]
    deltas = (np.array(byte_crcs, np.uint32) ^ zero_crcs[1:, None])[::-1]
    return zero_crcs, (deltas[1::2, :, None] ^ deltas[::2, None, :]).reshape(2, 4, -1)


def hash_spans(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute ``hash_words`` for byte spans as uint32, avoiding Python objects for short spans."""
    zero_crcs, xor_tables = _build_crc32_tables()
    windows = np.ndarray(len(data) + 1, "<u8", bytes(8) + data, strides=1)
    masks = np.array([2**64 - 2 ** (64 - 8 * size) for size in range(9)], "<u8")
    sizes = stops - starts
    hashes = zero_crcs.take(sizes, mode="clip")
    for offset, span_idx, tables in (
        (0, np.s_[:], xor_tables[1]),
        (8, np.flatnonzero(sizes > 8), xor_tables[0]),
    ):
        tails = windows[stops[span_idx] - offset]
        tails &= masks.take(sizes[span_idx] - offset, mode="clip")
        a, b, c, d = map(np.take, tables, tails.view("<u2").reshape(-1, 4).T)
        hashes[span_idx] ^= a ^ b ^ c ^ d
    long_idx = np.flatnonzero(sizes > 16)
    spans = map(slice, starts[long_idx].tolist(), stops[long_idx].tolist())
    hashes[long_idx] = hash_words([data[span] for span in spans])
    return hashes


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``width`` symbols. Collisions are possible."""
    return (
        _reduce_windows(symbols.astype(np.uint64, copy=False), width, _combine_hashes)
        * _HASH_MULTIPLIER
    )


def find_minimizers(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each window's leftmost minimum rank, comparing the upper 32 bits only."""
    packed = ranks & ~_LOW_32_MASK
    packed |= np.arange(len(ranks), dtype=np.uint64)
    return (_reduce_windows(packed, width, np.minimum) & _LOW_32_MASK).view(np.int64)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
