"""Canonical Huffman codes of limited length, on numpy arrays.

Bits are written most significant first. Every ``STRIDE`` symbols of a sequence
start a run whose bit length is kept, so all runs decode side by side with one
table look-up per symbol.
"""

from __future__ import annotations

import numpy as np

STRIDE = 128
MAX_LENGTH = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge); 0 where
    the count is 0."""
    symbols = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths
    if len(symbols) > 1 << limit:
        raise ValueError(f"{len(symbols)} symbols need codes of more than {limit} bits")
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    weights = counts[symbols].astype(np.float64)
    merged, levels = weights, []
    for _ in range(limit - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(weights))
        merged = both[order]
    taken = 2 * len(weights) - 2
    for is_symbol in reversed(levels):
        own = int(is_symbol[:taken].sum())
        lengths[symbols[:own]] += 1
        taken = 2 * (taken - own)
    lengths[symbols[:taken]] += 1
    return lengths


class Codebook:
    """Codes and decoding table that follow from the code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        own = self.lengths[symbols]
        self.width = int(own.max(initial=1))
        spans = np.left_shift(1, self.width - own)
        ends = np.cumsum(spans)
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[symbols] = (ends - spans) >> (self.width - own)
        self.symbol_of = np.zeros(1 << self.width, np.uint32)
        self.symbol_of[: spans.sum()] = np.repeat(symbols, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The bits of one sequence, and the bit lengths of its runs."""
        if not len(ids):
            return b"", b""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        runs = np.diff(np.append(starts[::STRIDE], ends[-1])).astype("<u2")
        word, shift = starts >> 5, 64 - (starts & 31) - lengths
        bits = self.codes[ids].astype(np.uint64) << shift.astype(np.uint64)
        size = int(ends[-1] + 31 >> 5) + 1
        packed = np.bincount(word, (bits >> np.uint64(32)).astype(np.float64), size)
        packed += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return packed.astype(">u4").tobytes()[: int(ends[-1] + 7 >> 3)], runs.tobytes()

    def decode(self, payload: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Symbols of the runs that begin at bits ``starts`` of ``payload``."""
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.uint32)
        at = starts.astype(np.int64)
        out = np.zeros((len(at), STRIDE), np.uint32)
        last = 8 * len(payload)
        for step in range(int(counts.max(initial=0))):
            first = at >> 3
            window = data[first] << 24 | data[first + 1] << 16 | data[first + 2] << 8 | data[first + 3]
            window = (window << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[:, step] = symbols = self.symbol_of[window]
            at = np.minimum(at + self.lengths[symbols], last)
        return out[np.arange(STRIDE) < counts[:, None]]
