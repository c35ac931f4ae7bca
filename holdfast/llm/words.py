"""Words of whole texts, as bytes.

Texts travel as UTF-8 bytes inside tasks: ``bytes`` methods lower-case, filter
and split ASCII characters in C and leave every other character as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, wraps
from itertools import islice

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))

_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def part_rows(*columns: pa.Array, size: int = 4 << 20) -> Iterator[list[pa.Array]]:
    """Slices of about ``size`` bytes of ``columns``; one empty slice without rows."""
    rows = len(columns[0])
    step = max(1, size * rows // max(size, sum(column.nbytes for column in columns)))
    for i in range(0, max(rows, 1), step):
        yield [column.slice(i, step) for column in columns]


def in_parts(scan: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``scan`` on a few megabytes of rows at a time, so that a task holds the
    words of a few texts and not of a whole batch."""

    @wraps(scan)
    def run(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([scan(*part) for part in part_rows(*columns)])

    return run


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space."""
    return text.split()


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return text.translate(_ALNUM).split()


def code_points(text: bytes) -> int:
    """Number of characters."""
    return len(text.translate(None, CONTINUATION))


class WordTable(dict):
    """Computes a value per word when it is first looked up, and remembers it.

    A table that has ``size`` words forgets all but the half that it learnt
    first, which has the frequent ones. So a worker's memory stays bounded
    whatever the vocabulary.
    """

    def __init__(self, compute: Callable[[bytes], object], size: int = 500_000):
        super().__init__()
        self.compute = compute
        self.size = size

    def __missing__(self, word: bytes) -> object:
        if len(self) >= self.size:
            for old in list(islice(self, self.size // 2, None)):
                del self[old]
        self[word] = value = self.compute(word)
        return value


#: Kinds of bytes for ``hash_words``: runs of a positive kind are words, signs stand alone.
SIGN = 255
SPACED = np.array([c not in SPACE for c in range(256)], np.uint8)
TOKENS = np.array(
    [1 if c >= 128 or chr(c).isalpha() else 2 if chr(c).isdigit() else SIGN * (32 < c < 127) for c in range(256)],
    np.uint8,
)
_BATCH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def hash_words(texts: list[bytes], kinds: np.ndarray, fold_case: bool = False) -> list[np.ndarray]:
    """64-bit hashes of each text's words in order, the same on every machine.

    ``kinds`` gives the kind of each byte: 0 between words. ``fold_case`` takes
    A-Z for a-z. Texts are hashed about a megabyte at a time.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[65:91] = values[97:123]
    hashes: list[np.ndarray] = []
    batch: list[bytes] = []
    size = 0
    for text in texts:
        batch.append(text)
        size += len(text) + 1
        if size >= _BATCH_BYTES:
            hashes += _hash_batch(batch, size, kinds, values)
            batch, size = [], 0
    return hashes + (_hash_batch(batch, size, kinds, values) if batch else [])


def _hash_batch(texts: list[bytes], size: int, kinds: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kind = kinds[data]
    change = np.empty(size + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    alone = kind == SIGN
    starts = np.flatnonzero((change[:-1] | alone) & (kind > 0))
    ends = np.flatnonzero((change[1:] | alone) & (kind > 0)) + 1
    powers, inverse = _powers(1 << max(size, _BATCH_BYTES).bit_length())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values[data] * powers[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    return np.split(hashes, limits[:-1])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for offset in range(1, size):
        total = mix(total) + hashes[offset : offset + count]
    return mix(total)
