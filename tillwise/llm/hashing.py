"""Rolling hashes of bytes, words and windows over whole batches of texts.

Texts are laid end to end in one byte array and hashed with numpy.  A
polynomial hash of any stretch follows from two prefix sums, so hashing every
window of a text costs the same whatever the window's length (the Rabin-Karp
idea).  All arithmetic is modulo 2**64, and each hash is mixed at the end so
that every bit of it can be used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Bytes that separate words: the space and the ASCII controls from tab to carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOOSE = np.array([b if chr(b).isalnum() else 0x20 for b in range(128)] + [*range(128, 256)], dtype=np.uint8)
_FOLDED = np.array([ord(chr(b).lower()) if b < 128 else b for b in _LOOSE.tolist()], dtype=np.uint8)
#: Longer pieces are digested as a whole: sums modulo 2**64 can be equal for long regular strings.
_LONG_PIECE = 64

_powers = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept between calls and grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        have = np.full(size, base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes; different seeds give independent hashes."""
    h = h + np.uint64(seed * _BASE & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RollingHash:
    """Hashes of arbitrary stretches of one array of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers_of(_BASE, len(values)), out=self._sums[1:])

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of values[start:end] for each pair."""
        shift = _powers_of(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hash of every window of ``width`` values, by start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        shift = _powers_of(_INVERSE, n)
        return mix((self._sums[width:] - self._sums[:n]) * shift + np.uint64(width))


def byte_hash(data: np.ndarray) -> RollingHash:
    return RollingHash(_BYTE_VALUES[data])


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes that tell the byte strings data[start:end] apart, however long and regular they are."""
    hashes = byte_hash(data).stretches(starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_PIECE).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest())
    return hashes


class Words:
    """The words of a batch of texts: maximal runs of bytes that are no white space.

    ``data`` holds the texts' bytes with a space after each text.  ``starts``
    and ``ends`` delimit the words in it, ``hashes`` identifies them, and the
    words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``.  With
    ``loose``, ASCII punctuation counts as space; ``folded`` words also have the
    capitals A to Z in lower case.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, loose: bool = False, folded: bool = False) -> None:
        self.data, self.text_starts = joined_bytes(texts, b" ")
        if loose or folded:
            self.data = (_FOLDED if folded else _LOOSE)[self.data]
        space = _SPACE[self.data]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.hashes = piece_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of each window of ``width`` words that lies within one text."""
        return within_texts(self.first, width), RollingHash(self.hashes).windows(width)


def within_texts(first: np.ndarray, width: int) -> np.ndarray:
    """Mask over all window starts of an array cut into texts at ``first``: the windows that cross no cut."""
    n = int(first[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    inside = np.ones(n, dtype=bool)
    for back in range(1, width):
        cut = first[1:-1] - back
        inside[cut[(cut >= 0) & (cut < n)]] = False
    return inside


def joined_bytes(texts: pa.Array | pa.ChunkedArray, after_each: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, with ``after_each`` behind every text, and where each text starts.

    The starts have one more entry, the length of the array.  A null text counts as empty.
    """
    parts = [b"" if t is None else bytes(t) for t in texts.cast(pa.binary()).to_pylist()]
    lengths = np.fromiter((len(p) + len(after_each) for p in parts), dtype=np.int64, count=len(parts))
    data = np.frombuffer(after_each.join([*parts, b""]), dtype=np.uint8)
    return data, np.concatenate([[0], np.cumsum(lengths)])


def slices(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each piece hold ``most_bytes`` at most, or are a single row.

    It bounds what a task holds at a time, however long the texts are.
    """
    for batch in batches:
        start, held = 0, 0
        for i, n in enumerate(pc.binary_length(batch.column(text)).to_pylist()):
            if held and held + (n or 0) > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)
