"""Words, lines and word shingles of whole texts as numpy arrays, read from Arrow buffers without copies.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. Those are
single bytes in UTF-8, so texts are cut as bytes. Equal strings are found by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NEWLINE = 0x0A

_random = np.random.default_rng(20240607)
_BYTE_KEYS = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[ord("A"):ord("Z") + 1] = _BYTE_KEYS[ord("a"):ord("z") + 1]
_BASE = int(_random.integers(1, 1 << 62)) * 8 + 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
        _powers[base] = known
    return known[:count]


def chunks(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most max_bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(sizes, dtype=np.int64), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


class Texts:
    """A column of texts as one byte array. Null texts are empty."""

    def __init__(self, column: pa.Array):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        if not len(column):
            offsets = np.zeros(1, np.int64)
        first, last = int(offsets[0]), int(offsets[-1])
        data = column.buffers()[2] if len(column) else None
        self.bytes = np.frombuffer(data, np.uint8)[first:last] if data is not None and last > first else np.zeros(0, np.uint8)
        self.starts, self.ends = offsets[:-1] - first, offsets[1:] - first
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.starts)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes are flagged."""
        return self.between(flags, self.starts, self.ends)

    @staticmethod
    def between(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[ends] - sums[starts]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of flagged bytes within one text: owner, start, end."""
        size = len(self.bytes)
        edge = np.zeros(size + 1, bool)
        edge[self.starts] = edge[self.ends] = True
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:size]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | edge[1:size]
        starts = np.flatnonzero(opens)
        return self.owner(starts), starts, np.flatnonzero(closes) + 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~SPACES[self.bytes])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines between line feeds, empty ones included: owner, start, end (without the line feed)."""
        breaks = np.flatnonzero(self.bytes == NEWLINE)
        owner = np.concatenate([np.arange(len(self)), self.owner(breaks)])
        starts = np.concatenate([self.starts, breaks + 1])
        order = np.lexsort((starts, owner))
        owner, starts = owner[order], starts[order]
        ends = np.empty_like(starts)
        ends[:-1] = starts[1:] - 1
        last = np.concatenate([owner[1:] != owner[:-1], [True]]) if len(owner) else np.zeros(0, bool)
        ends[last] = self.ends[owner[last]]
        return owner, starts, ends

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; with fold_case, A-Z count as a-z."""
        size = len(self.bytes)
        if fold_case not in self._sums:
            keys = (_FOLDED_KEYS if fold_case else _BYTE_KEYS)[self.bytes]
            keys *= _powers_of(_BASE, size)
            self._sums[fold_case] = np.concatenate([np.zeros(1, np.uint64), np.cumsum(keys, dtype=np.uint64)])
        sums = self._sums[fold_case]
        found = (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, size + 1)[starts]
        return mix(found + (ends - starts).astype(np.uint64))


def windows(owner: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of `width` neighbours with the same owner: positions of the first one, hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = np.zeros(count, np.uint64)
    for k in range(width):
        found = mix(found + hashes[k:k + count])
    first = np.flatnonzero(owner[:count] == owner[width - 1:])
    return first, found[first]


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of `width` words, A-Z lower-cased, sorted by hash.

    Returns the bounds of each text's part (one more than texts) and all hashes. A text with fewer words has one
    shingle, its whole sequence; a text without words has none.
    """
    owner, starts, ends = texts.words()
    hashes = texts.hashes(starts, ends, fold_case=True)
    first, found = windows(owner, hashes, width)
    whose = owner[first]
    counts = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        offsets = np.concatenate([[0], np.cumsum(counts)])
        whole = np.array([int(_sequence(hashes[offsets[i]:offsets[i + 1]])) for i in short], np.uint64)
        whose, found = np.concatenate([whose, short]), np.concatenate([found, whole])
        order = np.argsort(whose, kind="stable")
        whose, found = whose[order], found[order]
    bounds = np.searchsorted(whose, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (whose[1:] != whose[:-1])
    return np.searchsorted(whose[new], np.arange(len(texts) + 1)), found[new]


def _sequence(hashes: np.ndarray) -> np.uint64:
    found = np.full(1, len(hashes), np.uint64)
    for k in range(len(hashes)):
        found = mix(found + hashes[k:k + 1])
    return found[0]
