"""Words and shingles of a whole Arrow batch of texts, as numpy arrays.

Texts are handled as UTF-8 bytes. A word is a run of bytes that are not
ASCII white space (space and 0x09-0x0D); only A-Z are lower-cased. Work is
cut into slices of a few megabytes of text, so memory does not depend on how
long texts are, except that one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_BYTES = np.arange(256, dtype=np.uint8)
_WHITE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_PLAIN = np.where(_WHITE, 0x20, _LOWER).astype(np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, most: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.Array]:
    """``texts`` in order, in slices of about ``most`` bytes and up to ``rows`` texts; a null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, done + most, "right")))
        last = min(last, first + rows) if rows else last
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a slice (no nulls), and where each text begins (and the last ends)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buf = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return buf, at - at[0]


def byte_classes(raw: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased and any white space as a space."""
    return _PLAIN[raw]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` (``counts[i]`` values each), one after another."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Words:
    """The words of a slice of texts.

    ``buf`` holds the lower-cased words, each followed by one space;
    ``start`` and ``length`` locate them, and row ``i`` owns the words
    ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        raw, at = text_bytes(texts)
        white = _WHITE[raw]
        full = at[:-1][at[1:] > at[:-1]]  # first bytes of the texts that have any
        after_gap = np.ones(len(raw) + 1, bool)
        after_gap[1:] = white
        after_gap[full] = True
        before_gap = np.ones(len(raw) + 1, bool)
        before_gap[:-1] = white
        before_gap[full] = True
        start = np.flatnonzero(~white & after_gap[:-1])
        end = np.flatnonzero(~white & before_gap[1:]) + 1
        self.first = np.searchsorted(start, at)
        self.length = end - start
        self.start = np.cumsum(self.length + 1) - (self.length + 1)
        kept = raw[~white]
        self.buf = np.full(len(kept) + len(start), 0x20, np.uint8)
        if len(kept):
            self.buf[np.arange(len(kept)) + np.repeat(np.arange(len(start)), self.length)] = _LOWER[kept] if lower else kept

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        power = np.full(int(self.length.max()) + 1, _BASE, np.uint64)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        place = np.arange(len(self.buf)) - np.repeat(self.start, self.length + 1)
        return mix(np.add.reduceat((self.buf.astype(np.uint64) + np.uint64(1)) * power[place], self.start))

    def shingles(self, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and end (exclusive) of every run of ``words`` words, and each row's count.

        A text of fewer words has one run, all of it; one without words has none.
        """
        have = np.diff(self.first)
        counts = np.where(have >= words, have - words + 1, np.minimum(have, 1))
        begin = ranges(self.first[:-1], counts)
        return begin, np.minimum(begin + words, np.repeat(self.first[1:], counts)), counts

    def shingle_hashes(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of every run of ``words`` words, and each row's count."""
        begin, end, counts = self.shingles(words)
        one = np.append(self.hashes(), np.zeros(words, np.uint64))
        total = np.zeros(len(begin), np.uint64)
        for k in range(words):
            total = mix(total + _BASE) + np.where(begin + k < end, one[begin + k], np.uint64(0))
        return mix(total), counts
