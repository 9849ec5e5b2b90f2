"""Words of whole texts as arrays: where each word lies and a 64-bit hash of it.

A column of texts is scanned as one UTF-8 buffer with numpy, so no Python
object is made per word.  Words are the longest runs of bytes outside a set of
separators; multi-byte characters are never split.  Word hashes depend only on
the word's bytes, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Texts are scanned in pieces of about this many bytes, cut at word starts.
PIECE_BYTES = 1 << 20

_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    return x ^ (x >> _U64(32))


_BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {_BASE: np.ones(1, _U64), _INVERSE: np.ones(1, _U64)}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, grown by doubling and kept."""
    known = _POWERS[base]
    while len(known) < n:
        step = pow(base, len(known), 1 << 64)
        known = _POWERS[base] = np.concatenate([known, known * _U64(step)])
    return known[:n]


def _byte_codes(fold_case: bool) -> np.ndarray:
    """A 64-bit code per byte; A-Z share the codes of a-z if case is folded."""
    codes = mix(np.arange(1, 257, dtype=_U64) * _U64(0xA0761D6478BD642F))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@dataclass
class Words:
    """Words of a run of texts, in order.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte offsets into ``data``; ``offsets`` bounds the texts in it.
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of a string column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Words of every text of a string column, with their hashes."""
    data, offsets = buffers(texts)
    splits = np.zeros(256, bool)
    splits[np.frombuffer(separators, np.uint8)] = True
    inside = ~splits[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= edge[1:-1] | ~inside[:-1]
    ends[:-1] &= edge[1:-1] | ~inside[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes, out = _byte_codes(fold_case), np.empty(len(start), _U64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(start, start[a] + PIECE_BYTES)))
        low, high = start[a], end[b - 1]
        sums = np.zeros(high - low + 1, _U64)
        np.cumsum(codes[data[low:high]] * _powers(_BASE, high - low), out=sums[1:])
        s, e = start[a:b] - low, end[a:b] - low
        # Dividing by the power at the word's start makes the hash independent of its place.
        out[a:b] = mix((sums[e] - sums[s]) * _powers(_INVERSE, high - low)[s])
        a = b
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, out)


def window_codes(code: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive words, by the index of the first one.

    Windows may run over the end of a text; callers mask those out.
    """
    n = len(code) - width + 1
    if n <= 0:
        return np.empty(0, _U64)
    out = np.zeros(n, _U64)
    for i in range(width):
        out = out * _U64(_BASE) + code[i : i + n]
    return mix(out)


def within_text(words: Words, width: int) -> np.ndarray:
    """Whether the window starting at each word (as far as windows go) stays in its text."""
    n = max(0, len(words.code) - width + 1)
    left = np.repeat(words.first[1:], words.counts)[:n] - np.arange(n)
    return left >= width


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``most_bytes`` at most.

    A longer text is a piece of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(buffers(batch.column(column))[1])
        total, a = np.cumsum(sizes), 0
        while a < len(sizes):
            before = total[a] - sizes[a]
            b = max(a + 1, int(np.searchsorted(total, before + most_bytes, "right")))
            yield batch.slice(a, b - a)
            a = b


def run_codes(code: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words ``begin`` to ``end`` for runs of any length."""
    sums = np.concatenate([[_U64(0)], np.cumsum(code * _powers(_BASE, len(code)))])
    return mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(code) + 1)[begin] + (end - begin).astype(_U64))
