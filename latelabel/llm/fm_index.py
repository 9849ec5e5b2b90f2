"""A compressed full-text index over word sequences.

The Burrows-Wheeler transform of the sequences is kept in a wavelet matrix: one
bit vector per bit of a word's number, with counts per 64 bits.  Backward search
extends a match one word to the left at a time; here many matches are extended
at once with numpy.
"""

from __future__ import annotations

import numpy as np

_U64 = np.uint64


class BitRanks:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.blocks = packed.view(_U64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int32)[:-1]]).astype(np.int32)

    def ones(self, place: np.ndarray) -> np.ndarray:
        block = place >> 6
        below = (_U64(1) << (place & 63).astype(_U64)) - _U64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


def suffix_order(numbers: np.ndarray, longest: int) -> np.ndarray:
    """Order of all suffixes; ``numbers`` must tell any two apart within ``longest`` places."""
    n, rank, step = len(numbers), numbers.astype(np.int64), 1
    while True:
        key = rank * (2 * n + 1)
        key[: n - step] += rank[step:] + 1
        order = np.argsort(key)
        if step > longest:
            return order
        new = np.ones(n, np.int64)
        new[1:] = key[order][1:] != key[order][:-1]
        if new.all():
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        step *= 2


class FMIndex:
    """Index of sequences, given end to end in ``code`` with their ``lengths``.

    ``start[i]`` is the place of sequence ``i`` in the index, which holds one
    closing mark after each.
    """

    def __init__(self, code: np.ndarray, lengths: np.ndarray) -> None:
        n_sequences = len(lengths)
        ends = np.cumsum(lengths + 1) - 1
        self.start = ends - lengths
        self.size = int(ends[-1]) + 1 if n_sequences else 0
        is_word = np.ones(self.size, bool)
        is_word[ends] = False
        _, number = np.unique(code, return_inverse=True)
        self.word = np.zeros(self.size, np.int64)
        self.word[is_word] = number + 1
        # Closing marks are told apart, so no match runs on into the next sequence.
        numbers = self.word + n_sequences - 1
        numbers[ends] = np.arange(n_sequences)
        order = suffix_order(numbers, int(lengths.max(initial=0)) + 1)
        n_words = int(self.word.max(initial=0)) + 1
        smaller = np.concatenate([[0], np.cumsum(np.bincount(self.word, minlength=n_words))[:-1]])
        column, self.levels = self.word[order - 1], []
        first = np.zeros(n_words, np.int64)
        for bit in reversed(range(max(n_words - 1, 1).bit_length())):
            bits = (column >> bit & 1).astype(bool)
            ranks, zeros = BitRanks(bits), len(bits) - int(np.count_nonzero(bits))
            self.levels.append((bit, ranks, zeros))
            first = self._step(bit, ranks, zeros, np.arange(n_words), first)
            column = np.concatenate([column[~bits], column[bits]])
        self.shift = smaller - first
        self.least = [order.astype(np.int32)]
        while 2 << len(self.least) - 1 <= self.size:
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _step(bit: int, ranks: BitRanks, zeros: int, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        ones = ranks.ones(place)
        return np.where(word >> bit & 1, zeros + ones, place - ones)

    def extend(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Bound of a range of suffixes after putting ``word`` before them."""
        shift = self.shift[word]
        for bit, ranks, zeros in self.levels:
            place = self._step(bit, ranks, zeros, word, place)
        return place + shift

    def least_place(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place in the index at which any suffix of a non-empty range starts."""
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out

    def match_back(self, last: np.ndarray, first: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How far left of ``last`` the indexed words also occur at a place below ``before``.

        Returns the start of the longest such match, not below ``first``; it is
        ``last + 1`` if not even the last word matches.
        """
        start = last + 1
        low, high, at = np.zeros(len(last), np.int64), np.full(len(last), self.size), np.arange(len(last))
        while len(at):
            word = self.word[start[at] - 1]
            low, high = self.extend(word, low), self.extend(word, high)
            alive = low < high
            alive[alive] = self.least_place(low[alive], high[alive]) < before[at[alive]]
            at, low, high = at[alive], low[alive], high[alive]
            start[at] -= 1
            more = start[at] > first[at]
            at, low, high = at[more], low[more], high[more]
        return start

    def repeated_windows(self, first: np.ndarray, last: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
        """Which windows of ``width`` words also occur at a place below ``before``, by first place.

        Each (``first``, ``last``) is a run of window starts within a sequence.
        A backward search from one window's end settles every window it matches,
        and every window that holds the words at which it failed; what is left
        on either side is searched again.
        """
        steps = np.zeros(self.size + 1, np.int64)
        probe, turn = last, 0
        while len(first):
            start = self.match_back(probe + width - 1, first, before)
            found = start <= probe
            np.add.at(steps, start[found], 1)
            np.subtract.at(steps, probe[found] + 1, 1)
            failed = start - 1  # below first if the search never failed
            left = (failed >= first) & (first < probe)
            right = np.maximum(probe, failed) < last
            left_last = np.minimum(failed, probe - 1)
            right_first = np.maximum(probe, failed) + 1
            first, last, before = (
                np.concatenate([first[left], right_first[right]]),
                np.concatenate([left_last[left], last[right]]),
                np.concatenate([before[left], before[right]]),
            )
            turn += 1
            probe = first if turn == 1 else (first + last) // 2
        return np.cumsum(steps[:-1]) > 0
