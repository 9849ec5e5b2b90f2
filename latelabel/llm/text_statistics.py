"""Counts over whole texts that rules and classifiers share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from latelabel.llm.words import Words, window_codes, within_text, words_of

SYMBOLS = b"#*$%&|<>"


def per_text(owner_first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[owner_first[1:]] - total[owner_first[:-1]]


def symbols(words: Words) -> np.ndarray:
    return per_text(words.offsets, np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8)))


def word_characters(words: Words) -> np.ndarray:
    """Code points inside words: their bytes less the continuation bytes of UTF-8."""
    continued = np.concatenate([[0], np.cumsum((words.data & 0xC0) == 0x80, dtype=np.int64)])
    return per_text(words.first, words.end - words.start - continued[words.end] + continued[words.start])


def repeats(owner: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, whether its text has it more than once, and whether earlier."""
    order = np.lexsort((np.arange(len(code)), code, owner))
    same = (code[order][1:] == code[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice, later = np.zeros(len(code), bool), np.zeros(len(code), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def repeated_words(words: Words, width: int = 5) -> np.ndarray:
    """Words lying in a run of ``width`` words that the text holds more than once."""
    inside = within_text(words, width)
    at = np.flatnonzero(inside)
    twice, _ = repeats(words.text_of_word[at], window_codes(words.code, width)[at])
    steps = np.zeros(len(words.code) + 1, np.int64)
    steps[at[twice]] += 1
    np.subtract.at(steps, at[twice] + width, 1)
    return per_text(words.first, np.cumsum(steps[:-1]) > 0)


def lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those among them equal to an earlier line of the text."""
    found = words_of(texts, b"\n")
    at = np.flatnonzero(np.searchsorted(words.start, found.end) > np.searchsorted(words.start, found.start))
    owner = found.text_of_word[at]
    _, later = repeats(owner, found.code[at])
    n = len(found.counts)
    return np.bincount(owner, minlength=n), np.bincount(owner[later], minlength=n)


def upper_share(words: Words) -> np.ndarray:
    """Share of A-Z among the ASCII letters."""
    upper = per_text(words.offsets, (words.data >= 65) & (words.data <= 90))
    lower = per_text(words.offsets, (words.data >= 97) & (words.data <= 122))
    return upper / np.maximum(upper + lower, 1)


def words_with_letters(words: Words) -> np.ndarray:
    """Words with an ASCII letter or any non-ASCII character."""
    folded = words.data | 0x20
    letter = np.concatenate([[0], np.cumsum(((folded >= 97) & (folded <= 122)) | (words.data >= 128), dtype=np.int64)])
    return per_text(words.first, letter[words.end] > letter[words.start])
