"""Counts of words, letters and signs in UTF-8 text by one pass of a finite-state machine driven by tables.

The machine reads bytes and is either between words or within one.  Its next state depends on the last byte
alone, so a numpy lookup runs it over many bytes at once.  What it puts out for each byte says whether a code
point, capital, sign or word begins or a word has ended.  Ended words go into a hash table that compares bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wordmill.llm.lattice import text_bytes

SPACES = b" \t\n\v\f\r"
POINT, CAPITAL, SIGN, WORD_STARTS, WORD_ENDS = 1, 2, 4, 8, 16
BLOCK_BYTES = 1 << 19
SHORT_BYTES = 64
PRIME = np.uint64(0x9E3779B97F4A7C15)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks of the first n bytes of eight


def output_table(signs: bytes) -> np.ndarray:
    """What the machine puts out for each byte: row 0 between words, row 1 within a word."""
    table = np.zeros((2, 256), np.uint8)
    table[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= POINT
    table[:, ord("A") : ord("Z") + 1] |= CAPITAL
    table[:, list(signs)] |= SIGN
    spaces = np.isin(np.arange(256), list(SPACES))
    table[0, ~spaces] |= WORD_STARTS
    table[1, spaces] |= WORD_ENDS
    return table


WITHIN = ~np.isin(np.arange(256), list(SPACES))  # the state after each byte


def scan(texts: pa.Array, signs: bytes) -> dict[str, np.ndarray]:
    """``points``, ``capitals``, ``signs``, ``words`` and ``distinct`` (words, with case) of each text.

    Null counts as empty.  Words stand between ASCII white space.  Beside the text itself, memory grows only
    with its distinct words.
    """
    nothing, line_end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    data, bounds = text_bytes(pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), line_end, nothing))
    table, outputs = WordTable(data, len(texts)), output_table(signs)
    counts = np.zeros((4, len(texts)), np.int64)
    within, begun = False, np.zeros(0, np.int64)
    for first in range(0, len(data), BLOCK_BYTES):
        block = data[first : first + BLOCK_BYTES]
        state = WITHIN[block]
        out = outputs[np.append(within, state[:-1]).view(np.uint8), block]
        within = state[-1]
        low, high = np.searchsorted(bounds, first, "right") - 1, np.searchsorted(bounds, first + len(block))
        cuts = np.maximum(bounds[low:high] - first, 0)
        for row, bit in zip(counts, (POINT, CAPITAL, SIGN, WORD_STARTS), strict=True):
            row[low:high] += np.add.reduceat((out & bit) != 0, cuts, dtype=np.int64)
        starts = np.append(begun, first + np.flatnonzero(out & WORD_STARTS))
        ends = first + np.flatnonzero(out & WORD_ENDS)
        table.insert(np.searchsorted(bounds, starts[: len(ends)], "right") - 1, starts[: len(ends)], ends)
        begun = starts[len(ends) :]
    names = ("points", "capitals", "signs", "words")
    return dict(zip(names, counts - np.array([[1], [0], [0], [0]]), strict=True)) | {"distinct": table.distinct}


class WordTable:
    """An open hash table of words by text.  A word counts as known only if its bytes equal those of the word held."""

    def __init__(self, data: np.ndarray, texts: int):
        self.data = data
        padded = np.append(data, np.zeros(8, np.uint8))
        self.eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
        self.distinct = np.zeros(texts, np.int64)
        self.held = np.full((1 << 10, 4), -1, np.int32)  # text, start, end, hash of the word in each slot
        self.used = 0

    def insert(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Add words given by their text's number and place, and count those that are new in their text."""
        new = self._place(np.stack([text, start, end, self._hashes(text, start, end)], axis=1, dtype=np.int32, casting="unsafe"))
        self.distinct += np.bincount(text[new], minlength=len(self.distinct))

    def _place(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the words that took a free slot."""
        if 2 * (self.used + len(words)) > len(self.held):
            old = self.held[self.held[:, 0] >= 0]
            self.held, self.used = np.full((1 << (4 * (self.used + len(words))).bit_length() - 1, 4), -1, np.int32), 0
            self._place(old)
        last = len(self.held) - 1
        left, own, slot, taken = np.arange(len(words)), words, words[:, 3] & last, []
        while len(left):
            free = np.flatnonzero(self.held[slot, 0] < 0)
            self.held[slot[free]] = own[free]
            there = self.held[slot]
            placed = free[there[free, 1] == own[free, 1]]
            taken.append(left[placed])
            going = np.flatnonzero(~self._equal(own, there))  # a placed word equals itself
            left, own, slot = left[going], own[going], (slot[going] + 1) & last
        new = np.concatenate(taken) if taken else left
        self.used += len(new)
        return new

    def _windows(self, start: np.ndarray, end: np.ndarray, offset: int) -> np.ndarray:
        """Eight bytes of each word from an offset on, zeros beyond its end."""
        return self.eight[start + offset] & FIRST_BYTES[np.minimum(end - start - offset, 8)]

    def _hashes(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = (text + 1).astype(np.uint64) * PRIME
        size = end - start
        rows = np.arange(len(size))
        for offset in range(0, SHORT_BYTES, 8):
            rows = rows[(size[rows] > offset) & (size[rows] <= SHORT_BYTES)]
            mixed = (out[rows] ^ self._windows(start[rows], end[rows], offset)) * PRIME
            out[rows] = mixed ^ (mixed >> np.uint64(29))
        for row in np.flatnonzero(size > SHORT_BYTES):
            out[row] ^= np.uint64(xxhash.xxh64_intdigest(self.data[start[row] : end[row]]))
        return (out >> np.uint64(33)).astype(np.int32)

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = a[:, 2] - a[:, 1]
        same = (a[:, 3] == b[:, 3]) & (a[:, 0] == b[:, 0]) & (size == b[:, 2] - b[:, 1])
        rows = np.flatnonzero(same)
        for offset in range(0, SHORT_BYTES, 8):
            rows = rows[(size[rows] > offset) & (size[rows] <= SHORT_BYTES)]
            if not len(rows):
                break
            x, y = a[rows], b[rows]
            same[rows] = same[rows] & (self._windows(x[:, 1], x[:, 2], offset) == self._windows(y[:, 1], y[:, 2], offset))
        for row in np.flatnonzero(same & (size > SHORT_BYTES)):
            same[row] = np.array_equal(self.data[a[row, 1] : a[row, 2]], self.data[b[row, 1] : b[row, 2]])
        return same
