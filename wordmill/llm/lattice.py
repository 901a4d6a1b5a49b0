"""All ways of cutting text into the pieces of a fixed public vocabulary, held as numpy arrays.

A text is first cut wherever no piece can cross, such as before a space, and the distinct chunks of a batch
share one lattice.  A lattice has a state for each byte position of each chunk
and an arc for each piece that fits there.  Characters that the vocabulary lacks get one arc of byte pieces.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

UNKNOWN = -1
BATCH_BYTES = 1 << 19


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model: their text (spaces as spaces), ids, and log-probabilities.

    A unigram model has log-probabilities of its own.  A BPE model only ranks its pieces, so there Zipf's
    law over the ranks gives them.
    """

    texts: list[bytes]
    ids: np.ndarray
    log_probs: np.ndarray
    byte_ids: np.ndarray

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        everything = range(model.get_piece_size())
        ids = [i for i in everything if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == np.round(scores)).all():
            order = np.empty(len(ids))
            order[np.argsort(-scores, kind="stable")] = np.arange(len(ids))
            scores = -np.log(order + 10.0)
        scores -= np.log(np.exp(scores).sum())
        texts = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        return Vocabulary(texts, np.array(ids), scores, byte_ids)

    @property
    def byte_log_prob(self) -> float:
        """A byte piece costs more than any other piece, so it is used only where no other fits."""
        return float(self.log_probs.min()) - 2.0


class Trie:
    """The vocabulary as a byte trie in one dense transition table; node 0 is a dead end, node 1 the root."""

    def __init__(self, texts: list[bytes]):
        edges: dict[tuple[int, int], int] = {}
        ends = {}
        for piece, text in enumerate(texts):
            node = 1
            for byte in text:
                node = edges.setdefault((node, byte), len(edges) + 2)
            ends[node] = piece
        self.step = np.zeros((len(edges) + 2, 256), np.min_scalar_type(len(edges) + 2))
        self.step[tuple(np.array(list(edges)).T)] = list(edges.values())
        self.piece = np.full(len(edges) + 2, UNKNOWN, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.joined = np.zeros((256, 256), bool)  # byte pairs that stand inside some piece
        for text in texts:
            for pair in zip(text, text[1:]):
                self.joined[pair] = True


@lru_cache(maxsize=1)
def load(model_file: str) -> tuple[Vocabulary, Trie]:
    """The vocabulary of a SentencePiece model and its trie, made once in each Python process."""
    vocabulary = Vocabulary.load(model_file)
    return vocabulary, Trie(vocabulary.texts)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = BATCH_BYTES):
    """Cut a batch so that each part holds about ``most_bytes`` of text, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and ends."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def chunks(trie: Trie, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Chunks of all texts and their number in each text, after a space is put before each text.

    Null and empty texts have no chunks.
    """
    texts = pc.fill_null(texts, "")
    return byte_chunks(trie, *text_bytes(pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")))


def byte_chunks(trie: Trie, data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The same for texts that lie between ``bounds`` of ``data`` and already have their space."""
    cut = (data & 0xC0) != 0x80
    cut[1:] &= ~trie.joined[data[:-1], data[1:]]
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, bounds))


class Lattice:
    """The arcs of all chunks, sorted so that an arc's end state comes before its start state.

    ``start``, ``end``, ``piece``: of each arc; ``initial``, ``final``: the outer states of each chunk;
    ``first``, ``degree``: the arcs that leave each state.
    """

    def __init__(self, trie: Trie, words: pa.Array):
        data, bounds = text_bytes(words)
        number = np.repeat(np.arange(len(words)), np.diff(bounds))
        left = bounds[1:][number] - np.arange(len(data))
        at = np.flatnonzero((data & 0xC0) != 0x80)
        found = list(self._fits(trie, data, at, left))

        self.data = data
        self.initial, self.final = bounds[:-1] + np.arange(len(words)), bounds[1:] + np.arange(len(words))
        self.states = len(data) + len(words)
        degree = np.zeros(len(data), np.int64)
        for where, _, _ in found:
            degree[where] += 1
        top = int(left.max(initial=0))
        at = at[np.argsort(left[at].astype(np.uint16 if top < 1 << 16 else np.int64), kind="stable")]
        heads = np.cumsum(degree[at]) - degree[at]
        free = np.zeros(len(data), np.int64)
        free[at] = heads
        self.offset = np.repeat(at, degree[at])
        self.width = np.empty(len(self.offset), np.int32)
        self.piece = np.empty(len(self.offset), np.int32)
        for where, width, piece in found:
            slot = free[where]
            self.width[slot], self.piece[slot] = width, piece
            free[where] += 1
        self.start = self.offset + number[self.offset]
        self.end = self.start + self.width
        self.first, self.degree = np.zeros((2, self.states), np.int64)
        self.first[at + number[at]], self.degree[at + number[at]] = heads, degree[at]
        self._heads = heads
        self._levels = np.flatnonzero(np.diff(left[at], prepend=0))

    @staticmethod
    def _fits(trie: Trie, data: np.ndarray, at: np.ndarray, left: np.ndarray):
        """(offsets, width, pieces) for each width of piece, no offset twice; then the same for lacking characters."""
        size = np.diff(np.append(at, len(data)))
        char = np.zeros(len(data), np.int32)
        char[at] = size
        where, node, width = at, np.ones(len(at), np.int32), 0
        while len(where):
            node = trie.step[node, data[where + width]]
            width += 1
            piece = trie.piece[node]
            hit = piece != UNKNOWN
            yield where[hit], width, piece[hit]
            whole = where[hit]
            char[whole[char[whole] == width]] = 0
            more = (node != 0) & (left[where] > width)
            where, node = where[more], node[more]
        lacking = at[char[at] > 0]
        yield lacking, char[lacking], UNKNOWN

    def _steps(self):
        """The arcs and states of each distance from the chunk's end, nearest first."""
        stops = np.append(self._levels[1:], len(self._heads))
        bounds = np.append(self._heads, len(self.start))
        for i, j in zip(self._levels, stops, strict=True):
            yield slice(bounds[i], bounds[j]), self._heads[i:j]

    def weights(self, log_probs: np.ndarray, byte_log_prob: float) -> np.ndarray:
        """Log-probability of each arc; ``log_probs`` may have further axes, such as one for languages."""
        padded = np.concatenate([log_probs, np.zeros_like(log_probs[:1])])
        out = padded[self.piece]
        lacking = self.piece == UNKNOWN
        out[lacking] = (byte_log_prob * self.width[lacking]).reshape(-1, *[1] * (out.ndim - 1))
        return out

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """For each state, the log of the summed probabilities of all ways from it to the chunk's end."""
        total = np.zeros((self.states, *weights.shape[1:]), weights.dtype)
        for arcs, heads in self._steps():
            states = self.start[heads]
            values = weights[arcs] + total[self.end[arcs]]
            top = np.maximum.reduceat(values, heads - arcs.start)
            spread = np.exp(values - np.repeat(top, self.degree[states], axis=0))
            total[states] = top + np.log(np.add.reduceat(spread, heads - arcs.start))
        return total

    def expected(self, weights: np.ndarray, total: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each arc is used, over all ways by their probability, when chunk i occurs counts[i] times."""
        flow = np.zeros_like(total)
        flow[self.initial] = counts
        share = np.exp(weights + total[self.end] - total[self.start])
        for arcs, _ in reversed(list(self._steps())):
            share[arcs] *= flow[self.start[arcs]]
            np.add.at(flow, self.end[arcs], share[arcs])
        return share
