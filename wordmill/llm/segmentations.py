"""SentencePiece encoding and decoding: distinct random segmentations of each text, and text from piece ids.

Sampling k segmentations without replacement by their probability is the same as adding Gumbel noise to the
log-probability of every segmentation and taking the k largest.  A best-first search finds those without
listing the segmentations: the best value within any region of the lattice is itself a Gumbel variable, at the
log of the region's total probability.  The search follows the best region down to one segmentation, and puts
each sibling region that it passes into a queue under a value drawn below its parent's.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.lattice import UNKNOWN, Lattice, Trie, Vocabulary, byte_chunks, chunks, load, slices, text_bytes

LONG_TEXT = 1 << 20
LONG_PART = 1 << 19
NOISE_RANGE = 40.0  # no Gumbel value that _uniform can give is as large
SAMPLE_SCHEMA = "sample int, ids array<int>, log_prob double, perturbed double, inclusion double"


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_samples(
    df: DataFrame, key: str, text: str, k: int = 2, alpha: float = 0.5, seed: int = 17, check: bool = False, model_file: str | None = None
) -> DataFrame:
    """Up to ``k`` distinct segmentations of each text, drawn without replacement.

    ``alpha`` is the exponent of the segmentation probabilities: small values draw more varied ones.  Returns
    ``key`` and, for each sample: its number from 1 in order of the perturbed value, the piece ids, the
    log-probability, the perturbed log-probability, and the inclusion score, which is the probability that the
    segmentation is among the samples given the first value left out; importance weights divide by it.
    ``check`` adds column ``exact``: whether the decoded ids equal the text.

    The draws depend only on ``seed`` and the row's key, so a task that runs again gives the same rows, and
    copies of a row get equal samples.  Null text counts as empty; empty text has one segmentation, without
    pieces.  A text with fewer than ``k`` segmentations gets all of them.  A text of more than a million bytes is
    worked on in parts, so that it needs little more memory than its samples do.
    """
    model_file = model_file or default_model()
    rows = df.select(
        F.col(key).alias("key"), F.xxhash64(F.lit(seed), F.col(key)).alias("draw"), F.col(text).cast("string").alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, trie = load(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                for samples, docs in _encode(vocabulary, trie, part, k, alpha):
                    if check:
                        exact = pc.equal(decode_lists(vocabulary, samples.column("ids")), part.column("text").fill_null("").take(docs))
                        samples = samples.append_column("exact", exact)
                    yield samples

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, {SAMPLE_SCHEMA}" + ", exact boolean" * check
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode(df: DataFrame, ids: str, into: str, model_file: str | None = None) -> DataFrame:
    """Add column ``into``: the text of the piece ids.  Null ids give null; control pieces give no text.

    Bytes that aren't valid UTF-8, as in a cut-off character, become replacement characters.
    """
    model_file = model_file or default_model()

    @F.pandas_udf("string")
    def text_of(column):
        vocabulary, _ = load(model_file)
        lists = pa.array(column, pa.list_(pa.int32()))
        return decode_lists(vocabulary, lists).to_pandas()

    return df.withColumn(into, text_of(F.col(ids)))


def decode_lists(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    """The text of each list of ids, without the space that encoding puts before it."""
    top = int(max(vocabulary.ids.max(), vocabulary.byte_ids.max())) + 1
    table = [b""] * top
    for byte, i in enumerate(vocabulary.byte_ids):
        table[i] = bytes([byte])
    for i, piece in zip(vocabulary.ids, vocabulary.texts, strict=True):
        table[i] = piece
    bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))
    pieces = pa.array(table, pa.large_binary()).take(pc.list_flatten(lists))
    data = pieces.buffers()[2] or pa.py_buffer(b"")
    ends = np.frombuffer(pieces.buffers()[1], np.int64)[bounds] if len(pieces) else bounds
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data])
    try:
        texts = whole.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode(errors="replace") for x in whole.to_pylist()], pa.large_string())
    return pc.if_else(pc.is_valid(lists), pc.replace_substring_regex(texts, r"\A ", ""), None)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit counters: the output step of the SplitMix64 generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(draw: np.ndarray, index: np.ndarray, purpose: int) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on the row's draw, an index and a purpose."""
    counter = draw + index.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(purpose * 0xD1B54A32D192ED03 % 2**64)
    return (_mixed(counter) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


class _Choices:
    """The conditional probability of each arc of a lattice, and draws by it."""

    def __init__(self, lattice: Lattice, weights: np.ndarray):
        total = lattice.totals(weights)
        self.lattice = lattice
        self.log_share = weights + total[lattice.end] - total[lattice.start]
        self.share = np.exp(self.log_share)
        heads = np.flatnonzero(np.diff(lattice.start, prepend=-1))
        degree = lattice.degree[lattice.start[heads]]
        run = np.cumsum(self.share)
        self.upto = run - np.repeat(run[heads] - self.share[heads], degree)  # summed over the state's arcs so far
        self.upto[np.append(heads[1:], len(run))[: len(heads)] - 1] = 2

    def log_rest(self, arcs: np.ndarray) -> np.ndarray:
        """Log of the probability of all other arcs of the same state."""
        others = self.lattice.degree[self.lattice.start[arcs]] > 1
        with np.errstate(divide="ignore"):
            return np.log(np.where(others, np.maximum(1 - self.share[arcs], 2.0**-53), 0))

    def walk(self, states: np.ndarray, draw: np.ndarray, index: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """A random way from each state to its chunk's end: all arcs in order, and their number for each state."""
        lattice, steps, live = self.lattice, [], np.arange(len(states))
        count = np.zeros(len(states), np.int64)
        while True:
            going = lattice.degree[states] > 0
            live, states = live[going], states[going]
            if not len(live):
                break
            u = _uniform(draw[live], index[live], 1000 * turn + 2 * len(steps))
            arc = lattice.first[states]
            beyond = np.flatnonzero(self.upto[arc] <= u)
            while len(beyond):
                arc[beyond] += 1
                beyond = beyond[self.upto[arc[beyond]] <= u[beyond]]
            steps.append((live, arc))
            count[live] += 1
            states = lattice.end[arc]
        place = np.cumsum(count) - count
        arcs = np.empty(count.sum(), np.int64)
        for step, (live, arc) in enumerate(steps):
            arcs[place[live] + step] = arc
        return arcs, count


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of all runs, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class _Search:
    """The best-first search for all texts of a batch at once; each turn adds one sample to each text."""

    def __init__(self, choices: _Choices, chunk: np.ndarray, sizes: np.ndarray, draw: np.ndarray):
        self.choices, self.lattice, self.chunk, self.sizes, self.draw = choices, choices.lattice, chunk, sizes, draw
        self.first = np.cumsum(sizes) - sizes
        self.queues: list[list] = [[] for _ in sizes]
        self.paths: list[tuple] = []

    def run(self, k: int) -> None:
        docs = np.arange(len(self.sizes))
        value = -np.log(-np.log(_uniform(self.draw, docs * 0, 1)))
        none = np.zeros(len(docs), np.int64)
        self._extend(docs, value, [none[:0]] * len(docs), none, None, k)
        for turn in range(1, k):
            docs = np.array([d for d in docs if self.queues[d]], np.int64)
            if len(docs):
                self._extend(docs, *self._branches(docs, turn), k - turn)

    def _branches(self, docs: np.ndarray, turn: int) -> tuple:
        """Take the best region of each text and choose the arc by which its path leaves the earlier one."""
        u, noise = _uniform(self.draw[docs], docs * 0, 4 * turn + 2), _uniform(self.draw[docs], docs * 0, 4 * turn + 3)
        values, prefixes, chunk_at, states = [], [], [], []
        for doc, chance, other in zip(docs, u, noise, strict=True):
            value, earlier, at, used, before = heapq.heappop(self.queues[doc])
            state = self.lattice.start[used[0]]
            start = self.lattice.first[state]
            left = [arc for arc in range(start, start + self.lattice.degree[state]) if arc not in used]
            share = [self.choices.share[arc] for arc in left]
            pick = min(bisect(list(accumulate(share)), chance * sum(share)), len(left) - 1)
            chosen, rest = left[pick], sum(share[:pick]) + sum(share[pick + 1 :])
            if rest > 0:
                drawn = before + np.log(rest) - np.log(-np.log(other))
                heapq.heappush(self.queues[doc], (np.logaddexp(value, -drawn), earlier, at, (*used, chosen), before))
            _, arcs_before, offset, _, _ = self.paths[earlier]
            prefix = arcs_before[offset[doc] : offset[doc] + at]
            values.append(-value)
            prefixes.append(np.append(prefix, chosen))
            chunk_at.append(np.count_nonzero(self.lattice.degree[self.lattice.end[prefix]] == 0))
            states.append(self.lattice.end[chosen])
        return np.array(values), prefixes, np.array(chunk_at), np.array(states)

    def _extend(self, docs, value, prefixes, chunk_at, states, wanted: int) -> None:
        """Draw the rest of each text's path after its prefix, and queue the best regions beside the new part."""
        turn, lattice = len(self.paths), self.lattice
        later = self.sizes[docs] - chunk_at
        starts = lattice.initial[self.chunk[_ragged(self.first[docs] + chunk_at, later)]]
        if states is not None:
            starts[np.cumsum(later) - later] = states
        fresh, count = self.choices.walk(starts, np.repeat(self.draw[docs], later), _ragged(chunk_at, later), turn)
        grown = np.diff(np.append(0, np.cumsum(count))[np.append(0, np.cumsum(later))])
        kept = np.array([len(x) for x in prefixes], np.int64)
        ends = np.cumsum(kept + grown)
        arcs = np.empty(kept.sum() + grown.sum(), np.int64)
        arcs[_ragged(ends - grown - kept, kept)] = np.concatenate([*prefixes, fresh[:0]])
        own = _ragged(ends - grown, grown)
        arcs[own] = fresh

        run = np.append(0, np.cumsum(self.choices.log_share[arcs]))
        heads = ends - grown - kept
        offset = np.zeros(len(self.sizes), np.int64)
        offset[docs] = heads
        self.paths.append((docs, arcs, offset, run[ends] - run[heads], value))

        left = np.arange(len(docs))
        for depth in (NOISE_RANGE + 5, np.inf):  # a region deeper than this can't beat one of the values found
            own = heads[left] + kept[left]
            near = np.clip(np.searchsorted(-run, depth - run[heads[left]], "right"), own, ends[left]) - own
            found = self._regions(docs[left], value[left], arcs, run, heads[left], own, near, turn, wanted)
            done = [n == g or len(x) == wanted and x[-1][0] < depth - NOISE_RANGE for x, n, g in zip(found, near, grown[left], strict=True)]
            for doc, regions, final in zip(docs[left], found, done, strict=True):
                for region in regions if final else []:
                    heapq.heappush(self.queues[doc], region)
            left = left[~np.array(done, bool)]

    def _regions(self, docs, value, arcs, run, heads, starts, sizes, turn: int, wanted: int) -> list[list[tuple]]:
        """For each text, the best ``wanted`` regions beside a stretch of its path, best first."""
        owner, own = np.repeat(np.arange(len(docs)), sizes), _ragged(starts, sizes)
        before, place = run[own] - run[heads][owner], own - heads[owner]
        noise = -np.log(-np.log(_uniform(self.draw[docs][owner], place, 4 * turn + 1000003)))
        key = np.logaddexp(-value[owner], -(before + self.choices.log_rest(arcs[own]) + noise))
        found: list[list[tuple]] = [[] for _ in docs]
        some = sizes > 0
        bounds = (np.cumsum(sizes) - sizes)[some]
        for _ in range(wanted if len(bounds) else 0):
            best = np.minimum.reduceat(key, bounds)
            hits = np.flatnonzero((key == np.repeat(best, sizes[some])) & (key < np.inf))
            for i in hits:
                found[owner[i]].append((key[i], turn, int(place[i]), (arcs[own[i]],), before[i]))
            key[hits] = np.inf
        return found


def _choices(vocabulary: Vocabulary, trie: Trie, words: pa.DictionaryArray, alpha: float) -> _Choices:
    lattice = Lattice(trie, words.dictionary)
    return _Choices(lattice, alpha * lattice.weights(vocabulary.log_probs, vocabulary.byte_log_prob))


def _encode(vocabulary: Vocabulary, trie: Trie, batch: pa.RecordBatch, k: int, alpha: float) -> Iterator[tuple]:
    """For each turn, the samples it gave and the positions of their texts in the batch."""
    if batch.num_rows == 1 and (batch.column("text").nbytes > LONG_TEXT) and (found := _encode_long(vocabulary, trie, batch, k, alpha)):
        yield from found
        return
    yield from _encode_whole(vocabulary, trie, batch, k, alpha)


def _encode_long(vocabulary: Vocabulary, trie: Trie, batch: pa.RecordBatch, k: int, alpha: float) -> list[tuple] | None:
    """The samples of one long text, as :func:`_encode_whole` gives them, or None if they can't be had in parts.

    The samples part ways near the beginning, as a later way out is too improbable to be among the best.  So only the
    first part is searched, and each sample then goes on through the others at random.
    """
    data, _ = text_bytes(pc.binary_join_element_wise(" ", batch.column("text"), ""))
    cuts = [0]
    while cuts[-1] + LONG_PART < len(data):
        near = cuts[-1] + LONG_PART
        while near < len(data) and ((data[near] & 0xC0) == 0x80 or trie.joined[data[near - 1], data[near]]):
            near += 1
        cuts.append(near)
    cuts += [len(data)] * (cuts[-1] < len(data))
    head = pa.array([data[1 : cuts[1]].tobytes()], pa.binary()).cast(pa.string())
    found = list(_encode_whole(vocabulary, trie, batch.set_column(batch.schema.get_field_index("text"), "text", head), k, alpha))
    if len(found) < k or any(samples.column("log_prob")[0].as_py() > -5 * NOISE_RANGE for samples, _ in found):
        return None

    draw = batch.column("draw").to_numpy().view(np.uint64)
    ids, more, before = [[samples.column("ids").flatten()] for samples, _ in found], np.zeros(k), len(chunks(trie, head)[0])
    for start, stop in zip(cuts[1:], cuts[2:]):
        words, _ = byte_chunks(trie, data[start:stop], np.array([0, stop - start]))
        choices = _choices(vocabulary, trie, words, alpha)
        states, numbers = choices.lattice.initial[words.indices.to_numpy()], np.arange(before, before + len(words))
        for turn in range(k):
            arcs, _ = choices.walk(states, np.repeat(draw, len(words)), numbers, turn)
            more[turn] += choices.log_share[arcs].sum()
            ids[turn].append(pa.array(_piece_ids(vocabulary, choices.lattice, arcs, np.array([0, len(arcs)]))[0], pa.int32()))
        before += len(words)

    out = []
    for turn, (samples, docs) in enumerate(found):
        whole = pa.concat_arrays(ids[turn])
        inclusion, log_prob = samples.column("inclusion")[0].as_py(), samples.column("log_prob")[0].as_py()
        # the inclusion score of so improbable a sample is in proportion to its probability
        columns = {
            "ids": pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), whole),
            "log_prob": pa.array([log_prob + more[turn]]),
            "inclusion": pa.array([inclusion * float(np.exp(more[turn]))]),
        }
        for name, column in columns.items():
            samples = samples.set_column(samples.schema.get_field_index(name), name, column)
        out.append((samples, docs))
    return out


def _encode_whole(vocabulary: Vocabulary, trie: Trie, batch: pa.RecordBatch, k: int, alpha: float) -> Iterator[tuple]:
    words, sizes = chunks(trie, batch.column("text"))
    choices = _choices(vocabulary, trie, words, alpha)
    lattice = choices.lattice
    search = _Search(choices, words.indices.to_numpy(), sizes, batch.column("draw").to_numpy().view(np.uint64))
    search.run(k)

    for turn, (docs, arcs, offset, log_prob, value) in enumerate(search.paths):
        threshold = np.array([-search.queues[d][0][0] if search.queues[d] else -np.inf for d in docs])
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(log_prob - threshold))
        ids, bounds = _piece_ids(vocabulary, lattice, arcs, np.append(offset[docs], len(arcs)))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        number = pa.array(np.full(len(docs), turn + 1), pa.int32())
        docs = pa.array(docs)
        columns = [batch.column("key").take(docs), number, lists, *map(pa.array, (log_prob, value, inclusion))]
        yield pa.RecordBatch.from_arrays(columns, ["key", "sample", "ids", "log_prob", "perturbed", "inclusion"]), docs


def _piece_ids(vocabulary: Vocabulary, lattice: Lattice, arcs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the pieces, with one id for each byte of a character that the vocabulary lacks, and the new bounds."""
    lacking = lattice.piece == UNKNOWN
    ids = np.where(lacking, vocabulary.byte_ids[lattice.data[lattice.offset]], vocabulary.ids[lattice.piece])[arcs]
    wide = np.flatnonzero((lacking & (lattice.width > 1))[arcs])
    if not len(wide):
        return ids, bounds
    size = np.ones(len(arcs), np.int64)
    size[wide] = lattice.width[arcs[wide]]
    ends = np.append(0, np.cumsum(size))
    ids = np.repeat(ids, size)
    ids[_ragged(ends[wide], size[wide])] = vocabulary.byte_ids[lattice.data[_ragged(lattice.offset[arcs[wide]], size[wide])]]
    return ids, ends[bounds]
