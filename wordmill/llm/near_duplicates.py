"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints that differ in at most two bits agree in six of their eight bytes.  So each fingerprint goes
into one group for each choice of six bytes, and a group can hold no more than the 65,536 values of the other
two.  Within a group the fingerprints stand as bit planes: one machine word holds the same bit of 64 of them,
and a few bitwise steps bring 64 distances up to date at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.components import connected_components
from wordmill.session import checkpoint_dir

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FREE_BYTES = list(combinations(range(8), 2))
PLANES = 16
WORDS_PER_BLOCK = 64
MOST_LINKS = 1 << 20


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the shingles of ``shingle`` words, repeats included; 0 for a text without words.

    A-Z count as a-z, and words stand between ASCII white space.  A text of fewer words is one shingle.  A bit
    is set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<u8")[0])


def add_fingerprints(df: DataFrame, text: str, shingle: int = 3) -> DataFrame:
    """Add ``fingerprint`` as a long.  Null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        whole = pc.fill_null(texts, "").cast(pa.binary())
        return pa.array(np.array([text_fingerprint(t.as_py(), shingle) for t in whole], np.uint64).view(np.int64))

    return df.withColumn("fingerprint", fingerprints(F.col(text).cast("string")))


def find_groups(df: DataFrame, key: str, text: str, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each row.

    Fingerprints link if they differ in at most ``most_bits`` bits, two at most; ``component_id`` is the smallest
    key that links lead to, the row's own included.  Rows without words share fingerprint zero, and link
    like any others.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("fingerprints can be linked at 0, 1 or 2 differing bits")
    checkpoint_dir(df.sparkSession)
    marked = add_fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingle).drop("text").checkpoint()
    first = marked.groupBy("fingerprint").agg(F.min("key").alias("first"))
    linked = connected_components(close_pairs(first.select("fingerprint"), most_bits))
    joined = first.join(linked, first.fingerprint == linked.node, "left").withColumn("component", F.coalesce("component", "fingerprint"))
    joined = joined.select("fingerprint", "component", "first").checkpoint()
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = joined.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(groups, "fingerprint").select(F.col("key").alias(key), digits.alias("fingerprint"), "component_id")


def close_pairs(fingerprints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all that differ in at most ``most_bits`` bits.

    Links that others already imply are left out, so a group of n fingerprints gives n - 1 pairs, not all.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            for number, free in enumerate(FREE_BYTES):
                fixed = np.zeros_like(parts)
                fixed[:, :6] = np.delete(parts, free, axis=1)
                fixed[:, 6] = number
                rest = np.ascontiguousarray(parts[:, free]).view("<u2").ravel().astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(fixed.view(np.int64).ravel()), pa.array(rest)], ["fixed", "rest"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed, rest = np.zeros(0, np.int64), np.zeros(0, np.int32)
        for batch in batches:
            fixed = np.append(fixed, batch.column(0).to_numpy())
            rest = np.append(rest, batch.column(1).to_numpy())
            whole = np.searchsorted(fixed, fixed[-1]) if len(fixed) else 0  # the last group may go on
            yield _pairs(fixed[:whole], rest[:whole], most_bits)
            fixed, rest = fixed[whole:], rest[whole:]
        yield _pairs(fixed, rest, most_bits)

    rows = fingerprints.mapInArrow(spread, "fixed long, rest int")
    return rows.repartition("fixed").sortWithinPartitions("fixed", "rest").mapInArrow(compare, "a long, b long").distinct()


def _pairs(fixed: np.ndarray, rest: np.ndarray, most_bits: int) -> pa.RecordBatch:
    a, b = links_within(fixed, rest, most_bits)
    return pa.RecordBatch.from_arrays([pa.array(_whole(fixed[i], rest[i])) for i in (a, b)], ["a", "b"])


def _whole(fixed: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The fingerprints that ``spread`` took apart."""
    parts, out = np.ascontiguousarray(fixed).view(np.uint8).reshape(-1, 8), np.zeros((len(fixed), 8), np.uint8)
    for number, free in enumerate(FREE_BYTES):
        own = parts[:, 6] == number
        kept = [i for i in range(8) if i not in free]
        out[np.ix_(own, kept)] = parts[own, :6]
        out[np.ix_(own, free)] = rest[own].astype("<u2").view(np.uint8).reshape(-1, 2)
    return out.view(np.int64).ravel()


def links_within(group: np.ndarray, bits: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows of one group whose 16 bits differ in at most ``most_bits``; a spanning forest of them.

    ``group`` must be sorted.  Row i is compared with row i + distance, for all i at once, as long as any
    group is longer than the distance.
    """
    change = np.flatnonzero(np.diff(group)) + 1
    size = np.diff(np.concatenate([[0], change, [len(group)]])) if len(group) else np.zeros(0, np.int64)
    left, ends = np.repeat(size, size), np.repeat(np.cumsum(size), size)
    rows = np.flatnonzero(left > 1)
    links, found, distance = [np.zeros((2, 0), np.int64)], 0, 1
    planes, width = _planes(bits[rows]), len(rows)
    while len(rows):
        near = _near(planes, distance, most_bits, width)
        hits = near[ends[rows[near]] > rows[near] + distance]
        links.append(np.stack([rows[hits], rows[hits] + distance]))
        found += len(hits)
        if found > MOST_LINKS:
            links = [spanning_forest(np.concatenate(links, axis=1), len(group))]
            found = links[0].shape[1]
        distance += 1
        going = left[rows] > distance
        if 2 * np.count_nonzero(going) <= len(rows):
            rows = rows[going]
            planes, width = _planes(bits[rows]), len(rows)
    return tuple(spanning_forest(np.concatenate(links, axis=1), len(group)))


def _planes(bits: np.ndarray) -> np.ndarray:
    """Bit planes: word j of plane p holds bit p of the rows 64 j to 64 j + 63; a word of zeros at the end."""
    rows = np.unpackbits(bits.astype("<u2").view(np.uint8).reshape(-1, 2), axis=1, bitorder="little")
    padded = np.zeros((PLANES, (len(bits) // 64 + 2) * 64), np.uint8)
    padded[:, : len(bits)] = rows.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _near(planes: np.ndarray, distance: int, most_bits: int, width: int) -> np.ndarray:
    """Rows i that differ from row i + distance in at most ``most_bits`` bits.

    Two words count the differences of 64 pairs up to three, with carries passed on as in a chain of adders; a
    third marks those beyond.  Blocks in which all pairs are beyond the limit are left out of further planes.
    """
    skip, shift = divmod(distance, 64)
    words = planes.shape[1] - 1
    live = np.arange(max(0, words - skip))
    ones, twos, beyond = np.zeros((3, len(live)), np.uint64)
    for number, plane in enumerate(planes):
        other = plane[live + skip] >> np.uint64(shift)
        if shift:
            other |= plane[live + skip + 1] << np.uint64(64 - shift)
        differs = plane[live] ^ other
        carry = ones & differs
        ones ^= differs
        beyond |= twos & carry
        twos ^= carry
        if number % 4 == 3 and len(live) > WORDS_PER_BLOCK:
            open_words = ~_over(ones, twos, beyond, most_bits) != 0
            blocks = np.add.reduceat(open_words, np.arange(0, len(live), WORDS_PER_BLOCK)) > 0
            if not blocks.all():
                kept = np.repeat(blocks, WORDS_PER_BLOCK)[: len(live)]
                live, ones, twos, beyond = live[kept], ones[kept], twos[kept], beyond[kept]
    near = ~_over(ones, twos, beyond, most_bits)
    some = np.flatnonzero(near)
    word, bit = np.nonzero(np.unpackbits(near[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    rows = live[some[word]] * 64 + bit
    return rows[rows + distance < width]


def _over(ones: np.ndarray, twos: np.ndarray, beyond: np.ndarray, most_bits: int) -> np.ndarray:
    """Marks the pairs whose count is over ``most_bits``."""
    return beyond | {0: ones | twos, 1: twos, 2: ones & twos}[most_bits]


def spanning_forest(links: np.ndarray, nodes: int) -> np.ndarray:
    """As few links as connect the same nodes: from each node to the smallest of its component."""
    label = np.arange(nodes)
    a, b = links
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    own = np.flatnonzero(label != np.arange(nodes))
    return np.stack([label[own], own])
