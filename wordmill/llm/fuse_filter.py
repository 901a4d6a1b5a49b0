"""Static binary-fuse filters: a set of 64-bit keys in about nine bits each, without false negatives.

A key has one place in each of three neighbouring segments of a byte table, and the three bytes there combine to its
fingerprint.  The table is filled by peeling: keys that are alone in some place are taken out again and again, all
such keys at once, and get their byte in the opposite order.  About one in 256 other keys is taken for a member.
"""

from __future__ import annotations

import math

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u8"), ("segments", "<u8")])


def build(keys: np.ndarray) -> bytes:
    """The filter of unsigned 64-bit keys, which may repeat."""
    keys = np.unique(keys)
    size = max(len(keys), 2)
    segment = 1 << int(math.log(size) / math.log(3.33) + 2.25)
    room = size * max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(size))
    segments = max(1, math.ceil(room / segment) - 2)
    seed = 0
    while (peeled := _peel(places := _places(keys, seed, segment, segments), (segments + 2) * segment)) is None:
        seed += 1
    table = np.zeros((segments + 2) * segment, np.uint8)
    prints = _fingerprints(keys, seed)
    for rows, slots in reversed(peeled):
        table[slots] = prints[rows] ^ np.bitwise_xor.reduce(table[places[:, rows]], axis=0)
    return np.array([(seed, segment, segments)], HEADER).tobytes() + table.tobytes()


def contains(fuse: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set; always true for members."""
    seed, segment, segments = np.frombuffer(fuse, HEADER, 1)[0].tolist()
    table = np.frombuffer(fuse, np.uint8, offset=HEADER.itemsize)
    return np.bitwise_xor.reduce(table[_places(keys, seed, segment, segments)], axis=0) == _fingerprints(keys, seed)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _fingerprints(keys: np.ndarray, seed: int) -> np.ndarray:
    return (_mixed(keys, seed + 1) & np.uint64(255)).astype(np.uint8)


def _places(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """The three places of each key, in three segments in a row."""
    h = _mixed(keys, seed)
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment) >> np.uint64(32)).astype(np.int64)
    low, high = (h & np.uint64(segment - 1)).astype(np.int64), ((h >> np.uint64(18)) & np.uint64(segment - 1)).astype(np.int64)
    return np.stack([first, (first + segment) ^ high, (first + 2 * segment) ^ low])


def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys in the order they come out, each with a place where it was then alone; None if some never are."""
    rows = np.arange(places.shape[1])
    count = np.bincount(places.ravel(), minlength=size)
    total = np.zeros(size, np.int64)  # sum of the keys' numbers: of a lone key, its number
    np.add.at(total, places.ravel(), np.tile(rows, 3))
    alone, peeled, left = np.flatnonzero(count == 1), [], len(rows)
    while len(alone):
        out, where = np.unique(total[alone], return_index=True)
        peeled.append((out, alone[where]))
        left -= len(out)
        touched = places[:, out].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.tile(out, 3))
        alone = np.unique(touched[count[touched] == 1])
    return None if left else peeled
