"""Seeded random splits that are repeatable whatever the partitioning.

``randomSplit`` draws per row from a generator seeded per partition, so the sides change
when the input is repartitioned, and copies of one entity can land on both sides.  Here
the draw is a hash of ``(seed, key)``: every key gets an independent uniform number in
[0, 1), all copies of a key share it, and the same seed and data always give the same split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def hash_uniform(key: Column | str, seed: int) -> Column:
    """A uniform number in [0, 1) determined by ``(seed, key)`` (53 bits of xxHash64)."""
    k = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(int(seed)), k).bitwiseAND(F.lit(_MASK53))
    return bits.cast("double") / F.lit(float(1 << 53))


def hash_split_side(
    key: Column | str, seed: int, train_weight: float = 0.6, names: tuple[str, str] = ("train", "test")
) -> Column:
    """``names[0]`` with probability ``train_weight`` per key, else ``names[1]``."""
    return F.when(hash_uniform(key, seed) < F.lit(float(train_weight)), F.lit(names[0])).otherwise(
        F.lit(names[1])
    )
