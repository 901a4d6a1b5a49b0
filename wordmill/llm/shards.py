"""Placement of rows on named shards by a lookup table that the shards fill in turns.

Each shard has its own random order of the table's slots.  The shards take turns, and each claims the first
slot in its order that is still free, until the table is full.  So every shard gets an equal share of the slots
to within one, and when a shard joins or leaves, few rows move besides those that have to.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def fill_table(names: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``names`` of the shard that claimed it.

    ``slots`` must be a prime, so that any step through the table visits every slot; with a hundred slots or
    more for each shard, the shares differ by less than one percent.
    """
    if not names or len(set(names)) < len(names) or len(names) > slots:
        raise ValueError("shard names must be distinct, at least one, and no more than the slots")
    if slots < 2 or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    at = [xxhash.xxh64_intdigest(name, seed=1) % slots for name in names]
    step = [xxhash.xxh64_intdigest(name, seed=2) % (slots - 1) + 1 for name in names]
    table = [-1] * slots
    for claim in range(slots):
        shard = claim % len(names)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def assign(df: DataFrame, key: str, names: list[str], slots: int = SLOTS) -> DataFrame:
    """Add the columns ``slot`` and ``shard`` by the key's hash; equal keys share a shard, null keys too.

    The table has ``slots`` rows whatever the data's size, so it is broadcast; the rows stay where they are.
    Columns of those names are replaced.
    """
    table = pd.DataFrame({"slot": range(slots), "shard": [names[i] for i in fill_table(names, slots)]})
    lookup = df.sparkSession.createDataFrame(table, "slot int, shard string")
    placed = df.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(lookup), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")
