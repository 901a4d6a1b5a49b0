"""Passages of benchmark items in documents, copied whole or with small changes.

A document is searched with windows as long as the benchmark items.  Each window that lines up with some item at
a shared shingle gets a SimHash fingerprint; blocks of the fingerprint bring it together with all items within
a radius; and the weighted shingles of window and item decide.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.words import normal_words, shingle_rows
from wordmill.session import checkpoint_dir

SHINGLE = 5
MOST_BROADCAST_ROWS = 2_000_000
BLOCK_BITS = 16
#: Bits that may differ in a block: items are looked up under all values up to two bits away, windows up to one.
ITEM_CHANGES, WINDOW_CHANGES = 2, 1
#: Two fingerprints this close differ in at most three bits in one of the four blocks at least.
RADIUS = 64 // BLOCK_BITS * (ITEM_CHANGES + WINDOW_CHANGES + 1) - 1


def find_leaks(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, least: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item whose words stand in it, with at least ``least`` similarity.

    Words are lower-cased runs of letters and digits.  The similarity of a window and an item is the Dice
    coefficient of their shingles of five words, each weighted by how often it occurs.  A window has as many words as
    the item, or all words of a shorter document.  An item of fewer than five words counts as one shingle, so only
    exact copies are found.  Items without words, null ones included, match nothing, and neither do documents without
    words.  Rows that share a key, null included, are judged together: the best window of them counts.

    Returns ``key``, ``item_key``, the best window's ``similarity``, fingerprint ``distance``, first word
    (``start``, from 0) and length in ``words``: the earliest of equally good ones.
    """
    checkpoint_dir(docs.sparkSession)
    items = items.select(F.col(item_key).alias("item"), normal_words(F.col(item_text)).alias("words")).where("size(words) > 0")
    items = items.select("item", "words", F.size("words").alias("size"), _word_hashes()).checkpoint()
    docs = docs.select(F.struct(F.col(key).alias("key")).alias("key"), F.col(text).alias("text"))  # a null within a struct can be joined

    windows = _aligned_windows(docs, items).checkpoint()
    cut = docs.join(windows.groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("windows")), "key")
    cut = cut.select("key", normal_words(F.col("text")).alias("all"), "windows").select("key", "all", F.explode("windows").alias("w"))
    cut = cut.select("key", "w.*", F.slice("all", F.col("w.start") + 1, F.col("w.size")).alias("words")).distinct()
    cut = cut.select("*", F.size("words").alias("held"), _word_hashes()).checkpoint()

    near = _within_radius(cut.select("key", "start", "size", "held", _fingerprint()), items.select("item", "size", _fingerprint()))
    shared = (
        near.join(_weights(cut, ["key", "start", "size"]), ["key", "start", "size"])
        .join(_weights(items, ["item"]).withColumnRenamed("weight", "own"), ["item", "shingle"])
        .groupBy("key", "item", "start", "size", "held", "distance")
        .agg(F.sum(F.least("weight", "own")).alias("shared"))
    )
    shingles = sum(F.greatest(F.col(words) - SHINGLE + 1, F.lit(1)) for words in ("size", "held"))
    scored = shared.withColumn("similarity", 2 * F.col("shared") / shingles).where(F.col("similarity") >= least)
    best = F.min(F.struct((-F.col("similarity")).alias("order"), "start", "held", "similarity", "distance")).alias("best")
    found = scored.groupBy(F.col("key.key").alias(key), F.col("item").alias(item_key)).agg(best)
    return found.select(key, item_key, "best.similarity", "best.distance", "best.start", F.col("best.held").alias("words"))


def _shingles(df: DataFrame, columns: list[str], size: int) -> DataFrame:
    """A row for each run of ``size`` words: its position ``at`` and the hash ``shingle``."""
    rows = df.select(*columns, F.posexplode(shingle_rows(F.col("words"), size)).alias("at", "run"))
    return rows.where(F.col(f"run.w{size - 1}").isNotNull()).select(*columns, "at", F.xxhash64(*[f"run.w{i}" for i in range(size)]).alias("shingle"))


def _aligned_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each window (``start``, ``size``) that has a shingle at the place where an item of that size has it.

    A window without such a shingle shares none with any item in line, so it is not similar to one.  Windows that would
    go beyond the document's ends are moved inside.
    """
    words = docs.select("key", normal_words(F.col("text")).alias("words")).select("key", "words", F.size("words").alias("n"))
    sizes = {min(SHINGLE, row.size) for row in items.select(F.least("size", F.lit(SHINGLE)).alias("size")).distinct().collect()}
    found = []
    for size in sorted(sizes) or [SHINGLE]:
        own = items.where(F.least("size", F.lit(SHINGLE)) == size)
        index = _shingles(own, ["size"], size).withColumnRenamed("at", "offset").distinct()
        if index.count() <= MOST_BROADCAST_ROWS:
            index = F.broadcast(index)
        hits = _shingles(words, ["key", "n"], size).join(index, "shingle")
        start = F.greatest(F.least(F.col("at") - F.col("offset"), F.col("n") - F.col("size")), F.lit(0))
        found.append(hits.select("key", start.alias("start"), "size"))
    return reduce(DataFrame.unionByName, found).distinct()


def _weights(df: DataFrame, columns: list[str]) -> DataFrame:
    """How often each shingle occurs in each row's words; fewer than five words are one shingle."""
    long = _shingles(df.where(F.size("words") >= SHINGLE), columns, SHINGLE).drop("at")
    short = df.where(F.size("words") < SHINGLE).select(*columns, F.xxhash64("words").alias("shingle"))
    return long.unionByName(short).groupBy(*columns, "shingle").agg(F.count("*").alias("weight"))


def _word_hashes() -> Column:
    return F.transform("words", lambda word: F.xxhash64(word)).alias("hashes")


def _fingerprint() -> Column:
    """SimHash over the words of a row, each weighted by how often it occurs: a bit is set if most hashes have it.

    ``hashes`` must be a stored column, as an expression would be computed again for each bit.
    """
    bits = F.lit([1 << bit for bit in range(63)] + [-(1 << 63)])
    most = F.filter(bits, lambda bit: 2 * F.size(F.filter("hashes", lambda word: word.bitwiseAND(bit) != 0)) > F.size("hashes"))
    return F.aggregate(most, F.lit(0).cast("long"), lambda all_bits, bit: all_bits.bitwiseOR(bit)).alias("fingerprint")


def _block_values(most_changes: int) -> Column:
    """A row for each block and each value that differs from the block's in at most ``most_changes`` bits.

    ``changed`` is the number of those bits and ``lowest`` the first of them, BLOCK_BITS if there is none.
    """
    changes = [bits for n in range(most_changes + 1) for bits in combinations(range(BLOCK_BITS), n)]
    listed = F.arrays_zip(
        F.lit([sum(1 << bit for bit in bits) for bits in changes]).alias("change"),
        F.lit([len(bits) for bits in changes]).alias("changed"),
        F.lit([min(bits, default=BLOCK_BITS) for bits in changes]).alias("lowest"),
    )

    def values(block: int) -> Column:
        own = F.shiftrightunsigned("fingerprint", BLOCK_BITS * block).bitwiseAND((1 << BLOCK_BITS) - 1)
        return F.transform(listed, lambda c: F.struct(F.lit(block).alias("block"), own.bitwiseXOR(c["change"]).alias("value"), c["changed"].alias("changed"), c["lowest"].alias("lowest")))

    return F.inline(F.concat(*map(values, range(64 // BLOCK_BITS))))


def _met(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs with a block that differs in at most three bits, once for each such block.

    A window changes a bit only to meet an item that changed two later ones, so three bits meet in one way only.
    """
    a, b = windows.select("*", _block_values(WINDOW_CHANGES)), items.select("*", _block_values(ITEM_CHANGES))
    b = b.withColumnsRenamed({"fingerprint": "other", "changed": "item_changed", "lowest": "item_lowest"})
    once = (F.col("changed") == 0) | (F.col("item_changed") == ITEM_CHANGES) & (F.col("lowest") < F.col("item_lowest"))
    return a.join(b, [a[c] == b[c] for c in ("size", "block", "value")] + [once]).drop(b["size"])


def _within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs of a window and an item of its size whose fingerprints differ in at most RADIUS bits."""
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))).alias("distance")
    return _met(windows, items).select("key", "start", "size", "held", "item", distance).where(F.col("distance") <= RADIUS).distinct()
