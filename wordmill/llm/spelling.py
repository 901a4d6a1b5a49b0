"""Groups spelling variants: each rare word points at a near word that is much more frequent.

All words stand in a trie that is a table of edges.  To find the words one edit away, states of (word, position, node,
edits) go down the trie one level at a time, each level being a join with the edges.  An edit in a word's second half
leaves its first half as it is, so the search starts at the node of that half, where few letters follow.  Edits in the
first half are found in the same way among the reversed words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.buckets import write_buckets
from wordmill.session import checkpoint_dir, scratch_path

RUNS = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
END = "\0"
BLOCK_CHARS = 1 << 20
MOST_COUNTERS = 1 << 18
LONG_WORD = 64


def word_counts(df: DataFrame, text: str, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its count ``n``: letters A-Z, a-z and U+00C0 to U+00FF in a row, with only A-Z lower-cased.

    Words shorter than ``least_letters`` or rarer than ``least_count`` are left out.  Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(_words(value.as_py() or "", least_letters))
                if len(found) > MOST_COUNTERS:
                    yield _counted(found)
                    found.clear()
        yield _counted(found)

    counted = df.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def lower_ascii(word: str) -> str:
    """The word with A-Z lower-cased and all other letters as they are."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def _words(text: str, least_letters: int) -> Iterator[str]:
    """Words of a text, found in blocks that end where a word ends."""
    start = 0
    while start < len(text):
        stop = start + BLOCK_CHARS
        if rest := RUNS.match(text, stop):
            stop = rest.end()
        yield from (w for w in RUNS.findall(text, start, stop) if len(w) >= least_letters)
        start = stop


def _counted(found: Counter[str]) -> pa.RecordBatch:
    words = [lower_ascii(word) for word in found]
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of distinct words that differ by one inserted, deleted or replaced code point.

    ``words`` has a column ``word`` of distinct, non-null words without U+0000.  Each pair comes both ways.  The trie
    has as many levels as ``LONG_WORD`` at most; longer words meet by what is left of them without one letter.
    """
    checkpoint_dir(words.sparkSession)
    size = F.char_length("word")
    short = _trie_pairs(words.where(size <= LONG_WORD + 1))
    return short.unionByName(_long_pairs(words.where(size > LONG_WORD))).distinct()


def _letter(word: Column, position: Column) -> Column:
    """The code point at a position from 0, empty beyond the end."""
    return F.substring(word, position + 1, F.lit(1))


def _trie_pairs(words: DataFrame) -> DataFrame:
    """The word's path is marked ``>`` in the trie of words and ``<`` in that of reversed words; each ends in END."""
    half = F.char_length("word") / 2
    both = F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("path"), F.floor(half).cast("int").alias("kept")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("path"), F.ceil(half).cast("int").alias("kept")),
    )
    paths = words.select(F.inline(both)).checkpoint()
    depth = F.explode(F.sequence(F.greatest(F.floor((F.char_length("path") - 3) / 2).cast("int"), F.lit(0)) + 1, F.char_length("path") - 1))
    places = paths.select("path", depth.alias("depth"))
    node = F.expr("substring(path, 1, depth)")
    edges = places.select("path", "depth", node.alias("node")).repartition("node").groupBy("node", _letter(F.col("path"), F.col("depth")).alias("letter"))
    edges = edges.agg(F.concat_ws("", F.collect_set(_letter(F.col("path"), F.col("depth") + 1))).alias("following"))
    # every level joins with the edges, so they stay in buckets by node
    edges = words.sparkSession.table(write_buckets(edges, "node", scratch_path(words.sparkSession, "trie")))

    states = paths.select("path", (F.col("kept") + 1).alias("position"), F.expr("substring(path, 1, kept + 1)").alias("node"), F.lit(0).alias("edits"))
    found = []
    while not states.isEmpty():
        ahead = [_letter(F.col("path"), F.col("position") + i).alias(name) for i, name in enumerate(("here", "after", "beyond"))]
        moves = _moves()
        met = states.select("*", *ahead).join(edges, "node").where(reduce(Column.__or__, (allowed for allowed, _ in moves)))
        steps = F.inline(F.array_compact(F.array(*(F.when(allowed, to) for allowed, to in moves))))
        after = met.select(F.concat("node", "letter").alias("node"), "path", "following", steps).checkpoint()
        ended = F.col("node").endswith(END)
        found.append(after.where(ended & (F.col("edits") == 1)).select("path", "node"))
        states = after.where(~ended).select("path", "position", "node", "edits")
    pairs = words.sparkSession.createDataFrame([], "path string, node string")
    for level in found:
        pairs = pairs.unionByName(level)

    def spelled(path: str) -> Column:
        inner = F.expr(f"substring({path}, 2, char_length({path}) - 2)")
        return F.when(F.col(path).startswith(">"), inner).otherwise(F.reverse(inner))

    return pairs.select(spelled("path").alias("word"), spelled("node").alias("near"))


def _moves() -> list[tuple[Column, Column]]:
    """When a state can go along an edge, and where it then is, as (position, edits).

    ``here``, ``after`` and ``beyond`` are the next letters of its word.  A move with the edit spent must find its next
    letter behind the edge, or it is left out at once.
    """
    here, after, beyond, letter = map(F.col, ("here", "after", "beyond", "letter"))
    fresh, other = F.col("edits") == 0, letter != here

    def leads_to(next_letter: Column) -> Column:
        return (next_letter == "") | F.col("following").contains(next_letter)

    def state(steps: int, edits: Column) -> Column:
        return F.struct((F.col("position") + steps).alias("position"), edits.alias("edits"))

    return [
        (~other & (fresh | leads_to(after)), state(1, F.col("edits"))),
        (fresh & other & (letter != END) & (here != END) & leads_to(after), state(1, F.lit(1))),  # replaced
        (fresh & other & (letter != END) & leads_to(here), state(0, F.lit(1))),  # inserted
        (fresh & other & (here != END) & (letter == after) & leads_to(beyond), state(2, F.lit(1))),  # deleted
    ]


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs among long words: equal without one letter at the same place, or one equal to the other without a letter."""
    rows = words.select("word", F.explode(F.sequence(F.lit(-1), F.char_length("word") - 1)).alias("place"))
    without = F.concat(F.substring("word", F.lit(1), F.col("place")), F.substring("word", F.col("place") + 2, F.char_length("word")))
    rows = rows.select("word", "place", F.sha2(F.when(F.col("place") < 0, F.col("word")).otherwise(without), 256).alias("rest"))
    a, b = rows.alias("a"), rows.alias("b")
    word, near = F.col("a.word").alias("word"), F.col("b.word").alias("near")
    replaced = a.join(b, F.expr("a.rest = b.rest and a.place = b.place and a.word != b.word")).select(word, near)
    shorter = a.join(b, F.expr("a.rest = b.rest and a.place = -1 and b.place >= 0")).select(word, near)
    return replaced.unionByName(shorter).unionByName(shorter.select(F.col("near").alias("word"), F.col("word").alias("near")))


def group_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each word of ``counts`` (``word``, ``n``).

    A word's form is its near word with the largest ``n``, the first in code-point order of several, if it occurs at
    least ``ratio`` times as often; otherwise null.  The root is where the forms lead to in the end, the word itself
    if it has none.  ``ratio`` must be over 1, so that forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    links = near_words(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = links.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = F.col("near_n") >= ratio * F.col("n")
    forms = counts.join(best, "word", "left").withColumn("near_n", -F.col("best.less")).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, F.col("near_n")).alias("form_n"),
    ).checkpoint()
    leads = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = leads.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        leads = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return forms.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
