"""Approximate nearest neighbours by random projections to few dimensions and a kd-tree over them.

The squared projected distance of two vectors, over their squared true distance, follows a chi-square distribution.  So
a part of the tree whose projected distance from a query is large can be left out: a vector there that is nearer than
the neighbours found is too improbable.

The upper part of the tree comes from a sample, and each vector goes to one of its leaves.  A query first searches the
nearest leaf.  The neighbours found there tell which other leaves the stopping test leaves open, and only those get the
query as well.  Within a leaf, vectors are verified in order of their projected distance until the test holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import checkpoint_dir

VERIFIED_AT_ONCE = 64
ROW = "width int, leaf int, asks boolean, id long, vector array<double>, reach double"


def chi_square_cdf(x: np.ndarray, freedom: int) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    x = np.minimum(x, 1400.0)
    term, total = np.ones_like(x), np.ones_like(x)
    for i in range(1, freedom // 2):
        term = term * x / 2 / i
        total = total + term
    return 1 - np.exp(-x / 2) * total


def project(vectors: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Scalar products of each vector with the same random directions, drawn from the normal distribution."""
    return vectors @ np.random.default_rng(seed).standard_normal((vectors.shape[1], dimensions))


def still_open(squared_gaps: np.ndarray, reach: float, dimensions: int, confidence: float) -> np.ndarray:
    """Where a vector within ``reach`` may lie, by its squared projected distance; equal vectors have no gap."""
    if reach == 0:
        return squared_gaps == 0
    return chi_square_cdf(squared_gaps / reach**2, dimensions) < confidence


@dataclass
class Boxes:
    """The least and greatest projected values of each leaf."""

    low: np.ndarray
    high: np.ndarray

    def squared_gaps(self, point: np.ndarray) -> np.ndarray:
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        return (gap * gap).sum(1)


@dataclass
class Splits:
    """The upper tree: the axis and value of each inner node, and its children; a leaf is ``~number``."""

    nodes: list[tuple[int, float, int, int]]

    @staticmethod
    def fit(sample: np.ndarray, depth: int) -> Splits:
        nodes: list = []
        leaves = 0

        def grow(own: np.ndarray, left: int) -> int:
            nonlocal leaves
            if not left or len(own) < 2:
                leaves += 1
                return -leaves
            axis = int(np.argmax(np.ptp(own, axis=0)))
            value = float(np.median(own[:, axis]))
            nodes.append(None)
            at, below = len(nodes) - 1, own[:, axis] < value
            nodes[at] = (axis, value, grow(own[below], left - 1), grow(own[~below], left - 1))
            return at

        grow(sample, depth)
        return Splits(nodes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        out = np.zeros(len(points), np.int32)
        todo = [(0, np.arange(len(points)))] if self.nodes else []
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -node
            elif len(rows):
                axis, value, below, above = self.nodes[node]
                less = points[rows, axis] < value
                todo += [(below, rows[less]), (above, rows[~less])]
        return out


def search(
    df: DataFrame,
    key: str,
    vector: str,
    is_query: Column,
    k: int = 10,
    dimensions: int = 8,
    confidence: float = 0.98,
    leaf_rows: int = 1024,
    sample_rows: int = 200_000,
    seed: int = 3,
) -> DataFrame:
    """The ``k`` nearest other rows by Euclidean distance of each row for which the column ``is_query`` is true.

    Null vectors, those with null or non-finite components, zero vectors, and rows with a null key take no part.
    Vectors are compared with those of the same length.  Returns query_id, rank from 1, ``key`` and score, the exact
    distance in double precision; equal distances are ordered by the smaller key.  Rows with a query's own key are
    none of its neighbours.

    ``dimensions`` is even.  ``confidence`` is the chance that a true neighbour is not cut off by the stopping test.
    The upper tree has about a leaf for each ``leaf_rows`` rows and comes from about ``sample_rows`` of them, at least
    four for a leaf, so that at most ``sample_rows`` / 4 boxes are kept on the driver; every row is searched.

    Equal vectors have equal distances, so of each group only the ``k`` + 1 smallest keys can be among the neighbours,
    and the group asks only once.
    """
    checkpoint_dir(df.sparkSession)
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = df.where(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), values.alias("vector"), is_query.alias("asks"))
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = rows.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= k + 1).checkpoint()

    share = min(1.0, sample_rows / max(1, distinct.count()))
    sample = distinct.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < share * (1 << 30))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, vectors in _by_width(batch):
                yield pa.RecordBatch.from_arrays([_lists(project(vectors, dimensions, seed))], ["place"])

    found = sample.select("vector").mapInArrow(places, "place array<double>").toArrow()["place"].combine_chunks()
    points = found.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    depth = int(np.log2(max(1.0, min(len(points) / 4, len(points) / share / leaf_rows))))
    tree = Splits.fit(points, depth)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, own, vectors in _by_width(batch):
                place = project(vectors, dimensions, seed)
                columns = [np.full(len(place), width, np.int32), tree.leaf_of(place)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), own.column("id"), own.column("copy"), own.column("vector"), _lists(place)], ["width", "leaf", "id", "copy", "vector", "place"])

    placed = distinct.mapInArrow(assign, "width int, leaf int, id long, copy int, vector array<double>, place array<double>").checkpoint()
    sides = [f(F.get("place", F.lit(i))).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(dimensions)]
    found = placed.groupBy("width", "leaf").agg(*sides).orderBy("width", "leaf").collect()
    numbers = np.array([r[:2] for r in found], np.int32).reshape(-1, 2)
    sides = np.array([r[2:] for r in found], float).reshape(-1, 2, dimensions)
    boxes = Boxes(sides[:, 0], sides[:, 1])

    def route(again: bool):
        """Rows of queries for the nearest leaf, or again for all others that are open."""

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for width, own, vectors in _by_width(batch):
                    reaches, picked, owner = own.column("reach").to_numpy(), [], []
                    same = np.flatnonzero(numbers[:, 0] == width)
                    for i, place in enumerate(project(vectors, dimensions, seed)):
                        gaps = Boxes(boxes.low[same], boxes.high[same]).squared_gaps(place)
                        first = int(np.argmin(gaps))
                        leaves = np.flatnonzero(still_open(gaps, reaches[i], dimensions, confidence)) if again else np.array([first])
                        leaves = leaves[leaves != first] if again else leaves
                        picked.append(numbers[same[leaves], 1])
                        owner.append(np.full(len(leaves), i))
                    rows = np.concatenate(owner)
                    sent = own.take(pa.array(rows))
                    columns = [pa.array(np.full(len(rows), width, np.int32)), pa.array(np.concatenate(picked)), pa.array(np.ones(len(rows), bool))]
                    yield pa.RecordBatch.from_arrays([*columns, sent.column("id"), sent.column("vector"), sent.column("reach")], ["width", "leaf", "asks", "id", "vector", "reach"])

        return send

    def visit(queries: DataFrame) -> DataFrame:
        """The nearest ``k`` + 1 vectors of each query's leaf that are within its reach."""
        held = placed.select("width", "leaf", F.lit(False).alias("asks"), "id", "vector", F.lit(0.0).alias("reach"))
        dealt = held.unionByName(queries).repartition("width", "leaf").sortWithinPartitions("width", "leaf", "asks")
        return dealt.mapInArrow(lambda batches: _search_leaves(batches, k + 1, dimensions, confidence, seed), "query long, id long, score double")

    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    asking = rows.where("asks").groupBy("vector").agg(F.min("id").alias("id")).withColumn("reach", F.lit(float("inf"))).checkpoint()
    near = visit(asking.mapInArrow(route(False), ROW)).checkpoint()
    reach = near.groupBy("query").agg(F.when(F.count("*") > k, F.max("score")).otherwise(float("inf")).alias("reach"))
    further = asking.drop("reach").join(reach, F.col("id") == F.col("query")).select("id", "vector", "reach")
    both = near.unionByName(visit(further.mapInArrow(route(True), ROW)))
    best = both.withColumn("rank", rank).where(F.col("rank") <= k + 1).select("query", F.col("id").alias("found"), "score")

    asked = rows.where("asks").select("id", "vector").join(asking.select("vector", F.col("id").alias("query")), "vector").select("id", "query")
    others = asked.join(best, "query").where(F.col("id") != F.col("found")).select(F.col("id").alias("query"), F.col("found").alias("id"), "score")
    ranked = others.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each length of vector, with their vectors as a matrix."""
    widths = pc.list_value_length(batch.column("vector")).to_numpy()
    for width in np.unique(widths):
        own = batch.take(pa.array(np.flatnonzero(widths == width)))
        yield int(width), own, own.column("vector").flatten().to_numpy().reshape(own.num_rows, width)


def nearest(
    ids: np.ndarray, vectors: np.ndarray, places: np.ndarray, query: np.ndarray, place: np.ndarray, reach: float, k: int, confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest vectors found within ``reach``; equal distances by smaller id.

    ``ids`` ascend, so that of equal vectors those with the smallest ids are verified first.
    """
    gaps = ((places - place) ** 2).sum(1)
    order = np.argsort(gaps, kind="stable")
    best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
    for start in range(0, len(order), VERIFIED_AT_ONCE):
        rows = order[start : start + VERIFIED_AT_ONCE]
        if not still_open(gaps[rows[:1]], reach, places.shape[1], confidence)[0]:
            break
        distance = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
        best_ids, best = np.append(best_ids, ids[rows]), np.append(best, distance)
        first = np.lexsort((best_ids, best))[:k]
        best_ids, best = best_ids[first], best[first]
        if len(best) == k:
            reach = min(reach, best[-1])
    return best_ids, best


def _search_leaves(batches: Iterator[pa.RecordBatch], k: int, dimensions: int, confidence: float, seed: int) -> Iterator[pa.RecordBatch]:
    """Answer the queries of each leaf; its vectors come first and are held, its queries pass through."""
    leaf, parts, held = None, [], None
    for batch in batches:
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        keys = np.stack([batch.column("width").to_numpy(), batch.column("leaf").to_numpy(), asks], axis=1)
        cuts = [0, *(np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if leaf != tuple(keys[a, :2]):
                leaf, parts, held = tuple(keys[a, :2]), [], None
            ids = batch.column("id").slice(a, b - a).to_numpy()
            vectors = batch.column("vector").slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
            if not asks[a]:
                parts.append((ids, vectors))
                continue
            if held is None and parts:
                own, rows = (np.concatenate(x) for x in zip(*parts, strict=True))
                order = np.argsort(own, kind="stable")
                held = own[order], rows[order], project(rows[order], dimensions, seed)
            if held is None:
                continue
            reaches = batch.column("reach").slice(a, b - a).to_numpy()
            found = [nearest(*held, v, p, r, k, confidence) for v, p, r in zip(vectors, project(vectors, dimensions, seed), reaches, strict=True)]
            columns = [np.repeat(ids, [len(x) for x, _ in found]), *(np.concatenate(x) for x in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query", "id", "score"])
