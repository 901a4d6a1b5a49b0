"""Allow and block rules for urls, applied by a sorted sweep.

A rule names a host with all its subdomains and a prefix of the path.  With the labels of a host written in
reverse (``net.example.blog.``), a host and its subdomains are one interval of the sorted urls, and the
intervals of two rules are either nested or apart.  One pass over urls and rules in order therefore needs only
a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010ffff"
SAMPLED_PER_RANGE = 50


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What stands after the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def judge(urls: DataFrame, key: str, url: str, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that fits each url best, and its verdict.

    ``rules`` has string columns host, path and verdict.  A rule fits if the url's host is the rule's or a
    subdomain of it and the url's path starts with the rule's.  The longest fitting rule wins, with host and
    path counted together; of equally long ones that with the longer host; of equal ones the last verdict in
    alphabetical order.  Urls without a fitting rule get null and the ``default`` verdict.  Null urls and those
    without ``://`` have an empty host and path.  Rules with a null field are left out.  Other columns of ``urls``
    are dropped, whatever their names.

    Returns one row for each row of ``urls``: ``key``, host, path, rule and verdict.
    """
    spark = urls.sparkSession
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rows = urls.select(F.col(key).alias("key"), host.alias("host"), path.alias("path")).withColumn(
        # the hash spreads copies of one url over the ranges
        "place", F.concat(reversed_host(F.col("host")), "path", F.lit(" "), F.hex(F.xxhash64("key")))
    )
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna().distinct()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = _range_bounds(rows.select("place"), ranges)

    @F.arrow_udf("int")
    def range_of(places: pa.Array) -> pa.Array:
        return pa.array([bisect(bounds, place) for place in places.to_pylist()], pa.int32())

    @F.arrow_udf("array<int>")
    def ranges_of(places: pa.Array) -> pa.Array:
        found = [range(bisect(bounds, place), bisect(bounds, place + AFTER_ALL) + 1) for place in places.to_pylist()]
        return pa.array(map(list, found), pa.list_(pa.int32()))

    starts = rules.withColumn("place", reversed_host(F.col("host"))).withColumn("part", F.explode(ranges_of("place")))
    both = starts.withColumn("key", F.lit(None).cast(rows.schema["key"].dataType)).unionByName(
        rows.withColumn("part", range_of("place")), allowMissingColumns=True
    )
    in_order = both.repartitionByRange(ranges, "part").sortWithinPartitions("part", "place", F.col("verdict").desc())
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, host string, path string, rule string, verdict string"

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []
        for batch in batches:
            key, host, path, verdict, place, parts = (batch.column(c).to_pylist() for c in ("key", "host", "path", "verdict", "place", "part"))
            is_url, found, decided = [v is None for v in verdict], [], []
            for i, at in enumerate(place):
                if parts[i] != part:
                    part, stack = parts[i], []
                while stack and not at.startswith(stack[-1][0]):
                    stack.pop()
                if is_url[i]:
                    rule = _longest(stack, path[i])
                    found.append(rule and rule[0])
                    decided.append(rule[1] if rule else default)
                    continue
                if not stack or stack[-1][0] != at:
                    stack.append((at, {}))
                stack[-1][1].setdefault(path[i], (host[i] + path[i], verdict[i]))
            own = batch.filter(pa.array(is_url))
            yield pa.RecordBatch.from_arrays(
                [*map(own.column, ("key", "host", "path")), pa.array(found, pa.string()), pa.array(decided, pa.string())],
                ["key", "host", "path", "rule", "verdict"],
            )

    columns = ["key", "host", "path", "verdict", "place", "part"]
    return in_order.select(columns).mapInArrow(sweep, schema).withColumnRenamed("key", key)


def _longest(stack: list[tuple[str, dict]], path: str) -> tuple[str, str] | None:
    """The longest rule of the open intervals that starts the path; a deeper interval has a longer host."""
    best = None
    for _, rules in reversed(stack):
        for length in sorted({len(p) for p in rules}, reverse=True):
            if rule := rules.get(path[:length]):
                if not best or len(rule[0]) > len(best[0]):
                    best = rule
                break
    return best


def _range_bounds(places: DataFrame, ranges: int) -> list[str]:
    """Places that cut the rows into ranges of about equal size, from a sample of fixed size."""
    wanted = SAMPLED_PER_RANGE * ranges
    share = min(1.0, wanted / max(1, places.count()))
    sample = sorted(row.place for row in places.sample(share, seed=5).limit(2 * wanted).collect())
    return sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)}) if sample else []
