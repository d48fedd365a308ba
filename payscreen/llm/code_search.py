"""Exact nearest neighbours among binary codes by multi-index hashing.

A 64-bit code is cut into segments, and each segment has an index of its own.  Two
codes that differ in few bits have a segment in which they differ in fewer still.
So the search looks up segments at distance 0, then 1, and so on, one segment after
the other.  After the first s of m segments at distance r, every code within
mr + s - 1 bits has been seen.  A query is done when its k-th best distance is no
larger than that.

Codes are dealt out into slices and queries into parts, and a task searches one slice
for one part.  The numbers of both grow with the square root of their tables, and so
do their sizes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscreen.llm.tables import column, written
from payscreen.session import ship_package

#: Lookups, and codes compared, at one time.
LOOKUPS, COMPARED = 1 << 16, 1 << 21
_NONE = np.iinfo(np.int64).max
_NULL_ID = -(2**63)


def sign_code(vector: str) -> Column:
    """64-bit code of a vector of up to 64 numbers: bit i is set if number i is positive; NULL for other vectors."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", one, i)).otherwise(none))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) <= 64, code)


class Segment:
    """The codes of a slice by the value of some of their bits."""

    def __init__(self, codes: np.ndarray, low: int, high: int):
        self.low, self.width = np.uint64(low), high - low
        values = self.of(codes)
        self.order = np.argsort(values, kind="stable")
        self.start = np.searchsorted(values[self.order], np.arange((1 << self.width) + 1))
        self.changes = np.bitwise_count(np.arange(1 << self.width))

    def of(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self.low).astype(np.int64) & (1 << self.width) - 1

    def at_distance(self, queries: np.ndarray, radius: int):
        """Pairs of positions, of a query and a code, whose segments differ in ``radius`` bits; in pieces."""
        changes, values = np.flatnonzero(self.changes == radius), self.of(queries)
        step = max(1, LOOKUPS // len(queries))
        for i in range(0, len(changes), step):
            looked_up = (values[:, None] ^ changes[i : i + step]).ravel()
            per_query = len(changes[i : i + step])
            many = self.start[looked_up + 1] - self.start[looked_up]
            hits = np.flatnonzero(many)
            piece = np.cumsum(many[hits]) // COMPARED
            for own in np.split(hits, np.flatnonzero(np.diff(piece)) + 1):
                size = many[own]
                place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield np.repeat(own // per_query, size), self.order[place + np.repeat(self.start[looked_up[own]], size)]


def keep_best(best: np.ndarray, query: np.ndarray, key: np.ndarray) -> None:
    """Put new keys into the sorted rows of ``best`` if they are among the smallest; a key counts once."""
    k = best.shape[1]
    order = np.lexsort((key, query))
    query, key = query[order], key[order]
    new = np.r_[True, (query[1:] != query[:-1]) | (key[1:] != key[:-1])]
    query, key = query[new], key[new]
    changed, first, row = np.unique(query, return_index=True, return_inverse=True)
    place = np.arange(len(query)) - first[row]
    near = place < k
    more = np.full((len(changed), k), _NONE)
    more[row[near], place[near]] = key[near]
    both = np.sort(np.concatenate([best[changed], more], axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = _NONE
    best[changed] = np.sort(both, axis=1)[:, :k]


def nearest_in_slice(queries: np.ndarray, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distance and position of the ``k`` nearest codes, or all if there are fewer, of each query; ties to the first."""
    count, k = len(codes), min(k, len(codes))
    # Segments about as wide as the logarithm of the number of codes have about one code per value.
    parts = math.ceil(64 / max(4, math.log2(count)))
    edges = [64 * i // parts for i in range(parts + 1)]
    segments = [Segment(codes, low, high) for low, high in zip(edges, edges[1:])]
    best = np.full((len(queries), k), _NONE)  # distance and position in one number
    waiting, covered = np.arange(len(queries)), 0
    while len(waiting):
        radius, turn = divmod(covered, parts)
        for query, code in segments[turn].at_distance(queries[waiting], radius):
            query = waiting[query]
            key = np.bitwise_count(queries[query] ^ codes[code]).astype(np.int64) * count + code
            near = key < best[query, -1]
            if near.any():
                keep_best(best, query[near], key[near])
        last = best[waiting, -1]
        waiting = waiting[(last == _NONE) | (last // count > covered)]
        covered += 1
    return best // count, best % count


def nearest(spark: SparkSession, queries: DataFrame, codes: DataFrame, id_column: str, k: int) -> DataFrame:
    """The ``k`` rows of ``codes`` with the fewest differing bits for each row of ``queries``.

    Both tables have an integer id and a ``code`` (long); rows without a code are
    left out.  Ties go to the smaller id, NULL ids first, and repeated rows count
    one by one.  Columns: query_id, rank (from 1), id, distance.
    """
    ship_package(spark)
    own_id = F.coalesce(column(id_column).cast("long"), F.lit(_NULL_ID))
    rows = codes.select(own_id.alias("id"), "code").where("code is not null")
    # Of rows with the same code only the first k can be among the nearest.
    same = Window.partitionBy("code").orderBy("id")
    rows = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k)
    rows = written(spark, rows.select("code", "id", "n"), "codes")
    asked = queries.select(column(id_column).alias("query_id"), "code").where("code is not null")
    wanted = written(spark, asked.select("code").distinct(), "queries")
    slices, parts = (1 + math.isqrt(table.count()) // 64 for table in (rows, wanted))

    def packed(frames):
        for frame in frames:
            for group, own in frame.groupby("group"):
                yield pd.DataFrame({"group": [group], **{c: [own[c].to_numpy(np.int64).tobytes()] for c in own.columns[1:]}})

    def dealt(table: DataFrame, groups: int, name: str, other: str, others: int) -> DataFrame:
        group = F.pmod(F.xxhash64(*table.columns), F.lit(groups)).alias("group")
        columns = [c for c in table.columns if c != "n"]
        schema = ", ".join(["group long", *(f"{c} binary" for c in columns)])
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return table.select(group, *columns).mapInPandas(packed, schema).select(F.col("group").alias(name), every, *columns)

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"code": [], "distances": [], "ids": []}, dtype=object)
        query = np.frombuffer(b"".join(asking["code"]), np.uint64)
        code, ids = (np.frombuffer(b"".join(held[c]), kind) for c, kind in (("code", np.uint64), ("id", np.int64)))
        order = np.argsort(ids, kind="stable")
        distance, at = nearest_in_slice(query, code[order], k)
        return pd.DataFrame({"code": query.view(np.int64), "distances": list(distance), "ids": list(ids[order][at])})

    key = ["slice", "part"]
    # The tables are small for the work they make, so Spark is told how many tasks to form.
    asking = dealt(wanted, parts, "part", "slice", slices).repartition(slices * parts, *key)
    held = dealt(rows, slices, "slice", "part", parts).repartition(slices * parts, *key)
    found = asking.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(search, "code long, distances array<long>, ids array<long>")
    # Each slice adds k rows at most to a query.
    found = found.groupBy("code").agg(F.flatten(F.collect_list(F.arrays_zip("distances", "ids"))).alias("found"))
    found = found.select("code", F.slice(F.sort_array("found"), 1, k).alias("found"))
    ranked = asked.join(found, "code").select("query_id", F.posexplode("found").alias("place", "near"))
    return ranked.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.nullif(F.col("near.ids"), F.lit(_NULL_ID)).alias("id"),
        F.col("near.distances").cast("int").alias("distance"),
    )
