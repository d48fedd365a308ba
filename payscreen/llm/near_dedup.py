"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; texts whose fingerprints differ in few bits belong
together.  A vantage-point tree splits the fingerprints by their distance from a
chosen one: near ones inside, far ones outside.  By the triangle inequality only
fingerprints close to the border can have partners on the other side, so just
these go to both.  The top of the tree, fitted on a bounded sample, deals all
fingerprints out to shards; each shard goes on splitting until parts are small
enough to compare every pair.  No linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.tables import address, addressable, column, keep_rows, written
from payscreen.session import ship_package

#: Parts of at most this many fingerprints are compared pair by pair.
SMALL = 256


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint of the word shingles of a text, with A-Z lower-cased.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes
    (seed 42).  Shorter texts count as one shingle; without words all bits are 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    spans = zip(starts, ends[shingle - 1 :]) if len(words) > shingle else [(0, len(joined) + 1)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.uint64)[0])


def _distance(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ other).astype(np.int16)


def split(points: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``points`` with few on the border; None if nothing is gained."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)]:
        far = _distance(points, vantage)
        radius = int(np.median(far))
        inside, outside = int((far <= radius).sum()), int((far > radius - reach).sum())
        if best is None or max(inside, outside) < best[0]:
            best = max(inside, outside), vantage, radius
    return None if best is None or best[0] > 0.95 * len(points) else best[1:]


class VantageTree:
    """The top of a vantage-point tree; its leaves are numbered shards."""

    def __init__(self, sample: np.ndarray, leaf: int, reach: int):
        self.reach, self.nodes, self.shards = reach, {}, 0
        waiting = [(1, sample)]
        while waiting:
            name, points = waiting.pop()
            node = split(points, reach) if len(points) > leaf else None
            self.nodes[name] = node
            if node:
                far = _distance(points, node[0])
                waiting += [(2 * name, points[far <= node[1]]), (2 * name + 1, points[far > node[1]])]

    def deal(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each shard the fingerprints that must go there; those near a border go to both sides."""
        waiting = [(1, points)]
        while waiting:
            name, points = waiting.pop()
            node = self.nodes[name]
            if node is None:
                yield name, points
            elif len(points):
                far = _distance(points, node[0])
                waiting += [(2 * name, points[far <= node[1]]), (2 * name + 1, points[far > node[1] - self.reach])]


def links(points: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect all of ``points`` within ``reach`` bits of each other, directly or through others."""
    waiting = [points]
    while waiting:
        points = waiting.pop()
        node = split(points, reach) if len(points) > SMALL else None
        if node:
            far = _distance(points, node[0])
            waiting += [points[far <= node[1]], points[far > node[1] - reach]]
            continue
        # Each fingerprint is tied to the first one near it in every block, which leaves blocks connected inside.
        for i in range(0, len(points), SMALL):
            for j in range(0, i + 1, SMALL):
                rows, columns = points[i : i + SMALL], points[j : j + SMALL]
                near = _distance(rows[:, None], columns[None]) <= reach
                if i == j:
                    near = np.tril(near, -1)
                a, b = np.nonzero(near)
                if len(a):
                    yield spanning_edges(rows[a], columns[b])


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one edge per fingerprint that connects what the edges a-b connect."""
    points, both = np.unique(np.r_[a, b], return_inverse=True)
    a, b = both[: len(a)], both[len(a) :]
    label = np.arange(len(points))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = np.minimum(new, new[new])
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(points))
    return points[moved], points[label[moved]]


def connected(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach, for all but those smallest ones; columns node and root.

    Every pass hangs the neighbours of each node on the smallest of them, first
    the larger neighbours, then the smaller ones, until only stars are left.
    ``edges`` has columns a and b.
    """
    edges, before = written(spark, edges.where("a <> b").distinct(), "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        hung = lowest.select("a", F.col("low").alias("b"))
        edges = written(spark, smaller.unionByName(hung).distinct(), "links")


def near_copies(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    reach: int = 2,
    sample: int = 16_384,
    shard: int = 20_000,
) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and the group it belongs to.

    Columns: ``at`` (address of the row), ``doc_id``, ``fingerprint`` (64 bits as
    a long), ``component_id`` (smallest id in the group) and ``kept`` (one row of
    each group: the one with the smallest id, the first by address if several
    have it; NULL ids come last).  ``docs`` must be ``addressable``.  The top of
    the tree is fitted on about ``sample`` fingerprints; all are searched.
    """
    ship_package(spark)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, shingle) for text in texts], np.uint64).view(np.int64))

    prints = written(
        spark,
        docs.select(
            address(docs).alias("at"),
            column(id_column).alias("doc_id"),
            fingerprint(column(text_column).cast("string")).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = written(spark, prints.select("fingerprint").distinct(), "distinct-fingerprints")
    count = distinct.count()
    part = min(0.125, sample / max(count, 1))
    drawn = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < part * (1 << 20)).toPandas()
    points = np.sort(drawn["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    tree = VantageTree(points, max(16, int(shard * part)), reach)

    def deal(frames):
        for frame in frames:
            for name, points in tree.deal(frame["fingerprint"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"shard": name, "point": points.view(np.int64)})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        found = list(links(frame["point"].to_numpy(np.int64).view(np.uint64), reach))
        a, b = (np.concatenate([e[i] for e in found]).view(np.int64) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    dealt = distinct.mapInPandas(deal, "shard long, point long")
    groups = connected(spark, dealt.groupBy("shard").applyInPandas(search, "a long, b long"))
    placed = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "at", "doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "at")
    first = placed.groupBy("root").agg(F.min(order).alias("first"))
    return placed.join(first, "root").select(
        "at",
        "doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("at") == F.col("first.at")).alias("kept"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near copies."""
    docs = addressable(spark, docs)
    return keep_rows(docs, near_copies(spark, docs, **options).where("kept"))
