"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and every pair of codewords is a
cell of a grid.  A search visits the cells in order of the summed distances from
both halves to their codewords.  How far it must go is learned: sampled vectors get
a made-up partner exactly at the threshold, in a random direction, and the distance
is chosen that reaches the target share of those partners.  Closer partners are
found more often.  All candidates are then verified by their cosine.

Cells are packed into shards of bounded size, large cells are cut into several, and
so are the searches that a shard gets.  No task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.near_dedup import connected, spanning_edges
from payscreen.llm.tables import column, written
from payscreen.session import ship_package

#: Rows of a block whose cosines are computed at once.
BLOCK = 2048


def distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distance of each point (rows) to each codeword (columns)."""
    return (points**2).sum(1)[:, None] - 2 * points @ codebook.T + (codebook**2).sum(1)


def fit_codebook(points: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """Codewords by k-means; the result depends on the points alone."""
    codebook = points[np.random.default_rng(0).permutation(len(points))[:size]].copy()
    for _ in range(steps):
        nearest = distances(points, codebook).argmin(1)
        for word in np.unique(nearest):
            codebook[word] = points[nearest == word].mean(0)
    return codebook


@dataclass
class MultiIndex:
    """Codebooks of both halves and how far beyond the nearest cell a search must go."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def excess(self, points: np.ndarray) -> list[np.ndarray]:
        """For both halves the distance to each codeword beyond that to the nearest one."""
        middle = self.codebooks[0].shape[1]
        found = [distances(half, book) for half, book in zip((points[:, :middle], points[:, middle:]), self.codebooks)]
        return [far - far.min(1, keepdims=True) for far in found]

    def cells(self, points: np.ndarray) -> np.ndarray:
        first, second = (far.argmin(1) for far in self.excess(points))
        return first * len(self.codebooks[1]) + second

    def visited(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``points``, cell) of all cells that their searches visit, row by row."""
        first, second = self.excess(points)
        width, step = len(self.codebooks[1]), max(1, (1 << 23) // (len(self.codebooks[0]) * len(self.codebooks[1])))
        found = []
        for at in range(0, len(points), step):
            row, i, j = np.nonzero(first[at : at + step, :, None] + second[at : at + step, None, :] <= self.reach)
            found.append((row + at, i * width + j))
        return tuple(map(np.concatenate, zip(*found)))


def fit_index(sample: np.ndarray, words: int, threshold: float, recall: float) -> MultiIndex:
    """Index with ``words`` codewords a half that finds a share ``recall`` of partners just at ``threshold``."""
    middle = sample.shape[1] // 2
    index = MultiIndex((fit_codebook(sample[:, :middle], words), fit_codebook(sample[:, middle:], words)))
    draw = np.random.default_rng(1)
    needed = []
    for _ in range(max(1, 20_000 // len(sample))):
        aside = draw.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
        partners = threshold * sample + np.sqrt(max(0.0, 1 - threshold**2)) * aside
        rows, cells = np.arange(len(sample)), index.cells(partners)
        first, second = index.excess(sample)
        needed.append(first[rows, cells // len(second[0])] + second[rows, cells % len(second[0])])
    index.reach = float(np.quantile(np.concatenate(needed), recall, method="higher"))
    return index


def pack_cells(sizes: np.ndarray, shard: int) -> tuple[np.ndarray, np.ndarray]:
    """First shard and number of shards of each cell: small neighbours share one, a large cell has several."""
    first, blocks = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // shard))
    number = filled = 0
    for cell, size in enumerate(sizes):
        if filled and filled + size > shard:
            number, filled = number + 1, 0
        first[cell] = number
        filled += size
        if blocks[cell] > 1:
            number, filled = number + blocks[cell], 0
    return first, blocks


def verified(asking: tuple, held: tuple, index: MultiIndex, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions (asking, held) with a cosine from ``threshold`` on, each pair from one side only.

    Both tuples hold nodes, cells and unit vectors.  A search is left to the side
    with the smaller cell, within a cell to the smaller node.
    """
    nodes, own, points = asking
    held_nodes, cells, held_points = held
    rows, visits = index.visited(points)
    order = np.argsort(visits, kind="stable")
    rows, visits = rows[order], visits[order]
    by_cell = np.argsort(cells, kind="stable")
    for some in np.split(by_cell, np.flatnonzero(np.diff(cells[by_cell])) + 1):
        cell = cells[some[0]]
        searching = rows[np.searchsorted(visits, cell) : np.searchsorted(visits, cell, "right")]
        searching = searching[own[searching] <= cell]
        for i in range(0, len(searching), BLOCK):
            a = searching[i : i + BLOCK]
            for j in range(0, len(some), BLOCK):
                b = some[j : j + BLOCK]
                near = points[a] @ held_points[b].T >= threshold
                near &= (own[a] < cell)[:, None] | (nodes[a][:, None] < held_nodes[b])
                found = np.nonzero(near)
                if len(found[0]):
                    yield a[found[0]], b[found[1]]


def _usable(vector: Column) -> Column:
    """The vector as doubles; NULL unless all numbers are finite and one is not zero."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & F.exists(numbers, lambda x: x != 0), numbers)


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1; the largest number is divided out first, to keep the squares within range."""
    points = np.stack(vectors).astype(np.float64)
    points /= np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def near_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    sample: int = 16_384,
    shard: int = 8192,
    per_cell: int = 200,
) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    One row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether that is the row's own id).  NULL or zero vectors, and those with NULL
    or infinite numbers, have no links, nor do vectors of different lengths link.
    Rows without an id count as links but never name a group, unless no row of the
    group has an id.  Equal rows are separate rows that link.

    The codebooks are fitted on about ``sample`` vectors; all vectors are indexed.
    """
    ship_package(spark)
    rows = vectors.select(column(id_column).alias("vec_id"), _usable(column(vector_column)).alias("vector"))
    # Equal vectors are searched once.
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    distinct = written(spark, distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    sizes = {row["size"]: row["count"] for row in distinct.groupBy(F.size("vector").alias("size")).count().collect()}
    found = [
        _links_of_size(spark, distinct.where(F.size("vector") == size), size, count, threshold, recall, sample, shard, per_cell)
        for size, count in sizes.items()
    ]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = written(spark, links, "vector-links")
    groups = connected(spark, links.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    placed = distinct.join(counts, "node", "left").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(components, "root").select(
        F.col("vector").alias("same"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = rows.join(named, F.col("vector") == F.col("same"), "left")
    component = F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links_of_size(
    spark: SparkSession, vectors: DataFrame, size: int, count: int, threshold: float, recall: float, sample: int, shard: int, per_cell: int
) -> DataFrame:
    """Links among distinct vectors of one length.

    Rows (node, NULL, links) add up to the number of rows that a node links to;
    rows (node, other, NULL) connect the groups.
    """
    drawn = vectors.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < sample / count * (1 << 20)).toPandas()
    points = unit_vectors(drawn["vector"].sort_values(key=lambda v: v.map(tuple))) if len(drawn) else np.ones((1, size))
    # The grid grows with the table, up to 65,536 cells.
    words = min(256, len(points), max(1, round((count / per_cell) ** 0.5)))
    index = spark.sparkContext.broadcast(fit_index(points, words, threshold, recall))

    def place(frames):
        for frame in frames:
            if len(frame):
                units = unit_vectors(frame["vector"])
                packed = [unit.tobytes() for unit in units]
                yield frame[["node", "copies"]].assign(cell=index.value.cells(units), unit=packed)

    placed = vectors.select("node", "copies", "vector").mapInPandas(place, "node long, copies long, cell long, unit binary")
    placed = written(spark, placed, "vector-cells")
    per_cell_counts = placed.groupBy("cell").count().toPandas()
    cell_sizes = np.zeros(words * words, np.int64)
    cell_sizes[per_cell_counts["cell"]] = per_cell_counts["count"]
    first, blocks = pack_cells(cell_sizes, shard)

    def visit(frames):
        for frame in frames:
            rows, cells = index.value.visited(_points(frame["unit"]))
            ahead = cells >= frame["cell"].to_numpy()[rows]
            rows, cells = rows[ahead], cells[ahead]
            many = blocks[cells]
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            pairs = pd.DataFrame({"row": np.repeat(rows, many), "shard": np.repeat(first[cells], many) + step})
            shards = pairs.drop_duplicates().groupby("row")["shard"].agg(list)
            yield frame[["node", "copies", "cell", "unit"]].assign(shards=shards.reindex(range(len(frame))).to_numpy())

    searches = placed.mapInPandas(visit, "node long, copies long, cell long, unit binary, shards array<long>")
    searches = written(spark, searches, "vector-searches").withColumn("shard", F.explode("shards")).drop("shards")
    # A shard that gets many searches meets them in several tasks.
    asked = searches.groupBy("shard").count().toPandas()
    parts = np.ones(int((first + blocks).max()), np.int64)
    parts[asked["shard"]] = np.maximum(1, -(-asked["count"] // (4 * shard)))

    def hold(frames):
        for frame in frames:
            cells = frame["cell"].to_numpy()
            own = first[cells] + frame["node"].to_numpy() % blocks[cells]
            many = parts[own]
            copied = frame.loc[np.repeat(frame.index, many)]
            part = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            yield copied.assign(shard=np.repeat(own, many), part=part)

    def ask(frames):
        for frame in frames:
            yield frame.assign(part=frame["node"].to_numpy() // 7 % parts[frame["shard"]])

    schema = "node long, copies long, cell long, unit binary, shard long, part long"

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"node": [], "other": [], "links": []}, dtype="Int64")]
        if len(asking) and len(held):
            sides = [(side["node"].to_numpy(), side["cell"].to_numpy(), _points(side["unit"])) for side in (asking, held)]
            counts = [np.zeros(len(side), np.int64) for side in (asking, held)]
            copies = [side["copies"].to_numpy() for side in (asking, held)]
            for a, b in verified(*sides, index.value, threshold):
                counts[0] += np.bincount(a, copies[1][b], len(asking)).astype(np.int64)
                counts[1] += np.bincount(b, copies[0][a], len(held)).astype(np.int64)
                node, other = spanning_edges(sides[0][0][a], sides[1][0][b])
                out.append(pd.DataFrame({"node": node, "other": other}, dtype="Int64"))
            for side, many in zip((asking, held), counts):
                linked = many > 0
                out.append(pd.DataFrame({"node": side["node"][linked], "links": many[linked]}, dtype="Int64"))
        return pd.concat(out)

    key = ["shard", "part"]
    tasks = int(parts.sum())
    asking = searches.mapInPandas(ask, schema).repartition(tasks, *key)
    held = placed.mapInPandas(hold, schema).repartition(tasks, *key)
    return asking.groupBy(key).cogroup(held.groupBy(key)).applyInPandas(search, "node long, other long, links long")


def _points(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
