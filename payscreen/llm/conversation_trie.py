"""Shared beginnings of conversations as a trie.

Turns are laid out in columns by position, eight to a block, and ROLLUP over these
columns aggregates all beginnings of a block at once.  A longer conversation goes on
in further blocks.  These are grouped by the node that the block before ended in.

A node is named by its depth and two sums of hashes of (position, turn) over its
turns.  So the name of each node, its parent and the node before each block
can be worked out where they are needed, and conversations of any length are
spread over tasks block by block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.tables import WORD, column, written
from payscreen.operators.running import totals_before

#: Turns in a block.
BLOCK = 8
TURNS = [f"turn_{i}" for i in range(BLOCK)]
#: Running totals over a conversation are cut into slots of this many turns or blocks.
SLOT = 1024


@dataclass
class Trie:
    """``nodes`` has one row per distinct beginning; ``ends`` tells at which node each conversation ends.

    Columns of ``nodes``: node, parent (names; the root has no parent), depth,
    conv_id (smallest member), parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes below, itself included) and saved_words (words that
    need not be repeated below, itself included).  Columns of ``ends``: node, conv_id.
    """

    nodes: DataFrame
    ends: DataFrame


def _marks(position: Column, turn: Column) -> list[Column]:
    """Two hashes of a turn at its position, as numbers whose sum cannot overflow."""
    return [F.xxhash64(F.lit(i), position.cast("long"), turn["digest"]).cast("decimal(20,0)") for i in (1, 2)]


def _name(depth: Column, first: Column, second: Column) -> Column:
    plain = [total.cast("decimal(38,0)").cast("string") for total in (first, second)]
    return F.concat_ws(":", depth.cast("string"), *plain)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all beginnings of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are in the order of ``turn``, NULL first; turns that share
    a number are in the order of a digest.  A NULL role or text counts as empty.
    Rows without a conv_id are left out.  ``conversations`` may list further conv_ids:
    those without turns end at the root.
    """
    role, text = (F.coalesce(column(name), F.lit("")) for name in ("role", "text"))
    said = F.struct(
        # Half of a SHA-256 digest; the length keeps role and text apart.
        F.unhex(F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    rows = turns.where("conv_id is not null").select("conv_id", column("turn").cast("long").alias("turn"), said.alias("said"))
    rows = written(spark, rows.withColumn("one", F.lit(1).cast("long")), "turns")
    placed = totals_before(rows, ["conv_id"], ["turn", "said"], ["one"], SLOT).withColumnRenamed("before_one", "position")
    first, second = _marks(F.col("position"), F.col("said"))
    blocks = placed.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "said"))).alias("own"), F.sum(first).alias("first"), F.sum(second).alias("second")
    )
    blocks = totals_before(written(spark, blocks, "turn-blocks"), ["conv_id"], ["block"], ["first", "second"], SLOT)
    blocks = blocks.select("conv_id", "block", "before_first", "before_second", *[F.get("own", F.lit(i))["said"].alias(t) for i, t in enumerate(TURNS)])
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(rows, "conv_id", "left_anti")
        none = spark.createDataFrame([], blocks.drop("conv_id").schema)
        start = silent.select(
            "conv_id", *[(F.lit(None) if c in TURNS else F.lit(0)).cast(none.schema[c].dataType).alias(c) for c in none.columns]
        )
        blocks = blocks.unionByName(start)
    blocks = written(spark, blocks, "blocks")

    nodes = _rolled_up(spark, blocks, "count(*) as n_convs, min(conv_id) as conv_id")
    nodes = written(spark, nodes.withColumn("saved", (F.col("n_convs") - 1) * F.coalesce(F.col("last.words"), F.lit(0))), "nodes")
    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = written(spark, nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")), "counted-nodes")

    # What lies below a node at the end of a block is added to it; then a second rollup sums up every subtree.
    below = _sums_below_blocks(spark, nodes)
    nodes = nodes.join(below.withColumnRenamed("before", "node"), "node", "left")
    for value in ("saved", "leaves"):
        nodes = nodes.withColumn(value, F.col(value) + F.when(F.col("depth") > 0, F.coalesce(f"below_{value}", F.lit(0))).otherwise(0))
    top = "min_by(struct(conv_id, n_convs, n_children), depth) as top"
    summed = _rolled_up(spark, nodes, f"sum(saved) as saved_words, sum(leaves) as n_leaves, {top}")
    summed = written(spark, summed.select("node", "parent", "depth", "top.*", "n_leaves", "saved_words"), "trie")
    parents = summed.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))

    sizes = [F.when(F.col(t).isNotNull(), 1).otherwise(0) for t in TURNS]
    ended = blocks.select("conv_id", (F.col("block") * BLOCK + sum(sizes)).alias("depth"), *_totals())
    ended = ended.groupBy("conv_id").agg(F.max(F.struct("depth", "first", "second")).alias("end"))
    ends = ended.select(_name(F.col("end.depth"), F.col("end.first"), F.col("end.second")).alias("node"), "conv_id")
    return Trie(summed.join(parents, "parent", "left"), ends)


def _totals() -> list[Column]:
    """Sums of the marks of all turns up to the last one in a row of positional columns."""
    totals = [F.col("before_first"), F.col("before_second")]
    for i, turn in enumerate(TURNS):
        marks = _marks(F.col("block") * BLOCK + i, F.col(turn))
        totals = [total + F.when(F.col(turn).isNotNull(), mark).otherwise(0) for total, mark in zip(totals, marks)]
    return [total.cast("decimal(38,0)").alias(name) for total, name in zip(totals, ("first", "second"))]


def _rolled_up(spark: SparkSession, rows: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` for each beginning of the positional columns, with the names of its node and parent."""
    columns = ", ".join(TURNS)
    grouped = spark.sql(
        f"""select block, before_first, before_second, {columns}, {aggregates}, {BLOCK} - bit_count(grouping_id()) as level
        from {{rows}} group by block, before_first, before_second, rollup({columns})""",
        rows=rows,
    )
    # A rollup past the end of a conversation repeats the row of its last turn; the start of a
    # later block is the end of the one before.
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    grouped = grouped.withColumn("last", last).where("last is not null or (level = 0 and block = 0)")
    depth = (F.col("block") * BLOCK + F.col("level")).cast("long")
    totals = grouped.select("*", depth.alias("depth"), *_totals())
    marks = _marks(F.col("depth") - 1, F.col("last"))
    parent = _name(F.col("depth") - 1, F.col("first") - marks[0], F.col("second") - marks[1])
    return totals.select(
        "*",
        _name(F.col("depth"), F.col("first"), F.col("second")).alias("node"),
        F.when(F.col("depth") > 0, parent).alias("parent"),
        _name(F.col("block") * BLOCK, F.col("before_first"), F.col("before_second")).alias("before"),
    ).drop("level", "first", "second")


def _sums_below_blocks(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """For each node that blocks start from (column before), the sums over everything below it.

    Every pass adds the sums of blocks twice as far below, so their number
    grows with the logarithm of the longest conversation.
    """
    own = nodes.where("depth > 0").groupBy("before").agg(F.sum("saved").alias("below_saved"), F.sum("leaves").alias("below_leaves"))
    ends = nodes.where(f"depth > 0 and depth % {BLOCK} = 0").select(F.col("node").alias("before"), F.col("before").alias("up"))
    sums = written(spark, own.join(ends, "before", "left"), "block-sums")
    while not sums.where("up is not null").isEmpty():
        lower = sums.where("up is not null").groupBy("up").agg(F.sum("below_saved").alias("s"), F.sum("below_leaves").alias("l"))
        higher = sums.select(F.col("before").alias("up"), F.col("up").alias("next"))
        sums = sums.join(lower.withColumnRenamed("up", "before"), "before", "left").join(higher, "up", "left")
        sums = sums.select(
            "before",
            (F.col("below_saved") + F.coalesce("s", F.lit(0))).alias("below_saved"),
            (F.col("below_leaves") + F.coalesce("l", F.lit(0))).alias("below_leaves"),
            F.col("next").alias("up"),
        )
        sums = written(spark, sums, "block-sums")
    return sums.drop("up")
