"""Mixing sources to target weights without sorting documents.

Every document has a fixed hash.  A source takes the documents whose hash lies
below a threshold, so the choice is the same in every run.  The threshold comes
from histograms: sizes are summed by source and hash bucket, the bucket in which
the budget runs out is found, and only that bucket's documents are summed again
by finer buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscreen.llm.tables import WORD, address, addressable, column, free_name, written

#: Hashes have 60 bits; each histogram looks at the next 12.
BITS, LEVELS = 12, 5


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Target size of every source, from rows of ``source`` and ``size``.

    Sources in code point order, NULL last, get ``weights`` in turn.  Together
    they get ``share`` times all sizes.  No target is above ``most`` times its
    source's size; what that leaves over goes to the others by weight.  The
    result has one row per source: rank, source, source_size, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These windows see one row per source, never documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") - 1) % len(weights) + 1)
    ranked = (
        totals.withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("ceiling") / F.col("weight"))
    )
    # Raise one level for all sources at once; a source stops at its ceiling.
    rising = Window.orderBy("full_at", "rank")
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum("ceiling").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    moving = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ranked.withColumn("level", (budget - stopped) / moving)
    final = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(everything)
    target = F.coalesce(F.least("ceiling", final["level"] * F.col("weight")), F.col("ceiling"))
    return level.select("rank", "source", "source_size", target.alias("target"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each document goes into the mix.

    One row per row of ``docs``, which must be ``addressable``: ``at`` (its
    address), ``doc_id``, ``size`` (words; 0 for a NULL text), ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size).  A source misses
    its target by at most half of one document's size.  Rows with the same id
    and text have the same hash and are taken together.
    """
    text = column(text_column).cast("string")
    identity = F.xxhash64(column(id_column), text)
    sizes = written(
        spark,
        docs.select(
            address(docs).alias("at"),
            column(id_column).alias("doc_id"),
            column(source_column).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(identity, 64 - BITS * LEVELS).alias("hash"),
        ),
        "document-sizes",
    )
    targets = written(spark, source_targets(sizes, weights, share, most), "source-targets")
    # Copies that every document of a source gets, and the words still wanted after them.
    every = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = targets.withColumn("every", every).withColumn(
        "rest", F.col("target") - F.col("every") * F.col("source_size")
    )
    named = budgets.withColumnRenamed("source", "name")
    placed = sizes.join(named, F.col("source").eqNullSafe(F.col("name")))
    thresholds = _thresholds(spark, placed.select("rank", "hash", "size", F.col("rest").alias("budget")))
    copies = F.col("every") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return (
        placed.join(thresholds, "rank", "left")
        .withColumn("copies", copies.cast("int"))
        .select("at", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _thresholds(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Per rank the hash below which the sizes add up closest to the budget."""
    found = None
    for level in range(LEVELS):
        width = BITS * (LEVELS - 1 - level)
        rows = rows.withColumn("bucket", F.shiftright("hash", width))
        sums = rows.groupBy("rank", "bucket").agg(F.sum("size").alias("own"), F.first("budget").alias("budget"))
        # At most 2^BITS buckets per source are left in each window.
        so_far = F.sum("own").over(Window.partitionBy("rank").orderBy("bucket"))
        crossing = (
            sums.withColumn("so_far", so_far)
            .where(F.col("so_far") > F.col("budget"))
            .groupBy("rank")
            .agg(F.min(F.struct("bucket", "own", "so_far", "budget")).alias("at"))
            .select("rank", "at.*")
            .withColumn("left", F.col("budget") - (F.col("so_far") - F.col("own")))
        )
        found = written(spark, crossing.select("rank", "bucket", "own", "left"), f"boundary-{level}")
        if level < LEVELS - 1:
            rows = rows.drop("budget").join(found.drop("own"), ["rank", "bucket"]).withColumnRenamed("left", "budget")
            rows = written(spark, rows.select("rank", "hash", "size", "budget"), f"boundary-rows-{level}")
    nearer = F.col("own") - F.col("left") < F.col("left")
    return found.select("rank", (F.col("bucket") + F.when(nearer, 1).otherwise(0)).alias("threshold"))


def mixed(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as ``mix_sources`` takes it."""
    docs = addressable(spark, docs)
    taken = mix_sources(spark, docs, **options).where("copies > 0")
    at = free_name(docs.columns, "at")
    taken = taken.select(F.col("at.file").alias("taken_file"), F.col("at.row").alias("taken_row"), "copies")
    placed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias("doc"), address(docs).alias(at))
    same = (placed[at]["file"] == taken["taken_file"]) & (placed[at]["row"] == taken["taken_row"])
    repeated = placed.join(taken, same).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return repeated.select("doc.*")
