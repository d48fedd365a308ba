"""Exact de-duplication by naming blocks with integers.

Texts are cut into blocks of a fixed size.  The distinct blocks are sorted and
numbered, so equal numbers mean equal contents.  Adjacent numbers of a text are
then paired, the distinct pairs sorted and numbered in turn, until one number is
left for each text.  Two texts have the same number, after the same count of
levels, exactly when they are equal: no hash decides.

A 64-bit digest only deals blocks out to tasks.  Blocks that share a digest are
told apart by their contents.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.tables import address, addressable, column, keep_rows, written


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; NULL becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_identities(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4096,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of ``docs``: which texts are equal, ignoring the case of A-Z.

    Columns: ``at`` (address of the row, see ``tables.address``), ``doc_id``,
    ``text_sha256`` (of the normalised text), ``keep_id`` (largest id among
    equal texts), ``group_size`` and ``kept``.  A NULL text equals an empty one.
    NULL ids sort below all others.  When rows of a group share the largest id,
    one of them is kept: the last by address.  ``docs`` must be ``addressable``.
    """
    texts = docs.select(
        address(docs).alias("at"),
        column(id_column).alias("doc_id"),
        ascii_lower(column(text_column).cast("string")).cast("binary").alias("content"),
    )

    def blocks_of(frame: DataFrame) -> DataFrame:
        last = F.floor((F.greatest(F.octet_length("content"), F.lit(1)) - 1) / block_bytes).cast("int")
        spread = frame.select("*", F.explode(F.sequence(F.lit(0), last)).alias("position"))
        return spread.withColumn(
            "block", F.substring(F.col("content"), F.col("position") * block_bytes + 1, F.lit(block_bytes))
        ).withColumn("digest", digest(F.col("block")))

    # Equal blocks merge before and after the shuffle; a set has more than one member only if digests collide.
    contents = (
        blocks_of(texts.select("content"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("block")).alias("blocks"))
        .select("digest", (F.size("blocks") > 1).alias("shared"), F.posexplode("blocks").alias("rank", "block"))
        .sortWithinPartitions("digest", "rank")
        .select(
            "digest", F.when(F.col("shared"), F.col("block")).alias("block"), F.monotonically_increasing_id().alias("name")
        )
    )
    names = written(spark, contents, "block-names")
    # As a table of its own it has a known size, and while that is small the blocks need not be shuffled to meet it.
    shared = written(
        spark,
        names.where(F.col("block").isNotNull()).select("digest").distinct().withColumn("shared", F.lit(True)),
        "shared-digests",
    )

    numbered = texts.withColumn("id", F.monotonically_increasing_id()).withColumn(
        "text_sha256", F.sha2("content", 256)
    )
    first = F.col("position") == 0
    blocks = written(
        spark,
        blocks_of(numbered)
        .join(shared, "digest", "left")
        .select(
            "id",
            "position",
            "digest",
            F.when(F.col("shared"), F.col("block")).alias("block"),
            F.when(first, F.col("at")).alias("at"),
            F.when(first, F.col("doc_id")).alias("doc_id"),
            F.when(first, F.unhex("text_sha256")).alias("sha256"),
        ),
        "text-blocks",
    )
    rows = blocks.select("id", "position", "digest", "block").join(
        names.withColumnsRenamed({"digest": "named_digest", "block": "named_block"}),
        (F.col("digest") == F.col("named_digest")) & F.col("block").eqNullSafe(F.col("named_block")),
    )
    identities = _name_pairs(spark, rows.select("id", "position", "name"))

    whole = blocks.where(F.col("position") == 0).select("id", "at", "doc_id", "sha256").join(identities, "id")
    groups = whole.groupBy("levels", "name").agg(
        F.max(F.struct("doc_id", "at")).alias("best"), F.count("*").alias("group_size")
    )
    return whole.join(groups, ["levels", "name"]).select(
        "at",
        "doc_id",
        F.lower(F.hex("sha256")).alias("text_sha256"),
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("at") == F.col("best.at")).alias("kept"),
    )


def _name_pairs(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Name adjacent pairs until each id has one name; returns id, levels, name.

    The number of levels is the logarithm of the longest text's block count.
    """
    done, level = None, 0
    while True:
        rows = written(spark, rows, f"names-{level}")
        pairs = rows.groupBy("id", F.shiftright("position", 1).alias("position")).agg(
            F.max(F.when(F.col("position") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("position") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            F.max("position").alias("last"),
        )
        unfinished = rows.where("position > 0").select("id").distinct()
        ended = rows.join(unfinished, "id", "left_anti").select("id", F.lit(level).alias("levels"), "name")
        done = ended if done is None else done.unionByName(ended)
        if unfinished.isEmpty():
            return done
        pairs = pairs.drop("last").join(unfinished, "id", "left_semi")
        names = written(
            spark,
            pairs.select("left", "right")
            .distinct()
            .sortWithinPartitions("left", "right")
            .withColumn("name", F.monotonically_increasing_id()),
            f"pair-names-{level}",
        )
        rows = pairs.join(names, ["left", "right"]).select("id", "position", "name")
        level += 1


def drop_copies(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without exact copies: of equal texts the row with the largest id stays."""
    docs = addressable(spark, docs)
    return keep_rows(docs, text_identities(spark, docs, id_column, text_column).where("kept"))
