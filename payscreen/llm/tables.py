"""Tables the corpus operators share: written intermediate results and addresses of rows."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.session import new_work_dir

#: A word of a text: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back.

    This cuts the lineage with files every executor can reach, so a lost
    executor costs at most the tasks that were running on it.
    """
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def column(name: str) -> Column:
    """The column of exactly this name, even when it holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column in ``taken`` has that name."""
    lowered = {name.lower() for name in taken}
    while wanted.lower() in lowered:
        wanted += "_"
    return wanted


def addressable(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` itself when it is a plain scan of files, else a written copy that is one."""
    try:
        docs.select(docs.metadataColumn("_metadata").getField("row_index")).schema
        return docs
    except AnalysisException:
        return written(spark, docs, "rows")


def address(docs: DataFrame) -> Column:
    """File and position of each row of an ``addressable`` table.

    Unlike ids that are handed out while a query runs, addresses are the
    same in every scan, so a decision about a row can find that row again.
    """
    place = docs.metadataColumn("_metadata")
    return F.struct(place.getField("file_path").alias("file"), place.getField("row_index").alias("row"))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose address is in column ``at`` of ``kept``, with the columns of ``docs``."""
    at = free_name(docs.columns, "at")
    placed = docs.select("*", address(docs).alias(at))
    wanted = kept.select(F.col("at.file").alias("kept_file"), F.col("at.row").alias("kept_row"))
    same = (placed[at]["file"] == wanted["kept_file"]) & (placed[at]["row"] == wanted["kept_row"])
    return placed.join(wanted, same, "left_semi").drop(at)


def joined_digests(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key`` the SHA-256 digest (column sha256) of its ``value``s in ascending order, joined by commas.

    The sorted rows stream through the digest, so a key may have more of them than fit in memory.
    """
    kind = rows.schema[key].dataType.simpleString()

    def digest(frames):
        current, state = None, None
        for frame in frames:
            names, texts, done = frame[key].to_list(), frame[value].astype(str).to_list(), []
            edges = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for start, end in zip(edges, edges[1:] if names else []):
                text = ",".join(texts[start:end]).encode()
                if state is not None and names[start] == current:
                    state.update(b"," + text)
                    continue
                if state is not None:
                    done.append((current, state.hexdigest()))
                current, state = names[start], hashlib.sha256(text)
            yield pd.DataFrame(done, columns=[key, "sha256"])
        if state is not None:
            yield pd.DataFrame({key: [current], "sha256": [state.hexdigest()]})

    ordered = rows.select(key, value).repartition(key).sortWithinPartitions(key, value)
    return ordered.mapInPandas(digest, f"{key} {kind}, sha256 string")
