"""Passages that also occur in an earlier document.

A window is a fixed number of consecutive units (words or bytes) of one document.
Of the short sequences inside a window, the one with the smallest hash is its
anchor (winnowing), so equal windows have equal anchors.  The search seeds on
anchors and extends them:

1. Anchors that occur in two documents or more are marked in a bitmap of fixed
   size.  Others cannot be part of a repeat.
2. Each marked anchor is extended to both sides by every window around it, and
   documents are joined on these.  A window is repeated if a document with a
   smaller id has it too.
3. Repeated windows that overlap or touch form the maximal repeats, and their
   units are removed from the text.

Documents travel in blocks of neighbouring rows.  A block sends each window once,
with the smallest id it has there, so a passage that fills the corpus costs one
entry per block and not one per copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.tables import address, column, written
from payscreen.session import ship_package

#: Stands for a missing id.
NO_ID = -(2**63)

#: The bitmap of anchors has 2^28 bits (32 MB) at any size of the corpus, sent around in parts of 2^20.
SLOT_BITS, PART_BITS = 28, 20
#: Rows of a file that form one block, and units of a document looked at together.
BLOCK, SEGMENT = 512, 1 << 21
#: Entries of a bucket, on average.
BUCKET = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_units(text: str) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and their hashes."""
    words = text.encode("utf-8", "replace").split()  # bytes: splits at ASCII white space only
    return words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def byte_units(text: str) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of a text and a random number for each."""
    units = text.encode("utf-8", "replace")
    return units, byte_numbers(units)


def byte_numbers(units: bytes) -> np.ndarray:
    return _BYTE_NUMBERS[np.frombuffer(units, np.uint8)]


_BYTE_NUMBERS = np.random.default_rng(42).integers(1, 1 << 63, 256, dtype=np.uint64)


def rolled(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values."""
    count = len(values) - length + 1
    total, done, run, factor = np.zeros(count, np.uint64), 0, values, np.full(1, _FACTOR)
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            total = total * factor + run[done : done + count]
            done += 1 << bit
        run = run[: -(1 << bit)] * factor + run[1 << bit :]
        factor = factor * factor
    return total ^ total >> np.uint64(31)


def sliding_least(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each run of ``length`` consecutive values."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


@dataclass(frozen=True)
class Search:
    """What is searched for: windows of ``window`` units, seeded on anchors of ``anchor`` units."""

    units: Callable[[str], tuple]
    window: int
    anchor: int

    def windows(self, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Start of each segment of a document, hashes of the windows that begin there, and their anchors."""
        for start in range(0, len(numbers) - self.window + 1, SEGMENT):
            part = numbers[start : start + SEGMENT + self.window - 1]
            yield start, rolled(part, self.window), sliding_least(self.grams(part), self.window - self.anchor + 1)

    def anchors(self, numbers: np.ndarray) -> Iterator[np.ndarray]:
        """The anchors of each segment of a document, in order, without repeats of neighbours."""
        for start in range(0, len(numbers) - self.window + 1, SEGMENT):
            grams = self.grams(numbers[start : start + SEGMENT + self.window - 1])
            least = sliding_least(grams, self.window - self.anchor + 1)
            yield least[np.r_[True, least[1:] != least[:-1]]]

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """Hashes of the sequences that may be anchors, spread so that the smallest one is a random choice."""
        return rolled(numbers, self.anchor) * _FACTOR


def slots(anchors: np.ndarray) -> np.ndarray:
    # The smallest hashes share their leading bits, so the slot comes from the mixed lower ones.
    return ((anchors * _FACTOR) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)


def blocks_of(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id and text of each row and the block it is in; NULL texts are empty."""
    at = address(docs)
    return docs.select(
        at["file"].alias("file"),
        F.floor(at["row"] / BLOCK).alias("block"),
        # In pandas one NULL would turn all ids into floating-point numbers.
        F.coalesce(column(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text"),
    )


def common_anchors(search: Search, blocks: DataFrame) -> tuple[np.ndarray, int]:
    """Bitmap of the slots whose anchors occur in two documents or more, and the number of anchors in all."""

    def seen(frames):
        for frame in frames:
            found = [np.zeros(0, np.uint32)]
            for text in frame["text"][frame["id"] != NO_ID]:
                parts = [np.unique(slots(anchors)) for anchors in search.anchors(search.units(text)[1])]
                found += parts if len(parts) < 2 else [np.unique(np.concatenate(parts))]
            slot, times = np.unique(np.concatenate(found), return_counts=True)
            part = slot >> PART_BITS
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(slot) else []
            for a, b in zip(edges[:-1], edges[1:]):
                often = times[a:b] > 1
                yield pd.DataFrame(
                    {
                        "part": [int(part[a])],
                        "n": [int(times[a:b].sum())],
                        "once": [slot[a:b][~often].tobytes()],
                        "often": [slot[a:b][often].tobytes()],
                    }
                )

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        times, n, part = np.zeros(1 << PART_BITS, np.uint8), 0, 0
        for frame in frames:
            for part, more, once, often in zip(frame["part"], frame["n"], frame["once"], frame["often"]):
                n += more
                for packed, by in ((once, 1), (often, 2)):
                    at = np.frombuffer(packed, np.uint32) & np.uint32((1 << PART_BITS) - 1)
                    times[at] = np.minimum(times[at] + by, 2)
        yield pd.DataFrame({"part": [int(part)], "n": [n], "bits": [np.packbits(times > 1).tobytes()]})

    spread = blocks.select("id", "text").mapInPandas(seen, "part int, n long, once binary, often binary")
    bitmap, total = np.zeros(1 << SLOT_BITS - 3, np.uint8), 0
    size = 1 << PART_BITS - 3
    for row in spread.groupBy("part").applyInPandas(mark, "part int, n long, bits binary").toLocalIterator():
        bitmap[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
        total += row["n"]
    return bitmap, total


def is_common(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    slot = slots(anchors)
    return bitmap[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1


def candidates(search: Search, bitmap: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and anchor of the windows of a document whose anchors are common."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for start, windows, anchors in search.windows(numbers):
        at = np.flatnonzero(is_common(bitmap, anchors))
        found.append((at + start, windows[at], anchors[at]))
    return tuple(map(np.concatenate, zip(*found))) if len(found) != 2 else found[1]


def least_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash and the smallest id it comes with."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    first = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.zeros(0, bool)
    return hashes[first], ids[first]


def repeated_windows(search: Search, blocks: DataFrame, held: Broadcast, anchors: int) -> DataFrame:
    """For each block the hashes of windows that a smaller id outside the block also has; rows of file, block, hashes."""
    buckets = 1 + anchors * search.window // (4 * BUCKET)

    def extend(frames):
        for frame in frames:
            for (file, block), rows in frame[frame["id"] != NO_ID].groupby(["file", "block"], sort=False):
                found, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for doc, text in zip(rows["id"], rows["text"]):
                    found.append(np.unique(candidates(search, held.value, search.units(text)[1])[1]))
                    ids.append(np.full(len(found[-1]), int(doc)))
                hashes, least = least_ids(np.concatenate(found), np.concatenate(ids))
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                hashes, least, bucket = hashes[order], least[order], bucket[order]
                edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else []
                parts = list(zip(edges[:-1], edges[1:]))
                yield pd.DataFrame(
                    {
                        "bucket": [int(bucket[a]) for a, _ in parts],
                        "file": file,
                        "block": block,
                        "hashes": [hashes[a:b].tobytes() for a, b in parts],
                        "ids": [least[a:b].tobytes() for a, b in parts],
                    }
                )

    def unpacked(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        hashes = [np.frombuffer(packed, np.uint64) for packed in frame["hashes"]]
        return least_ids(np.concatenate(hashes), np.concatenate([np.frombuffer(packed, np.int64) for packed in frame["ids"]]))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        every, least = unpacked(frame)
        late = []
        # A block may come in parts, of which none may count as outside.
        for (file, block), parts in frame.groupby(["file", "block"], sort=False):
            hashes, own = unpacked(parts)
            late.append((file, block, hashes[least[np.searchsorted(every, hashes)] < own].tobytes()))
        return pd.DataFrame(late, columns=["file", "block", "hashes"])

    extended = blocks.mapInPandas(extend, "bucket long, file string, block long, hashes binary, ids binary")
    return extended.groupBy("bucket").applyInPandas(join, "file string, block long, hashes binary")


def covered(starts: np.ndarray, window: int, count: int) -> np.ndarray:
    """Which of ``count`` units lie in a window that begins at one of ``starts``."""
    edges = np.zeros(count + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def runs(flags: np.ndarray) -> int:
    """Number of maximal runs of set flags."""
    return int(flags[:1].sum() + (flags[1:] & ~flags[:-1]).sum())


#: What is left of a document: n_spans counts maximal removed runs, kept holds the units left as UTF-8.
REST = "doc_id long, n_units long, n_removed long, n_spans long, kept binary"
REST_COLUMNS = ["doc_id", "n_units", "n_removed", "n_spans", "kept"]


def remove_repeats(search: Search, blocks: DataFrame, held: Broadcast, repeated: DataFrame) -> DataFrame:
    """Every row's words without its repeats, joined by one space; columns as in ``REST``."""

    def remove(own: pd.DataFrame, late: pd.DataFrame) -> pd.DataFrame:
        late = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(h, np.uint64) for h in late["hashes"]]]))
        # A window is repeated if it is in ``late`` or a smaller id of this block has it.  Equal ids don't count.
        texts = [search.units(text) for text in own["text"]]
        windows = [candidates(search, held.value, numbers)[:2] for _, numbers in texts]
        sizes = [len(starts) for starts, _ in windows]
        ids, rank = np.unique(own["id"], return_inverse=True)
        rank = rank + (ids[0] != NO_ID)  # 0: no id
        owner, (distinct, which) = np.repeat(rank, sizes), np.unique(np.concatenate([w for _, w in windows]), return_inverse=True)
        least = np.full(len(distinct), len(own) + 1)
        np.minimum.at(least, which[owner > 0], owner[owner > 0])
        least[np.isin(distinct, late, assume_unique=True)] = 0
        gone, at, out = (owner > 0) & (least[which] < owner), 0, []
        for doc, (units, numbers), (starts, _) in zip(own["id"], texts, windows):
            cut = covered(starts[gone[at : at + len(starts)]], search.window, len(numbers))
            at += len(starts)
            kept = b" ".join([unit for unit, drop in zip(units, cut.tolist()) if not drop])
            out.append((doc, len(numbers), int(cut.sum()), runs(cut), kept))
        return pd.DataFrame(out, columns=REST_COLUMNS)

    key = ["file", "block"]
    rest = blocks.groupBy(key).cogroup(repeated.groupBy(key)).applyInPandas(remove, REST)
    return rest.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def drop_repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    anchor: int = 5,
) -> DataFrame:
    """Texts without word passages that a document with a smaller id also has.

    Every window of ``window`` words that also starts in a document with a
    smaller id is removed.  Documents with equal ids leave each other alone, and
    those without an id neither lose anything nor count as earlier.  Columns as
    in ``REST``; ``docs`` must be ``addressable`` and have integer ids.
    """
    ship_package(spark)
    search = Search(word_units, window, anchor)
    blocks = blocks_of(docs, id_column, text_column)
    bitmap, anchors = common_anchors(search, blocks)
    held = spark.sparkContext.broadcast(bitmap)
    repeated = written(spark, repeated_windows(search, blocks, held, anchors), "repeated-windows")
    return remove_repeats(search, blocks, held, repeated)
