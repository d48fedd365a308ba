"""Repeated byte strings by the Burrows-Wheeler transform of a collection.

Texts are cut where their anchors change (see ``passages``).  All places where a
50-byte string occurs have the same anchor at the same distance, so the pieces around
equal anchors meet in one collection of short strings, laid out with their anchors
below each other.

The transform of the collection is built column by column, from the last to the
first.  Every round puts one more byte in front of each string's suffix.  Its bytes,
in the order of the suffixes so far, are the round's column of the transform: sorted
by byte alone, they give the order of the longer suffixes.  The prefix that two new
neighbours share is one byte longer than the least one between their old places.
Suffixes that share 50 bytes or more are the repeats.

Only suffixes that begin in the same column are compared (a positional transform).
Equal windows always do, and a round costs one pass over the strings, however many
columns came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.passages import (
    NO_ID,
    REST,
    REST_COLUMNS,
    SEGMENT,
    Search,
    blocks_of,
    byte_units,
    common_anchors,
    covered,
    is_common,
    least_ids,
    runs,
)
from payscreen.llm.tables import written
from payscreen.session import ship_package

#: Strings in one collection, on average.
COLLECTION = 100_000


def sorted_columns(
    text: np.ndarray, ends: np.ndarray, sizes: np.ndarray, fronts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each column, from the last to the first, with the order of the suffixes that begin there.

    String i is ``text[ends[i] - sizes[i] : ends[i]]``, its byte ``fronts[i]`` is in
    column 0, and no string is longer than 254.  With each column come the strings in
    the order of their suffixes and the length of the prefix each suffix shares with
    the one before.  Strings that have no byte in the column come first and share nothing.
    """
    order, shared = np.arange(len(ends)), np.zeros(len(ends), np.uint8)
    begins = ends - sizes + fronts
    for at in range(int((sizes - fronts).max(initial=0)) - 1, -int(fronts.max(initial=0)) - 1, -1):
        inside = (fronts + at >= 0) & (fronts + at < sizes)
        # Bytes are one higher here, so that 0 stands for no byte.
        front = np.where(inside, text[np.where(inside, begins + at, 0)].astype(np.uint16) + 1, 0).astype(np.uint16)
        column = front[order]
        moved = np.argsort(column, kind="stable")
        column = column[moved]
        same = np.flatnonzero((column[1:] == column[:-1]) & (column[1:] > 0)) + 1
        longer = np.zeros(len(ends), np.uint8)
        longer[same] = least_between(shared, moved[same - 1] + 1, moved[same]) + 1
        order, shared = order[moved], longer
        yield at, order, shared


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first : last + 1]`` for each pair of positions."""
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1  # two runs of 2^level values cover the range
    out, run = np.zeros(len(first), values.dtype), values
    for power in range(int(level.max(initial=-1)) + 1):
        at = np.flatnonzero(level == power)
        out[at] = np.minimum(run[first[at]], run[last[at] - (1 << power) + 1])
        run = np.minimum(run[: -(1 << power)], run[1 << power :]) if len(run) > 1 << power else run
    return out


def window_groups(text: np.ndarray, ends: np.ndarray, sizes: np.ndarray, fronts: np.ndarray, window: int) -> np.ndarray:
    """A number for each window of each string, equal for equal windows in one column; strings and windows in order."""
    per = sizes - window + 1
    first = np.cumsum(per) - per + fronts
    out, used = np.zeros(per.sum(), np.int64), 0
    for at, order, shared in sorted_columns(text, ends, sizes, fronts):
        group = np.cumsum(shared < window) + used
        begins = fronts[order] + at
        whole = (begins >= 0) & (begins < per[order])
        out[first[order[whole]] + at] = group[whole]
        used = group[-1]
    return out


def first_least(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of each run of ``length`` consecutive values and where it is; the first one of equals."""
    place, width = np.arange(len(values), dtype=np.int32), 1
    while width < length:
        step = min(width, length - width)
        place = np.where(values[step:] < values[:-step], place[step:], place[:-step])
        values = np.minimum(values[step:], values[:-step])
        width += step
    return values, place


def pieces(search: Search, bitmap: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, begin, end and number of bytes in front of the anchor of each piece of a text with a common anchor."""
    for start in range(0, len(numbers) - search.window + 1, SEGMENT):
        grams = search.grams(numbers[start : start + SEGMENT + search.window - 1])
        anchors, place = first_least(grams, search.window - search.anchor + 1)
        edges = np.flatnonzero(np.r_[True, place[1:] != place[:-1], True])
        common = is_common(bitmap, anchors[edges[:-1]])
        first, last = edges[:-1][common], edges[1:][common] - 1
        yield anchors[first], first + start, last + start + search.window, place[first] - first


def repeated_strings(search: Search, blocks: DataFrame, held: Broadcast, anchors: int) -> DataFrame:
    """For each block the pieces with windows that a smaller id than the piece's smallest one in the block also has.

    Columns: file, block, the digests of the pieces and, for each, its repeated windows as bits.
    """
    buckets = 1 + anchors // (4 * COLLECTION)

    def cut(frames):
        pack = zstandard.ZstdCompressor(level=1).compress
        for frame in frames:
            for (file, block), rows in frame[frame["id"] != NO_ID].groupby(["file", "block"], sort=False):
                found: dict[int, dict[tuple[bytes, int], int]] = {}
                for doc, text in sorted(zip(rows["id"], rows["text"]), reverse=True, key=lambda r: r[0]):
                    units, numbers = search.units(text)
                    for own, begins, ends, fronts in pieces(search, held.value, numbers):
                        bucket = (own >> np.uint64(7)) % np.uint64(buckets)
                        for b, i, j, front in zip(bucket.tolist(), begins.tolist(), ends.tolist(), fronts.tolist()):
                            found.setdefault(b, {})[units[i:j], front] = doc  # the smallest id comes last
                yield pd.DataFrame(
                    {
                        "bucket": list(found),
                        "file": file,
                        "block": block,
                        "strings": [pack(b"".join(string for string, _ in own)) for own in found.values()],
                        "sizes": [bytes(len(string) for string, _ in own) for own in found.values()],
                        "fronts": [bytes(front for _, front in own) for own in found.values()],
                        "ids": [np.fromiter(own.values(), np.int64, len(own)).tobytes() for own in found.values()],
                    }
                )

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        known: dict[tuple[bytes, int], int] = {}
        which, unpack = [], zstandard.ZstdDecompressor().decompress
        for packed, sizes, fronts in zip(frame["strings"], frame["sizes"], frame["fronts"]):
            strings, at, numbers = unpack(packed), 0, []
            for size, front in zip(sizes, fronts):
                numbers.append(known.setdefault((strings[at : at + size], front), len(known)))
                at += size
            which.append(np.array(numbers, np.int64))
        frame = frame[["file", "block"]].assign(which=which, ids=[np.frombuffer(own, np.int64) for own in frame["ids"]])
        sizes, fronts = np.array([(len(string), front) for string, front in known], np.int64).T
        text = np.frombuffer(b"".join(string for string, _ in known), np.uint8)
        group = window_groups(text, np.cumsum(sizes), sizes, fronts, search.window)
        per = sizes - search.window + 1
        offset = np.cumsum(per) - per
        _, own = least_ids(np.concatenate(which), np.concatenate(frame["ids"].tolist()))
        least = np.full(group.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, np.repeat(own, per))
        least, digests = least[group], np.fromiter((xxhash.xxh64_intdigest(s) for s, _ in known), np.uint64, len(known))
        late = []
        # A block may come in parts, of which none may count as outside.
        for (file, block), parts in frame.groupby(["file", "block"], sort=False):
            strings, ids = least_ids(np.concatenate(parts["which"].tolist()), np.concatenate(parts["ids"].tolist()))
            many = per[strings]
            begin = np.cumsum(many) - many
            place = np.arange(many.sum()) - np.repeat(begin, many)
            later = least[place + np.repeat(offset[strings], many)] < np.repeat(ids, many)
            bits = np.bitwise_or.reduceat(later.astype(np.uint64) << place.astype(np.uint64), begin)
            late.append((file, block, digests[strings[bits > 0]].tobytes(), bits[bits > 0].tobytes()))
        return pd.DataFrame(late, columns=["file", "block", "digests", "bits"])

    schema = "bucket long, file string, block long, strings binary, sizes binary, fronts binary, ids binary"
    cut_up = blocks.mapInPandas(cut, schema)
    return cut_up.groupBy("bucket").applyInPandas(join, "file string, block long, digests binary, bits binary")


def remove_strings(search: Search, blocks: DataFrame, held: Broadcast, repeated: DataFrame) -> DataFrame:
    """Every row's bytes without its repeats; columns as in ``passages.REST``."""

    def remove(own: pd.DataFrame, late: pd.DataFrame) -> pd.DataFrame:
        known = dict(
            zip(
                np.frombuffer(b"".join(late["digests"]), np.uint64).tolist(),
                np.frombuffer(b"".join(late["bits"]), np.uint64).tolist(),
            )
        )
        texts, least = [], {}
        for doc, text in zip(own["id"], own["text"]):
            units, numbers = search.units(text)
            begins, digests, sizes = [], [], []
            for _, first, last, _ in pieces(search, held.value, numbers) if doc != NO_ID else ():
                begins += first.tolist()
                sizes += (last - first).tolist()
                digests += [xxhash.xxh64_intdigest(units[i:j]) for i, j in zip(first.tolist(), last.tolist())]
            for digest in digests:
                if least.setdefault(digest, doc) > doc:
                    least[digest] = doc
            texts.append((doc, units, begins, sizes, digests))
        out, places = [], np.arange(search.window - search.anchor + 1, dtype=np.uint64)
        for doc, units, begins, sizes, digests in texts:
            # The whole piece goes if a smaller id of this block has it.
            bits = [
                (1 << size - search.window + 1) - 1 if least[digest] < doc else known.get(digest, 0)
                for digest, size in zip(digests, sizes)
            ]
            if not any(bits):
                out.append((doc, len(units), 0, 0, units))
                continue
            piece, place = np.nonzero(np.array(bits, np.uint64)[:, None] >> places & np.uint64(1))
            gone = covered(np.array(begins)[piece] + place, search.window, len(units))
            out.append((doc, len(units), int(gone.sum()), runs(gone), np.frombuffer(units, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=REST_COLUMNS)

    key = ["file", "block"]
    rest = blocks.groupBy(key).cogroup(repeated.groupBy(key)).applyInPandas(remove, REST)
    return rest.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def drop_repeated_bytes(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 50,
    anchor: int = 24,
) -> DataFrame:
    """Texts, as UTF-8, without byte strings that a document with a smaller id also has.

    Every byte in a string of ``window`` bytes that also starts in a document with
    a smaller id is removed.  Documents with equal ids leave each other alone, and
    those without an id neither lose anything nor count as earlier.  Columns as in
    ``passages.REST``; ``docs`` must be ``addressable`` and have integer ids.
    """
    ship_package(spark)
    search = Search(byte_units, window, anchor)
    blocks = blocks_of(docs, id_column, text_column)
    bitmap, anchors = common_anchors(search, blocks)
    held = spark.sparkContext.broadcast(bitmap)
    repeated = written(spark, repeated_strings(search, blocks, held, anchors), "repeated-strings")
    return remove_strings(search, blocks, held, repeated)
