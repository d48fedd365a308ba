"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from payscreen.llm import code_search, exact_dedup, near_dedup, passages, suffixes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x20\x09-\x0d]+")


def check_identities(found, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    got = found.drop("at").collect()
    assert len(got) == len(rows)
    by_digest = defaultdict(list)
    for row in got:
        by_digest[row["text_sha256"]].append(row)
    for text, ids in groups.items():
        own = by_digest.pop(hashlib.sha256(text.encode()).hexdigest())
        best = max((i for i in ids if i is not None), default=None)
        assert sorted(map(str, ids)) == sorted(str(r["doc_id"]) for r in own)
        assert {(r["keep_id"], r["group_size"]) for r in own} == {(best, len(ids))}
        assert [r["doc_id"] for r in own if r["kept"]] == [best]
    assert not by_digest


def test_exact_copies(spark, make_docs, odd_rows):
    check_identities(exact_dedup.text_identities(spark, make_docs(odd_rows), block_bytes=64), odd_rows)


def test_blocks_with_equal_digests_are_told_apart(spark, make_docs, odd_rows):
    rows = odd_rows[:90]
    found = exact_dedup.text_identities(
        spark, make_docs(rows), block_bytes=64, digest=lambda block: F.pmod(F.xxhash64(block), F.lit(3))
    )
    check_identities(found, rows)


def test_dropping_copies_keeps_columns_and_one_row_each(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.schema == docs.schema
    assert kept.count() == len({(text or "").translate(LOWER) for _, text, *_ in odd_rows})
    assert exact_dedup.drop_copies(spark, docs.limit(0)).count() == 0


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies(spark, make_docs, odd_rows):
    rows = odd_rows + [(500 + i, "one two three four five " * 4 + "x" * i, "en", "s") for i in range(5)]
    found = near_dedup.near_copies(spark, make_docs(rows)).collect()
    prints = {text: plain_fingerprint(text) for _, text, *_ in rows}
    assert sorted(prints[text] for _, text, *_ in rows) == sorted(r["fingerprint"] % 2**64 for r in found)
    group = {p: {p} for p in prints.values()}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    smallest = {}
    for doc_id, text, *_ in rows:
        for p in group[prints[text]] if doc_id is not None else ():
            smallest[p] = min(smallest.get(p, doc_id), doc_id)
    assert all(r["component_id"] == smallest.get(r["fingerprint"] % 2**64) for r in found)
    assert sum(r["kept"] for r in found) == len({id(g) for g in group.values()})


def test_vantage_tree_misses_no_link():
    draw = np.random.default_rng(3)
    points = draw.integers(0, 2**64, 4000, dtype=np.uint64)
    ball = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 14, (1500, 4)).astype(np.uint64), axis=1)
    points = np.unique(np.concatenate([points, points[:900] ^ np.uint64(9), points[0] ^ ball]))
    tree = near_dedup.VantageTree(points[::4], 60, 2)
    dealt = [shard for _, part in tree.deal(points) for shard in [part]]
    edges = [e for part in dealt for e in near_dedup.links(part, 2)]

    def components(a, b):
        label = np.arange(len(points))
        while True:
            new = label.copy()
            np.minimum.at(new, a, label[b])
            np.minimum.at(new, b, label[a])
            if (new == label).all():
                return label
            label = new

    expected = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    got = [np.searchsorted(points, np.concatenate([e[i] for e in edges])) for i in (0, 1)]
    assert (components(*got) == components(*expected)).all()


def test_connected_finds_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200), (200, 150), (7, 7), (7, 8)]
    found = near_dedup.connected(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 0 for i in range(1, 41)}, 150: 100, 200: 100}


def with_large_ids(rows):
    """Two more copies under ids that floating-point numbers cannot tell apart."""
    return rows + [(2**60 + 2, rows[60][1]), (2**60 + 1, rows[60][1] + " once more")]


def remove_by_force(rows, window, split, join):
    first = {}
    units = [split(text or "") for _, text, *_ in rows]
    for (doc_id, *_), own in zip(rows, units):
        for i in range(len(own) - window + 1) if doc_id is not None else ():
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, *_), own in zip(rows, units):
        gone = set()
        for i in range(len(own) - window + 1) if doc_id is not None else ():
            if first[tuple(own[i : i + window])] < doc_id:
                gone |= set(range(i, i + window))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((doc_id, len(own), len(gone), spans, join([u for i, u in enumerate(own) if i not in gone])))
    return sorted(out, key=str)


@pytest.fixture
def small_batches(spark):
    """Rows reach Python in batches that part the blocks."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeated_word_passages(spark, make_docs, odd_rows, monkeypatch, small_batches):
    monkeypatch.setattr(passages, "BUCKET", 500)
    rows = with_large_ids(odd_rows)
    found = passages.drop_repeated_passages(spark, make_docs(rows)).collect()
    expected = remove_by_force(rows, 13, WORD.findall, lambda kept: " ".join(kept).encode())
    assert sorted((tuple(r[:4]) + (bytes(r["kept"]),) for r in found), key=str) == expected
    assert sum(r["n_removed"] for r in found) > 500


def test_columns_equal_sorting_all_suffixes():
    draw = np.random.default_rng(1)
    strings = [bytes(draw.integers(97, 100, draw.integers(6, 30)).tolist()) for _ in range(300)] + [b"ababababab", b"\xff" * 9] * 3
    sizes, fronts = np.array([len(s) for s in strings]), draw.integers(0, 6, len(strings))
    text, ends = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes)
    columns = 0
    for at, order, shared in suffixes.sorted_columns(text, ends, sizes, fronts):
        begun = [s[front + at :] if front + at >= 0 else b"" for s, front in zip(strings, fronts.tolist())]
        assert [begun[i] for i in order] == sorted(begun)
        pairs = zip(order.tolist(), order[1:].tolist())
        assert shared.tolist() == [0] + [len(os.path.commonprefix([begun[a], begun[b]])) for a, b in pairs]
        columns += 1
    assert columns == (sizes - fronts).max() + fronts.max()
    groups, windows = suffixes.window_groups(text, ends, sizes, fronts, 5), {}
    every = [(s[i : i + 5], i - front) for s, front in zip(strings, fronts.tolist()) for i in range(len(s) - 4)]
    assert len(every) == len(groups)
    assert all(windows.setdefault(g, w) == w for g, w in zip(groups.tolist(), every))
    assert len(set(every)) == len(windows)


def test_first_least_prefers_the_first_of_equals():
    values = np.random.default_rng(4).integers(0, 5, 200)
    least, place = suffixes.first_least(values, 27)
    assert place.tolist() == [i + int(values[i : i + 27].argmin()) for i in range(174)]
    assert (least == values[place]).all()


def test_repeated_byte_passages(spark, make_docs, odd_rows, monkeypatch, small_batches):
    monkeypatch.setattr(suffixes, "COLLECTION", 200)
    rows = with_large_ids(odd_rows)
    found = suffixes.drop_repeated_bytes(spark, make_docs(rows)).collect()
    expected = remove_by_force(rows, 50, lambda text: text.encode(), bytes)
    assert sorted((tuple(r[:4]) + (bytes(r["kept"]),) for r in found), key=str) == expected


def test_nearest_codes_equal_a_full_scan(spark):
    draw = np.random.default_rng(2)
    codes = draw.integers(-(2**63), 2**63, 700).tolist()
    rows = [(i, c) for i, c in enumerate(codes)] + [(1000 + i, codes[0]) for i in range(30)] + [(2000, None)]
    table = spark.createDataFrame(rows, "vec_id long, code long")
    found = code_search.nearest(spark, table.where("vec_id % 50 = 0"), table, "vec_id", 5).collect()
    got = {(r["query_id"], r["rank"]): (r["distance"], r["id"]) for r in found}
    expected = {}
    for q, code in rows:
        if q % 50 == 0 and code is not None:
            order = sorted((((code ^ c) % 2**64).bit_count(), i) for i, c in rows if c is not None)
            expected |= {(q, n + 1): best for n, best in enumerate(order[:5])}
    assert got == expected
    few = table.where("vec_id < 3")
    assert code_search.nearest(spark, few, few, "vec_id", 5).count() == 9


def test_nearest_codes_with_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, 1), (7, 1), (7, 1), (3, 2), (4, 0)]
    table = spark.createDataFrame(rows, "`a.id` long, code long")
    found = code_search.nearest(spark, table.where("code = 1").distinct(), table, "a.id", 4).collect()
    expected = [(1, None, 0), (2, 7, 0), (3, 7, 0), (4, 4, 1)]
    assert sorted((r["query_id"] or 0, *r[1:]) for r in found) == [(q, *best) for q in (0, 7) for best in expected]
    assert code_search.nearest(spark, table, table.limit(0), "a.id", 4).count() == 0
    assert code_search.nearest(spark, table.limit(0), table, "a.id", 4).count() == 0


def test_nearest_in_slice_with_clustered_codes():
    draw = np.random.default_rng(5)
    centres = draw.integers(0, 2**64, 5, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (3000, 3), dtype=np.uint64)
    codes = np.r_[draw.choice(centres, 3000) ^ np.bitwise_xor.reduce(flips, axis=1), draw.integers(0, 2**64, 50, dtype=np.uint64)]
    distance, at = code_search.nearest_in_slice(codes[::10], codes, 10)
    every = np.bitwise_count(codes[::10, None] ^ codes).astype(np.int64) * len(codes) + np.arange(len(codes))
    assert (distance * len(codes) + at == np.sort(every, axis=1)[:, :10]).all()


def test_sign_codes(spark):
    table = spark.createDataFrame([([1.0, -1.0, 0.0, 2.0],), ([-1.0] * 63 + [1.0],), ([1.0] * 65,), (None,)], "v array<float>")
    assert [r[0] for r in table.select(code_search.sign_code("v")).collect()] == [9, -(2**63), None, None]
