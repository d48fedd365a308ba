"""Spelling variants, conversation tries and near vectors against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from payscreen.llm import conversation_trie, spelling, vector_dedup
from payscreen.llm.tables import joined_digests


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    draw = random.Random(6)
    stems = ["".join(draw.choices("abé", k=draw.randint(7, 9))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "a" * 3000]
    count = Counter()
    for stem in stems:
        count[stem] += draw.choice([2, 30, 400])
        for _ in range(4):
            at = draw.randrange(min(len(stem), 40))
            count[stem[:at] + draw.choice(["", "b", stem[at] * 2, "ab"]) + stem[at + 1 :]] += draw.choice([1, 2, 3, 40])
    rows = [(word,) for word, n in count.items() for _ in range(n)] + [(None,), ("",)] * 3
    got = {r["word"]: r for r in spelling.spelling_variants(spark, spark.createDataFrame(rows, "word string"), part=50).collect()}
    words = {word: n for word, n in count.items() if n > 1 and len(word) > 6}
    assert got.keys() == words.keys()
    form = {}
    for word, n in words.items():
        near = [other for other in words if one_edit(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 10 * n else None
        assert (got[word]["n"], got[word]["n_near"], got[word]["form"]) == (n, len(near), form[word])
        assert got[word]["form_n"] == (words[best] if form[word] else None)
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word]["root"] == root
    assert any(form.values()) and spelling.spelling_variants(spark, spark.createDataFrame([], "word string")).count() == 0


def test_conversation_trie(spark):
    draw = random.Random(8)
    talks = {i: [(draw.choice("ua"), draw.choice(["", "hi there", "ok"])) for _ in range(draw.choice([1, 2, 3, 8, 9, 16, 17]))] for i in range(60)}
    long = [("u", f"turn {i}") for i in range(70)]
    talks |= {100: long, 101: long[:50], 102: long[:50] + [("a", "x")], 103: long, 104: []}
    rows = [(c, None if i == 0 else i * 3, role, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "u", "lost", "x")], "conv_id long, turn int, role string, text string, node string")
    trie = conversation_trie.prefix_trie(spark, turns, spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long"))
    members = {}
    for c, own in talks.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(c)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    inner = {p[:-1] for p in members if p}
    expected = [
        (
            len(p), min(own), min(members[p[:-1]]) if p else None, len(own), sum(len(q) == len(p) + 1 for q in below[p]),
            sum(q not in inner for q in below[p]), sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below[p] if q),
        )
        for p, own in members.items()
    ]
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    assert sorted(map(tuple, trie.nodes.select(columns).collect()), key=str) == sorted(expected, key=str)
    ends = Counter(r["node"] for r in trie.ends.collect())
    assert sorted(ends.values()) == sorted(Counter(map(tuple, talks.values())).values())
    assert conversation_trie.prefix_trie(spark, turns.limit(0)).nodes.count() == 0


def test_joined_digests_over_several_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        rows = spark.createDataFrame([(i % 3, i * 7 % 100) for i in range(60)], "k long, v long")
        got = {r["k"]: r["sha256"] for r in joined_digests(rows, "k", "v").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {k: hashlib.sha256(",".join(str(v) for v in sorted(i * 7 % 100 for i in range(60) if i % 3 == k)).encode()).hexdigest() for k in range(3)}


def test_near_vectors(spark):
    draw = np.random.default_rng(9)
    points = draw.normal(size=(900, 16))
    # Copies with noise: a chain, pairs around the threshold and one dense group.
    points[100:200] = points[:100] + draw.normal(size=(100, 16)) * 0.33 * draw.random((100, 1))
    points[300:700] = points[299] + draw.normal(size=(400, 16)) * 0.15
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(1000, rows[5][1]), (1000, rows[5][1]), (1001, [2 * x for x in rows[5][1]]), (1002, [1e200 * x for x in rows[5][1]])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    shorter = [(2000, [1.0, 0.0]), (2001, [1.0, 0.1]), (2002, [0.0, 1.0])]
    table = spark.createDataFrame([*rows, *((3000 + i, v) for i, v in enumerate(odd)), *shorter], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_dedup.near_vectors(spark, table, per_cell=20, shard=100).collect()))
    units = np.array([np.array(v) / max(map(abs, v)) for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near, ids = units @ units.T >= 0.95, np.array([i for i, _ in rows])
    label = ids.copy()
    for _ in range(len(ids)):
        new = np.where(near, label[None], 10**9).min(1)
        if (new == label).all():
            break
        label = new
    expected = [(int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(1), label)]
    expected += [(2000, 1, 2000, True), (2001, 1, 2000, False), (2002, 0, 2002, True), *((3000 + i, 0, 3000 + i, True) for i in range(6))]
    assert len(got) == len(expected)
    wrong = [(g, e) for g, e in zip(got, sorted(expected)) if g != e]
    # The search promises nearly all links, and none that is not one.
    assert len(wrong) <= 2 and all(g[1] <= e[1] for g, e in wrong)
    assert vector_dedup.near_vectors(spark, table.limit(0)).count() == 0
