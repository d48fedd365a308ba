"""The named corpus queries: their columns, digests and hold-out rules, worked out by hand on small tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from payscreen.llm import bpe, queries
from tests.llm.conftest import SCHEMA
from tests.llm.test_dedup import LOWER, WORD, plain_fingerprint, remove_by_force
from tests.llm.test_text_models import spans_by_pattern

ON_DOCUMENTS = [
    queries.exact_copies, queries.source_mix, queries.token_digests, queries.toxic_documents, queries.document_languages,
    queries.personal_data_spans, queries.near_copy_groups, queries.repeated_word_passages, queries.repeated_byte_passages,
]


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def write_tables(spark, folder, rows):
    full = [(*row, *[None] * (4 - len(row)), 0, "x", "y", 1) for row in rows]
    spark.createDataFrame(full, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0), int(i % 7 == 0)) for i, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def rows(odd_rows):
    """The odd texts under ids of their own, with some made-up personal data."""
    texts = [(text, *rest) for _, text, *rest in odd_rows]
    texts += [("mail a.b@c.example or +49 30 1234567, card 4111 1111 1111 1111", "en", "s1"), ("10.0.0.256 then 10.0.0.1", "en", "s2")]
    return [(3 * i, *row) for i, row in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)


def by_id(query, spark, folder):
    found = query(spark, folder).collect()
    assert len({r["doc_id"] for r in found}) == len(found)
    return {r["doc_id"]: r for r in found}


def test_exact_copies(spark, folder, rows):
    got, groups = by_id(queries.exact_copies, spark, folder), {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), sha(text))


def test_source_mix(spark, folder, rows):
    got = by_id(queries.source_mix, spark, folder)
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    sources = {i: row[-1] for i, *row in rows}
    total = Counter()
    for i, size in sizes.items():
        total[sources[i]] += size
    taken = Counter()
    for i, r in got.items():
        assert (r["size"], r["source_size"]) == (sizes[i], total[sources[i]]) and 0 <= r["taken"] <= 2 * r["size"]
        taken[sources[i]] += r["taken"]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight, target, left = {s: (3, 1, 2)[n % 3] for n, s in enumerate(order)}, {}, 1.5 * sum(total.values())
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in order if o not in target) for s in order if s not in target}
        full = [s for s in share if share[s] > 2 * total[s]]
        if not full:
            break
        target |= {s: 2.0 * total[s] for s in full}
        left -= sum(target[s] for s in full)
    target |= share
    assert all(r["target"] == pytest.approx(target[sources[i]]) for i, r in got.items())
    assert all(abs(taken[s] - target[s]) <= max(sizes[i] for i in sizes if sources[i] == s) for s in order)
    assert by_id(queries.source_mix, spark, folder) == got


def test_token_digests(spark, folder, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        own = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=bpe.parse_ranks(file.read()), special_tokens={})
    got = by_id(queries.token_digests, spark, folder)
    for i, text, *_ in rows:
        ids = own.encode_ordinary(text or "")
        assert tuple(got[i]) == (i, len(ids), sha(b"".join(n.to_bytes(4, "little") for n in ids)), sha(text or ""))


@pytest.mark.parametrize(("query", "folds", "fold"), [(queries.toxic_documents, 3, 1), (queries.document_languages, 4, 2)])
def test_held_out_rows_and_scores(spark, folder, rows, query, folds, fold):
    got = by_id(query, spark, folder)
    assert got.keys() == {i for i, *_ in rows}
    for i, text, *_ in rows:
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % folds == fold) and 0 <= got[i]["score"] <= 1
        if query is queries.toxic_documents:
            assert got[i]["predicted"] == int(got[i]["score"] >= 0.7)
        else:
            assert got[i]["lang_pred"] == ("en" if re.search(r"[^\W\d_]", text or "") else "und")


def test_personal_data(spark, folder, rows):
    got = by_id(queries.personal_data_spans, spark, folder)
    for i, text, *_ in rows:
        plain = spans_by_pattern(text or "")
        assert [got[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [
            sum(s[2] == kind for s in plain) for kind in ("email", "ip", "card", "phone")]
        listed = [f"{kind}:{a}:{b}" for a, b, kind in plain]
        assert got[i]["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(got[i]["spans"].split(",")) | {""}


def test_near_copies(spark, folder, rows):
    got = by_id(queries.near_copy_groups, spark, folder)
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    assert all(got[i]["fingerprint"] == f"{p:016x}" for i, p in prints.items())
    assert all(got[i]["component_id"] <= min(j for j, q in prints.items() if (p ^ q).bit_count() <= 2) for i, p in prints.items())


@pytest.mark.parametrize("query", [queries.repeated_word_passages, queries.repeated_byte_passages])
def test_repeated_passages(spark, folder, rows, query):
    if query is queries.repeated_word_passages:
        cut = remove_by_force(rows, 13, WORD.findall, lambda kept: " ".join(kept).encode())
        expected = {i: (i, n, gone, sha(kept)) for i, n, gone, _, kept in cut}
    else:
        expected = {i: (i, n, gone, spans, sha(kept)) for i, n, gone, spans, kept in remove_by_force(rows, 50, str.encode, bytes)}
    assert {i: tuple(r) for i, r in by_id(query, spark, folder).items()} == expected


def test_empty_tables_give_no_rows(spark, tmp_path):
    folder = write_tables(spark, tmp_path, [])
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    for query in [*ON_DOCUMENTS, queries.nearest_codes, queries.near_vector_groups]:
        assert query(spark, folder).count() == 0, query.__name__
