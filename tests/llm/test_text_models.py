"""Tokens, languages, toxicity, personal data and mixing on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from payscreen.llm import bpe, language, mixing, personal_data, toxicity
from payscreen.llm.characters import words_of
from payscreen.llm.tables import addressable


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return bpe.parse_ranks(file.read())


def test_encoding_equals_the_tokenizer_library(ranks, odd_rows):
    coder = bpe.BytePairCoder(ranks, remembered=500)
    own = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    parts = ["a", " ", "  ", "\n", "é", "1", "23", "the", "ing", "'s", "!", "日本", "\t", "er", "zz", "\0", "😀", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, *(row[1] or "" for row in odd_rows), "a" * 30_000, " " * 30_000, "=-" * 9000]:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_entries_that_merges_cannot_produce_are_left_out():
    entries = [*(bytes([i]) for i in range(256)), b"bc", b"ab", b"cd", b"abcd"]
    ranks = {entry: rank for rank, entry in enumerate(entries)}
    own = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    coder = bpe.BytePairCoder(ranks)
    for text in ["abcde", "abcd", "abcdabcd", "xabcd", "ababcdcd"]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == own.encode_ordinary(text)


def test_columns_round_trip(spark, make_docs, odd_rows):
    encode, decode, round_trip = bpe.coder_functions(spark)
    docs = make_docs(odd_rows).select("text", encode("text").alias("ids"), round_trip("text").alias("both"))
    rows = docs.select("*", decode("ids").alias("back")).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        assert bytes(row["back"]) == bytes(row["both"]["decoded"]) == (row["text"] or "").encode()
        assert row["ids"] == row["both"]["ids"]


# Made up for the test: two languages from different syllables.
SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "yb": ["sch", "ein", "ung", "der"]}


def sentence(draw, lang, n):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(n))


def test_languages_and_mixtures(spark, make_docs):
    draw = random.Random(5)
    docs = make_docs([(i, sentence(draw, lang, 30), lang) for i in range(60) for lang in SYLLABLES])
    model = language.learn_languages(spark, docs)
    texts = [sentence(draw, "xa", 40), sentence(draw, "yb", 40), None, "", "12 34 !?"]
    texts += [sentence(draw, "xa", 90) + ". " + sentence(draw, "yb", 30)]
    shares = model.shares(texts)
    assert shares[0].tolist() == [1, 0] and shares[1].tolist() == [0, 1]
    assert not shares[2:5].any()
    assert abs(shares[5, 0] - 0.75) < 0.1
    found = make_docs([(i, text) for i, text in enumerate(texts)]).select("doc_id", language.language_shares(spark, model)("text").alias("s"))
    named = {r[0]: r[1] for r in found.select("doc_id", language.main_language(found["s"])).collect()}
    assert named == {0: "xa", 1: "yb", 2: "und", 3: "und", 4: "und", 5: "xa"}


def test_a_text_may_be_in_any_number_of_languages(spark, make_docs):
    draw = random.Random(9)
    # Made up for the test: six languages with letters of their own.
    own = {f"l{i}": ["".join(draw.choices("abcdefghijklmnopqrstuvwx"[4 * i : 4 * i + 4], k=5)) for _ in range(40)] for i in range(6)}
    docs = make_docs([(i, " ".join(draw.choices(words, k=30)), lang) for i in range(20) for lang, words in own.items()])
    model = language.learn_languages(spark, docs)
    texts = [" ".join(" ".join(draw.choices(own[lang], k=30)) for lang in list(own)[:n]) for n in range(1, 7)]
    for n, shares in enumerate(model.shares(texts), 1):
        assert np.allclose(shares, [1 / n] * n + [0] * (6 - n), atol=0.02)


def test_without_labelled_rows_every_language_is_undetermined(spark, make_docs):
    docs = make_docs([(1, "some text", None)])
    shares = language.language_shares(spark, language.learn_languages(spark, docs))
    assert docs.select(language.main_language(shares("text"))).first()[0] == "und"


def test_language_stage_keeps_all_texts_with_letters(spark, make_docs):
    draw = random.Random(8)
    labelled = [(i, sentence(draw, lang, 30), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    fresh = [(100, sentence(draw, "xa", 30), None), (101, sentence(draw, "yb", 30), None)]
    empty = [(102, None, None), (103, "", "xa"), (104, "12 ?!", None)]

    def languages(rows):
        docs = make_docs(rows)
        kept = corpus_pipeline.identify_languages(spark, docs, "")
        assert kept.columns == docs.columns
        return {row["doc_id"]: row["lang"] for row in kept.collect()}

    assert languages(fresh + empty) == {100: None, 101: None}
    assert languages(labelled + fresh + empty) == {i: lang for i, _, lang in labelled} | {100: "xa", 101: "yb"}


def test_language_stage_identifies_texts_that_have_a_language(spark, make_docs):
    draw = random.Random(4)
    right = [(i, sentence(draw, lang, 30), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    mixed = (100, sentence(draw, "xa", 60) + " " + sentence(draw, "yb", 30), "yb")
    wrong = (101, sentence(draw, "xa", 30), "yb")
    kept = corpus_pipeline.identify_languages(spark, make_docs([*right, mixed, wrong]), "")
    assert {row["doc_id"]: row["lang"] for row in kept.collect()} == {i: lang for i, _, lang in right} | {100: "yb", 101: "xa"}


def test_languages_are_learned_from_every_row(spark):
    # Made up for the test: 8,000 different words, one a row.
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(8000)]
    model = language.learn_languages(spark, spark.createDataFrame([(word, "xa") for word in words], "text string, lang string"))
    slots, _ = language.trigrams(words_of(words))
    assert (model.scores[slots, 0] > model.scores.min()).all()


def test_toxic_sentences_are_learned_from_document_labels(spark, make_docs):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    insults = ["blarg", "snorf", "quibz"]  # made up for the test

    def text(toxic):
        parts = [draw.choices(words, k=8) for _ in range(draw.randint(2, 8))]
        if toxic:
            draw.choice(parts)[3] = draw.choice(insults)
        return ". ".join(map(" ".join, parts))

    label = np.array([i % 4 == 0 for i in range(1200)])
    docs = [(i, text(t)) for i, t in enumerate(label)]
    odd = [(5000, "blarg " * 50_000), (5001, None), (None, "snorf snorf"), (5002, "")]
    # Contradicting, missing and unknown labels must not matter.
    marks = [(i, int(t)) for i, t in enumerate(label)] + [(5000, 0), (5000, 1), (5001, 1), (5002, 0), (None, 0), (7, None), (9999, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(spark, make_docs(docs + odd), labels)
    fresh = [text(t) for t in label]
    found = model.score(fresh)
    assert np.mean([(score >= 0.7) == t for (score, _), t in zip(found, label)]) > 0.97
    shown = [fresh[i][a:b] for i, (_, spans) in enumerate(found) for a, b, _ in spans]
    assert shown and np.mean([any(w in s for w in insults) and "." not in s for s in shown]) > 0.95
    assert all(0 <= score < 0.7 and not spans for score, spans in model.score([None, "", "?!"]))


def test_toxicity_without_labels_or_with_one_label(spark, make_docs):
    docs = make_docs([(1, "a b")])
    for marks in ([], [(1, 0)]):
        model = toxicity.learn_toxicity(spark, docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert model.score(["text"])[0][0] < 0.7


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def spans_by_pattern(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
            if {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_plain_personal_data_equals_the_patterns():
    draw = random.Random(4)
    for _ in range(30_000):
        text = "".join(draw.choices("0123456789012345678901234567..@@+ -ab()é", k=draw.randint(0, 40)))
        assert personal_data.plain_spans(text) == spans_by_pattern(text)


@pytest.mark.parametrize(
    "hidden, kind",  # addresses and numbers are made up for the test
    [
        ("john.smith at example dot com", "email"),
        ("john (at) mail [dot] example [dot] org", "email"),
        ("jоhn@exаmple.com", "email"),
        ("ｊｏｈｎ＠ｍａｉｌ．ｃｏｍ", "email"),
        ("plus four nine one seven two three four five six seven eight", "phone"),
        ("one nine two dot one six eight dot one dot one", "ip"),
        ("four one one one one one one one one one one one one one one one", "card"),
        ("max@firma punkt de", "email"),
        ("john.smith92 at example.com", "email"),
        ("john_smith at mail.example.com", "email"),
        ("john dot smith at example.com", "email"),
        ("john at example [.] com", "email"),
        ("juan arroba example.com", "email"),
        ("john@\texample.com", "email"),
        ("plus 4 9 1 7 2 3 4 5 6 7 8", "phone"),
    ],
)
def test_disguised_personal_data_is_mapped_back(hidden, kind):
    text = f"Été: 10.0.0.1, {hidden}, fin"
    start = text.index(hidden)
    assert personal_data.all_spans(text) == [(5, 13, "ip", False), (start, start + len(hidden), kind, True)]


def test_long_runs_take_no_longer_than_other_text():
    texts = ["0" * 5000 + ".1.1.1", "x@" + "-" * 100_000, "a (at) b" + " " * 100_000 + "!", "@ " + "\t" * 100_000 + "x", "1 2-" * 50_000, "( " * 50_000]
    for text in texts:
        start = time.process_time()
        found = personal_data.all_spans(text)
        assert time.process_time() - start < 1, text[:20]
        assert len(found) == text.startswith("0")


def test_an_address_that_goes_on_in_disguise_is_added_whole():
    text = "write to john@mail.example dot com today"
    assert personal_data.all_spans(text) == [(9, 26, "email", False), (9, 34, "email", True)]


def test_said_at_needs_a_name_or_a_cue():
    for cue in ["mail ", "Contact: ", "my e-mail is "]:
        assert personal_data.all_spans(f"{cue}john at example.com") == [(len(cue), len(cue) + 19, "email", True)]
    for text in ["Contact us at example.com", "It opened in 2019 at example.com", "Send mail. Meet at example.com"]:
        assert personal_data.all_spans(text) == []


def test_quick_test_loses_no_disguise(monkeypatch):
    draw = random.Random(6)
    # Pieces of addresses and numbers, made up for the test.
    parts = "john x7 firma com de example 1 4 10 192 4111 11111111111 one four fünf sİx mail j_s at at arroba dot punkt poınt plus".split()
    parts += ["@", "@", ".", ".", "+", "+49", "(at)", "[ät]", "[dot]", "(.)", "<", ")", "а", "１", "a.b", "10.0.0"]
    gaps = ["", "", " ", " ", " ", "-", "  ", "\n", "\t", "_", ", "]
    texts = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randint(2, 14))) for _ in range(40_000)]
    plain = [text for text in texts if not personal_data.may_hide(text)]
    quick = [personal_data.all_spans(text) for text in plain]
    monkeypatch.setattr(personal_data, "may_hide", lambda text: True)
    assert len(plain) > 1000 and [personal_data.all_spans(text) for text in plain] == quick


def test_ordinary_text_hides_nothing():
    for text in [None, "", "He arrived at example.com at one or two", "At one point, dot your i", "a" * 100_000, "1" * 100_000]:
        assert personal_data.all_spans(text) == []


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[n] for n in open_)
        for n in open_:
            target[n] += left * weight[n] / total
        left = sum(max(0.0, target[n] - 2 * sizes[n]) for n in open_)
        open_ = {n for n in open_ if target[n] < 2 * sizes[n]}
        target = {n: min(t, 2 * sizes[n]) for n, t in target.items()}
    return target


def test_mix_meets_targets(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    found = mixing.mix_sources(spark, docs)
    sizes, largest = defaultdict(int), defaultdict(int)
    for _, text, *rest in odd_rows:
        n, source = len(re.findall("[^\x20\x09-\x0d]+", text or "")), rest[1]
        sizes[source] += n
        largest[source] = max(largest[source], n)
    targets = expected_targets(sizes)
    rows = found.collect()
    assert len(rows) == len(odd_rows)
    assert sum(r["size"] for r in rows) == sum(sizes.values())
    taken, by_target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"], round(r["target"], 3)] += r["taken"]
    for source, target in targets.items():
        by_target[sizes[source], round(target, 3)] = largest[source], target
    assert set(taken) == set(by_target)
    for key, (most, target) in by_target.items():
        assert abs(taken[key] - target) <= most
    again = mixing.mix_sources(spark, docs.repartition(5).transform(lambda d: addressable(spark, d))).collect()
    assert sorted((str(r["doc_id"]), r["taken"]) for r in again) == sorted((str(r["doc_id"]), r["taken"]) for r in rows)
    mixed = mixing.mixed(spark, docs)
    assert mixed.schema == docs.schema and mixed.count() == sum(r["copies"] for r in rows)


def test_empty_tables(spark, make_docs):
    docs = addressable(spark, make_docs([(1, "a", "en", "s")]).limit(0))
    assert mixing.mix_sources(spark, docs).count() == 0
