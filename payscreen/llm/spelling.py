"""Spelling variants by composing finite-state machines.

The words of a vocabulary are the paths through its minimal acceptor.  Composed with
a transducer that makes exactly one edit, and with the acceptor again, it accepts
just the pairs of words that are one inserted, deleted or replaced character apart.

Two such words have the first or the last half in common.  So the composition is cut
by the state that a shared half leads to: words are dealt out by their halves, and
each group starts from a state of its own.  The acceptors of a task share their
states, so endings that many words have are composed once.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.tables import written
from payscreen.session import ship_package


class Acceptors:
    """Minimal acceptors of sets of words of one length each; equal states exist once.

    A state is a number; ``edges`` holds its (character, next state) pairs.  State 0 has none and accepts.
    """

    def __init__(self):
        self.edges: list[tuple[tuple[str, int], ...]] = [()]
        self.states: dict[tuple, int] = {(): 0}
        self.shared: dict[tuple[int, int], list[str]] = {}
        self.changed: dict[int, list[tuple[str, str]]] = {}

    def start(self, words: Sequence[str]) -> int:
        """The start state for ``words``: distinct, sorted and equally long."""
        rows = [(word, 0) for word in words]
        for size in range(len(words[0]) - 1, -1, -1):
            merged: list[tuple[str, list]] = []
            for word, state in rows:
                if not merged or merged[-1][0] != word[:size]:
                    merged.append((word[:size], []))
                merged[-1][1].append((word[size], state))
            rows = [(word, self.state(tuple(edges))) for word, edges in merged]
        return rows[0][1]

    def state(self, edges: tuple) -> int:
        if edges not in self.states:
            self.states[edges] = len(self.edges)
            self.edges.append(edges)
        return self.states[edges]

    def common(self, p: int, q: int) -> list[str]:
        """What can be read from both states to the end: the composition after its edit."""
        if not p or not q:
            return [""] if p == q else []
        key = (p, q) if p < q else (q, p)
        if key not in self.shared:
            other = dict(self.edges[q])
            self.shared[key] = [a + rest for a, to in self.edges[p] if a in other for rest in self.common(to, other[a])]
        return self.shared[key]

    def replaced(self, p: int) -> list[tuple[str, str]]:
        """Pairs of words from ``p`` that differ in one character."""
        if p not in self.changed:
            edges = self.edges[p]
            found = [(a + u, a + v) for a, to in edges for u, v in self.replaced(to)]
            for i, (a, to) in enumerate(edges):
                found += [(a + rest, b + rest) for b, other in edges[:i] for rest in self.common(to, other)]
            self.changed[p] = found
        return self.changed[p]

    def inserted(self, p: int, q: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``p`` and one from ``q`` that has one more character.

        In a run of equal characters the last one counts as the inserted one.
        """
        here = dict(self.edges[p])
        for a, to in self.edges[q]:
            yield from ((rest, a + rest) for rest in self.common(p, to) if rest[:1] != a)
            if a in here:
                yield from ((a + u, a + v) for u, v in self.inserted(here[a], to))


def near_pairs(short: Sequence[str], long: Sequence[str], machine: Acceptors) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart within ``short``, and between ``short`` and the one character longer ``long``."""
    if not short or len(short) + len(long) < 2:
        return
    words = [*short, *long]
    # What all have in common takes no part, which matters for very long words.
    head = len(os.path.commonprefix(words))
    head = min(head, len(short[0]))
    tail = min(len(os.path.commonprefix([word[::-1] for word in words])), len(short[0]) - head)
    before, after = words[0][:head], words[0][len(words[0]) - tail :]
    cut = [sorted(word[head : len(word) - tail] for word in side) for side in (short, long)]
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * len(words[-1]) + 1000))
    p = machine.start(cut[0])
    pairs = list(machine.replaced(p))
    if long:
        pairs += machine.inserted(p, machine.start(cut[1]))
    yield from ((before + u + after, before + v + after) for u, v in pairs)


def spelling_variants(
    spark: SparkSession, words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, part: int = 50_000
) -> DataFrame:
    """The usual form of each word in ``words`` (column word, one row per occurrence).

    Words of at least ``least_length`` characters that occur ``least_count`` times
    take part; NULL words do not.  A word's ``form`` is the most frequent word one edit away (the
    first in code-point order if several are), if it is at least ``times`` as
    frequent as the word.  Columns: word, form (or NULL), root (the end of the chain of
    forms), n (occurrences), n_near (words one edit away), form_n.
    """
    if least_length < 2 or times < 2:
        raise ValueError("words need two characters at least, and a form must be more frequent than its variants")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = written(spark, counted.where(F.col("n") >= least_count), "vocabulary")
    near = written(spark, _near_counts(spark, vocabulary, least_length, part), "near-words")
    # The best partner by count, then by code points: hence the smallest of the negated counts.
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
    chosen = -F.col("best.minus_n") >= times * F.col("n")
    formed = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(chosen, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.minus_n")).alias("form_n"),
    )
    formed = written(spark, formed, "forms")
    roots = _roots(spark, formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _halves(word: Column, least_length: int) -> Column:
    """Where a word meets others: by first and last half, with words as long as it and with words one shorter."""
    size = F.length(word)

    def meeting(short: Column, longer: bool) -> list[Column]:
        half = F.floor(short / 2).cast("int")
        rest = short - half
        first = F.concat_ws(":", short, F.lit("first"), F.substring(word, F.lit(1), half))
        last = F.concat_ws(":", short, F.lit("last"), F.substring(word, size - rest + 1, rest))
        return [F.struct(key.alias("key"), F.lit(longer).alias("longer")) for key in (first, last)]

    own, below = F.array(*meeting(size, False)), F.array(*meeting(size - 1, True))
    return F.when(size > least_length, F.concat(own, below)).otherwise(own)


def _near_counts(spark: SparkSession, vocabulary: DataFrame, least_length: int, part: int) -> DataFrame:
    """Per word and task the number of near words (n_near), and the best of them (near, minus_n)."""
    ship_package(spark)
    tasks = 1 + 4 * vocabulary.count() // part
    dealt = vocabulary.select("word", "n", F.explode(_halves(F.col("word"), least_length)).alias("half")).select("word", "n", "half.*")
    dealt = dealt.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))

    def compose(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["key", "longer", "word"])
        count = dict(zip(frame["word"], frame["n"]))
        best: dict[str, list] = {}
        machine = Acceptors()
        words, longer = frame["word"].to_list(), frame["longer"].to_numpy()
        keys = frame["key"].to_numpy()
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if end - start < 2 or longer[start]:
                continue
            middle = start + int((~longer[start:end]).sum())
            half = len(words[start]) // 2
            by_last = keys[start].split(":", 2)[1] == "last"
            for u, v in near_pairs(words[start:middle], words[middle:end], machine):
                # Words that share both halves have met by the first one.
                if by_last and u[:half] == v[:half]:
                    continue
                for word, near in ((u, v), (v, u)):
                    entry = best.setdefault(word, [0, (0, "")])
                    entry[0] += 1
                    entry[1] = min(entry[1], (-count[near], near))
        rows = [(word, many, near, minus_n) for word, (many, (minus_n, near)) in best.items()]
        return pd.DataFrame(rows, columns=["word", "n_near", "near", "minus_n"])

    dealt = dealt.repartition(tasks, "task")
    return dealt.groupBy("task").applyInPandas(compose, "word string, n_near long, near string, minus_n long")


def _roots(spark: SparkSession, steps: DataFrame) -> DataFrame:
    """The last word that each chain of (word, root) steps leads to; every pass doubles the steps taken."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(spark, steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if steps.where("further is not null").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("further")
