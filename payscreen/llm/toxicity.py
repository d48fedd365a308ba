"""Toxic sentences, learned from labels of whole documents.

A document is toxic if any of its sentences is.  So each sentence gets a
probability from its words, the document's probability is their noisy-or,
1 - (1 - p1)(1 - p2)..., and training fits the word weights to document labels
alone.  The sentence scores then show where the offence is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.characters import Words, chunks, runs, sums, words_of
from payscreen.llm.tables import column, written
from payscreen.session import ship_package

#: Words have weights in this many hash slots (a power of two).
SLOTS = 1 << 18
#: A sentence ends at one of these characters.
STOPS = np.array([ord(c) for c in "\0\n.!?…。！？"], np.uint32)


def word_slots(words: Words) -> np.ndarray:
    """Hash slots of each word (rows): of its first 4, 5 and 6 letters and of all of it.

    Beginnings carry over to inflected and compound forms that training never saw.
    """
    size = words.end - words.start
    offset = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(offset, size)
    code = words.codes[np.repeat(words.start, size) + place]
    mixed = (code + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    so_far = np.r_[np.uint64(0), np.cumsum(mixed * np.uint64(0xBF58476D1CE4E5B9), dtype=np.uint64)]
    parts = [so_far[offset + np.minimum(size, most)] - so_far[offset] for most in (4, 5, 6, 1 << 40)]
    return (np.stack(parts, 1) >> np.uint64(40)).astype(np.int64) % SLOTS


def sentence_numbers(words: Words) -> np.ndarray:
    """Ascending number of the sentence that each word is in."""
    stops = np.cumsum(np.isin(words.raw, STOPS))
    at = stops[words.start]
    return np.cumsum(np.r_[False, at[1:] != at[:-1]]) if len(at) else at


@dataclass
class ToxicityModel:
    """Weight of each word slot, and of a sentence without known words."""

    weights: np.ndarray
    bias: float

    def sentences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each sentence its first word, its text and its log-odds."""
        number = sentence_numbers(words)
        first = runs(number)
        odds = np.add.reduceat(self.weights[word_slots(words)].sum(1), first) + self.bias if len(first) else np.zeros(0)
        return first, words.text[first], odds

    def score(self, texts: list[str | None], located: float = 0.5) -> list[tuple[float, list[tuple[int, int, float]]]]:
        """For each text its probability and the spans (start, end, probability) of offending sentences."""
        out = []
        for part in chunks(texts):
            words = words_of(texts[part])
            first, text, odds = self.sentences(words)
            clean = sums(np.logaddexp(0, odds), runs(text), text, part.stop - part.start)
            spans: dict[int, list] = {}
            last = np.r_[first[1:], len(words.start)] - 1
            chance = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            for s in np.flatnonzero(chance >= located):
                zero = words.first[text[s]]
                span = (int(words.start[first[s]] - zero), int(words.end[last[s]] - zero), float(chance[s]))
                spans.setdefault(int(text[s]), []).append(span)
            out += [(float(p), spans.get(i, [])) for i, p in enumerate(-np.expm1(-clean))]
        return out


def sentence_slots(texts: list[str | None]) -> pd.DataFrame:
    """For each text its number of sentences, and which word slots each has how often.

    An entry of ``pairs`` is sentence * SLOTS + slot, with the same place in ``times``.
    """
    rows = []
    for part in chunks(texts):
        words = words_of(texts[part])
        number = sentence_numbers(words)
        first = np.searchsorted(words.text, np.arange(part.stop - part.start + 1))
        slots = word_slots(words)
        for start, end in zip(first, first[1:]):
            own = number[start:end] - (number[start] if end > start else 0)
            pairs, times = np.unique(own[:, None] * SLOTS + slots[start:end], return_counts=True)
            rows.append((int(own[-1]) + 1 if end > start else 0, pairs, times))
    return pd.DataFrame(rows, columns=["sentences", "pairs", "times"])


def is_telling(in_toxic, in_clean, toxic: int, clean: int, telling_from: float = 4.5):
    """Whether a slot's share of toxic and of clean texts differs by over ``telling_from`` standard errors.

    Takes numbers, arrays or columns.
    """
    toxic, clean = max(toxic, 1), max(clean, 1)
    rate = (in_toxic + in_clean) / (toxic + clean)
    gap = in_toxic / toxic - in_clean / clean
    return gap * gap > telling_from**2 * (rate * (1 - rate) + 1e-9) * (1 / toxic + 1 / clean)


def fit_toxicity(texts: pd.DataFrame, toxic: np.ndarray, steps: int = 300, decay: float = 0.02) -> ToxicityModel:
    """Word weights that make the noisy-or over sentences agree with the labels of whole texts.

    ``texts`` has the columns of ``sentence_slots``; only the slots that occur in it get a weight.
    """
    label = np.asarray(toxic, float)
    if not texts["sentences"].sum() or not 0 < label.sum() < len(label):
        return ToxicityModel(np.zeros(SLOTS), -30.0 if not label.any() else 0.0)
    pairs, times = (np.concatenate([np.asarray(own, np.int64) for own in texts[name]]) for name in ("pairs", "times"))
    home = np.repeat(np.arange(len(texts)), texts["pairs"].map(len))
    used, slot = np.unique(pairs % SLOTS, return_inverse=True)
    # Sentences without any of the slots are alike, so their number is enough.
    known, sentence = np.unique(home << 40 | pairs // SLOTS, return_inverse=True)
    home = known >> 40
    bare = texts["sentences"].to_numpy() - np.bincount(home, minlength=len(texts))
    weights, bias = np.zeros(len(used)), -5.0
    gathered, gathered_bias = np.full(len(used), 1e-6), 1e-6
    for _ in range(steps):
        odds = np.bincount(sentence, weights[slot] * times, minlength=len(known)) + bias
        total = np.bincount(home, np.logaddexp(0, odds), minlength=len(texts)) + bare * np.logaddexp(0, bias)
        # Slope of the log-loss in the summed -log(1 - p) of a text's sentences.
        slope = np.where(label > 0, -1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-3), 1.0)
        pull = slope[home] / (1 + np.exp(-np.clip(odds, -50, 50)))
        bias_pull = pull.sum() + (slope * bare).sum() / (1 + np.exp(-bias))
        gradient = np.bincount(slot, pull[sentence] * times, minlength=len(used)) + decay * weights
        gathered += gradient**2
        gathered_bias += bias_pull**2
        weights -= 0.3 * gradient / np.sqrt(gathered)
        bias -= 0.3 * bias_pull / np.sqrt(gathered_bias)
    full = np.zeros(SLOTS)
    full[used] = weights
    return ToxicityModel(full, float(bias))


def learn_toxicity(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    per_label: int = 4000,
) -> ToxicityModel:
    """Fit on about ``per_label`` toxic and as many clean documents, chosen by a hash of their ids.

    Documents without an id, a text or a label are not used, nor are those whose labels contradict each other.  Texts
    stay in the executors: only the places of telling words come to Spark's driver.
    """
    ship_package(spark)
    marks = labels.select(column(id_column).alias("id"), column(label_column).cast("int").alias("toxic"))
    marks = marks.where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    marks = marks.where("toxic = most").drop("most")
    marks = marks.join(docs.select(column(id_column).alias("id")), "id", "left_semi")
    sizes = {row["toxic"]: row["count"] for row in marks.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, per_label / max(sizes.get(1, 1), 1)).otherwise(per_label / max(sizes.get(0, 1), 1))
    texts = docs.select(column(id_column).alias("id"), column(text_column).alias("text")).where("text is not null")

    def counted(frames):
        for frame in frames:
            found = sentence_slots(list(frame["text"]))
            yield frame[["id", "toxic"]].assign(**{name: found[name].to_numpy() for name in found})

    kind = docs.schema[id_column].dataType.simpleString()
    # About 2 * per_label rows, whatever the size of the tables, so no text needs to be shuffled.
    drawn = texts.join(F.broadcast(marks.where(draw < share)), "id").select("id", "toxic", "text")
    drawn = drawn.mapInPandas(counted, f"id {kind}, toxic int, sentences long, pairs array<long>, times array<long>")
    drawn = written(spark, drawn, "labelled-sentences")
    seen = {row["toxic"]: row["count"] for row in drawn.groupBy("toxic").count().collect()}
    slots = drawn.select("toxic", F.explode(F.array_distinct(F.transform("pairs", lambda pair: pair % SLOTS))).alias("slot"))
    spread = slots.groupBy("slot").agg(*[F.count_if(F.col("toxic") == i).alias(name) for i, name in enumerate(("in_clean", "in_toxic"))])
    telling = spread.where(is_telling(F.col("in_toxic"), F.col("in_clean"), seen.get(1, 0), seen.get(0, 0)))
    chosen = np.zeros(SLOTS, bool)
    chosen[telling.select("slot").toPandas()["slot"].to_numpy(np.int64)] = True
    held = spark.sparkContext.broadcast(chosen)  # fixed size: one bit of information per slot

    def told(frames):
        for frame in frames:
            kept = [held.value[np.asarray(pairs, np.int64) % SLOTS] for pairs in frame["pairs"]]
            cut = {name: [np.asarray(own)[keep] for own, keep in zip(frame[name], kept)] for name in ("pairs", "times")}
            yield frame.assign(**cut)

    rows = drawn.mapInPandas(told, drawn.schema).orderBy("id", "sentences").toPandas()
    return fit_toxicity(rows, rows["toxic"].to_numpy())


def toxicity(spark: SparkSession, model: ToxicityModel):
    """A function of a text column: its score and the spans of offending sentences, in characters."""
    ship_package(spark)
    held = spark.sparkContext.broadcast(model)  # fixed size: one number per slot

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        found = held.value.score(list(texts))
        spans = [[dict(zip(("start", "end", "score"), span)) for span in spans] for _, spans in found]
        return pd.DataFrame({"score": [p for p, _ in found], "sentences": spans})

    return score
