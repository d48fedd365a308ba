"""Languages of a text as a mixture.

Each word of a text is taken as written in one language, with the likelihood its
letter trigrams have there.  Expectation-maximisation estimates the share of each
language in the text.  Which languages are in it is decided by penalised
likelihood (the Bayesian information criterion): a language is added only if it
explains the words better than its extra parameter costs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm.characters import Words, chunks, runs, sums, words_of
from payscreen.llm.tables import column
from payscreen.session import ship_package

#: Trigrams are counted in this many hash slots (a power of two).
SLOTS = 1 << 16
ROUNDS = 8


def trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the trigram around each letter, and the word it is in."""
    c = words.codes
    size = words.end - words.start
    word = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size) + words.start[word]
    key = (c[at - 1] * np.uint64(0x10FFFF) + c[at]) * np.uint64(0x10FFFF) + c[at + 1]
    return (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) % SLOTS, word


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram slot (rows) in each language (columns)."""

    languages: list[str]
    scores: np.ndarray

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Share of each language in each text; a row of zeros for a text without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        for part in chunks(texts) if self.languages else ():
            words = words_of(texts[part])
            if len(words.start):
                out[part] = self._mixtures(words, part.stop - part.start)
        return out

    def _mixtures(self, words: Words, count: int) -> np.ndarray:
        slot, word = trigrams(words)
        likelihood = sums(self.scores[slot], runs(word), word, len(words.start))
        text, begins = words.text, runs(words.text)
        sizes = np.bincount(text, minlength=count)
        alone = sums(likelihood, begins, text, count)
        best, chosen = alone.max(1), np.zeros((count, len(self.languages)))
        chosen[np.arange(count), alone.argmax(1)] = sizes > 0
        cost = 0.5 * np.log(np.maximum(sizes, 2))

        # No set can explain a text better than all languages together, so most texts need no further look.
        every, reached = _expectation_maximisation(likelihood, text, np.ones_like(chosen, bool))
        order = np.argsort(-every, axis=1, kind="stable")
        criterion = best.copy()
        for size in range(2, len(self.languages) + 1):
            # A larger set costs more still, so a text that is out here stays out.
            ids = np.flatnonzero((reached - (size - 1) * cost > criterion) & (sizes > 0))
            if not len(ids):
                break
            place = np.full(count, -1)
            place[ids] = np.arange(len(ids))
            rows = place[text] >= 0
            allowed = np.zeros((len(ids), len(self.languages)), bool)
            np.put_along_axis(allowed, order[ids, :size], True, axis=1)
            shares, reached_here = _expectation_maximisation(likelihood[rows], place[text[rows]], allowed)
            value = reached_here - (size - 1) * cost[ids]
            better = value > criterion[ids]
            chosen[ids[better]], criterion[ids[better]] = shares[better], value[better]
        return chosen


def _expectation_maximisation(likelihood: np.ndarray, text: np.ndarray, allowed: np.ndarray):
    """Shares of the allowed languages for each text and the log-likelihood they reach."""
    count, begins = len(allowed), runs(text)
    top = likelihood.max(1, keepdims=True)
    weight = np.exp(likelihood - top)
    sizes = np.maximum(np.bincount(text, minlength=count), 1)[:, None]
    shares = allowed / np.maximum(allowed.sum(1, keepdims=True), 1)
    for _ in range(ROUNDS):
        joint = weight * shares[text].astype(weight.dtype)
        joint /= np.maximum(joint.sum(1, keepdims=True), 1e-30)
        shares = sums(joint, begins, text, count) / sizes
    explained = np.log(np.maximum((weight * shares[text]).sum(1), 1e-30)) + top[:, 0]
    return shares, sums(explained, begins, text, count)


def learn_languages(
    spark: SparkSession,
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Trigram statistics of every language in ``labelled``, from all its rows with text and language."""
    ship_package(spark)
    rows = labelled.select(column(text_column).alias("text"), column(language_column).alias("lang")).where(
        "text is not null and lang is not null"
    )
    languages = sorted(row["lang"] for row in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))

    def count(frames):
        for frame in frames:
            for language, texts in frame.groupby("lang")["text"]:
                found = np.zeros(SLOTS, np.int64)
                texts = list(texts)
                for part in chunks(texts):
                    found += np.bincount(trigrams(words_of(texts[part]))[0], minlength=SLOTS)
                slot = np.flatnonzero(found)
                yield pd.DataFrame({"lang": language, "slot": slot, "n": found[slot]})

    counted = rows.mapInPandas(count, "lang string, slot long, n long")
    # At most SLOTS rows per language.
    table = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((SLOTS, len(languages)))
    counts[table["slot"], [languages.index(name) for name in table["lang"]]] = table["n"]
    counts += 0.1
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def language_shares(spark: SparkSession, model: LanguageModel):
    """A function of a text column: array of (lang, share), largest share first; empty without letters."""
    ship_package(spark)

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def shares(texts: pd.Series) -> pd.Series:
        found = model.shares(list(texts))
        order = np.argsort(-found, axis=1, kind="stable") if found.shape[1] else found.astype(int)
        return pd.Series(
            [
                [{"lang": model.languages[k], "share": float(row[k])} for k in ranks if row[k] > 0]
                for row, ranks in zip(found, order)
            ]
        )

    return shares


#: The language given to texts without letters.
UNDETERMINED = "und"


def main_language(shares: Column) -> Column:
    return F.coalesce(F.try_element_at(shares, F.lit(1))["lang"], F.lit(UNDETERMINED))


def main_share(shares: Column) -> Column:
    return F.coalesce(F.try_element_at(shares, F.lit(1))["share"], F.lit(0.0))
