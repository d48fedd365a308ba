"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, sf_dir) and returns what it keeps.  Between stages
the documents are written as Parquet and read again, so each stage starts from
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm import bpe, exact_dedup, language, mixing, near_dedup
from payscreen.llm.tables import free_name, written
from payscreen.session import table_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or without a letter in it, and identify the language of every other text.

    The given language stands if part of the text is in it; a missing or wrong one gives way to the text's main language.
    Languages are learned from the documents that have one.  If none has, all stay without one.
    """
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    shares = language.language_shares(spark, language.learn_languages(spark, docs))
    found = free_name(docs.columns, "found")
    identified = docs.withColumn(found, shares("text"))
    main = F.nullif(language.main_language(identified[found]), F.lit(language.UNDETERMINED))
    given_is_right = F.array_contains(identified[found]["lang"], F.col("lang"))
    return identified.withColumn("lang", F.when(given_is_right, F.col("lang")).otherwise(F.coalesce(main, "lang"))).drop(found)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for the case of A-Z, keep the one with the largest id."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return near_dedup.drop_near_copies(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixing.mixed(spark, docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    encode, _, _ = bpe.coder_functions(spark)
    encoded = docs.select("doc_id", "lang", "source", encode("text").alias("ids"))
    return encoded.select("*", bpe.token_count(encoded["ids"]).alias("n_tokens"))


STAGES = [
    ("language", identify_languages),
    ("exact-copies", drop_exact_copies),
    ("near-copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
