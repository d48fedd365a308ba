"""Named corpus queries: functions of (spark, data_dir) over the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.llm import (
    bpe,
    code_search,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    passages,
    personal_data,
    suffixes,
    toxicity,
    vector_dedup,
)
from payscreen.session import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, ignoring the case of A-Z."""
    found = exact_dedup.text_identities(spark, documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    taken = mixing.mix_sources(spark, documents(spark, data_dir))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and of the bytes they decode to."""
    _, _, round_trip = bpe.coder_functions(spark)
    coded = documents(spark, data_dir).select("doc_id", round_trip("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def held_out(column: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id, written as text, leaves remainder ``fold``; false for a NULL id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document and where its offending sentences are.

    A third of the documents, marked held_out, takes no part in training.
    """
    docs, test = documents(spark, data_dir), held_out("doc_id", 3, 1)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = toxicity.learn_toxicity(spark, docs.where(~test), labels.where(~test))
    scored = docs.select("doc_id", test.alias("held_out"), toxicity.toxicity(spark, model)("text").alias("found"))
    score = F.col("found.score")
    return scored.select(
        "doc_id", "held_out", score.alias("score"), (score >= 0.7).cast("int").alias("predicted"), "found.sentences"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document and the shares of all languages in it.

    A quarter of the documents, marked held_out, takes no part in training.
    """
    docs, test = documents(spark, data_dir), held_out("doc_id", 4, 2)
    model = language.learn_languages(spark, docs.where(~test))
    found = docs.select("doc_id", test.alias("held_out"), language.language_shares(spark, model)("text").alias("languages"))
    return found.select(
        "doc_id",
        "held_out",
        language.main_language(F.col("languages")).alias("lang_pred"),
        language.main_share(F.col("languages")).alias("score"),
        "languages",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of plain personal data in every document and the places of all of it, disguised or not."""
    found = documents(spark, data_dir).select("doc_id", personal_data.personal_data(spark)("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    found = near_dedup.near_copies(spark, documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier document has."""
    found = passages.drop_repeated_passages(spark, documents(spark, data_dir))
    return found.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes of 50-byte strings that an earlier document has."""
    found = suffixes.drop_repeated_bytes(spark, documents(spark, data_dir))
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors by sign code for every fiftieth vector, itself included."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    codes = vectors.select("vec_id", code_search.sign_code("embedding").alias("code"))
    return code_search.nearest(spark, codes.where("vec_id % 50 = 0"), codes, "vec_id", 10)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every vector to others with a cosine of 0.95 or more, and the smallest id it reaches by them."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vector_dedup.near_vectors(spark, vectors)
