"""Prepare a training corpus from the table ``documents``, one operator after the other.

Each stage takes the documents that the stage before it kept, as a table of
its own, and all but the last return the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.llm import exact_dedup, language_id, sentence_pieces, simhash, source_mix
from stagelens.llm.jobs import read_model, read_table
from stagelens.llm.staging import free_name, staged, use_text_batches

# Natural text shares far more of its n-grams with its language than this.
LEAST_LANGUAGE_SCORE = 0.2

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in a known language; set ``lang`` where it is missing."""
    use_text_batches(spark)
    model = spark.sparkContext.broadcast(language_id.learn_languages(docs))
    name = free_name("found", docs)
    found = F.col(name)
    known = (found["lang"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE)
    judged = docs.withColumn(name, language_id.language_of(F.col("text"), model)).where(known)
    return judged.withColumn("lang", F.coalesce("lang", found["lang"])).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of each group whose three-word SimHash fingerprints are linked by two bits at most."""
    use_text_batches(spark)
    return simhash.drop_near_copies(docs, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut documents so that each source takes its share of the words."""
    return source_mix.mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ids, and check that they decode to the text again."""
    use_text_batches(spark)
    model = read_model(spark)
    encoded = docs.select("doc_id", "lang", "source", "text", sentence_pieces.encode(F.col("text"), model).alias("ids"))
    restored = sentence_pieces.decode(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.withColumn("restored", restored).withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written table of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
