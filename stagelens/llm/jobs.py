"""Ready-to-run text jobs over a folder of tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.llm import (
    exact_dedup,
    language_id,
    licence_scan,
    main_text,
    merkle,
    personal_data,
    phrases,
    sentence_pieces,
    simhash,
    source_mix,
    top_products,
    toxicity,
    url_rules,
)
from stagelens.llm.staging import use_text_batches
from stagelens.llm.url_rules import ALLOW, BLOCK, HostRule

# The hosts and paths whose pages are wanted or not; the longest rule that fits decides.
HOST_RULES = (
    HostRule("org", "/", ALLOW),
    HostRule("example.org", "/es/", BLOCK),
    HostRule("example.org", "/en/1", BLOCK),
    HostRule("com", "/fr/", ALLOW),
    HostRule("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder, for jobs on texts."""
    use_text_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the equal document that stays, the size of its group and its digest."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest document it is linked to."""
    groups = simhash.near_copy_groups(read_table(spark, tables_dir, "documents"), shingle_words=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _remainder(count: int) -> Column:
    """The group of a document when ids are dealt into ``count`` groups by their checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language and score; a fifth of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    model = spark.sparkContext.broadcast(language_id.learn_languages(docs.where(~held_out)))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def read_model(spark: SparkSession, path: str | None = None) -> Broadcast[bytes]:
    """Broadcast a SentencePiece model file; ``TOKENIZER_DIR`` names the default one's folder."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return spark.sparkContext.broadcast(file.read_bytes())


def encoded_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Each document's number of SentencePiece ids, with digests of the ids and of the text decoded from them."""
    model = read_model(spark, model_path)
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", sentence_pieces.encode(F.col("text"), model).alias("ids"))
    decoded = encoded.withColumn("decoded", sentence_pieces.decode(F.col("ids"), model))
    return piece_digests(decoded)


def piece_digests(decoded: DataFrame) -> DataFrame:
    """Replace ``ids`` and ``decoded`` by the number of ids and SHA-256 digests of both."""
    return decoded.select(
        *(c for c in decoded.columns if c not in ("ids", "decoded")),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, its source's words and target, and the words that the mix takes of it."""
    documents, mix = source_mix.mix_sources(read_table(spark, tables_dir, "documents"))
    return source_mix.words_taken(documents, mix).select("doc_id", "size", "source_size", "target", "taken", "source")


def toxic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = spark.sparkContext.broadcast(toxicity.learn_toxicity(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others, in steps of 1/1024."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", top_products.quantised(F.col("embedding"), 1024).alias("vector")
    )
    return top_products.top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    return F.array_join(parts, ",")


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's e-mail and IP addresses, card and phone numbers, as counts and positions."""
    docs = read_table(spark, tables_dir, "documents")
    model = spark.sparkContext.broadcast(personal_data.learn_spans(docs))
    found = docs.select("doc_id", personal_data.spans_of(F.col("text"), model).alias("found"))
    certain = F.filter("found", lambda s: s.certain)
    kinds = F.transform(certain, lambda s: s.kind)
    counts = (
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    )
    return found.select(
        "doc_id", *counts, F.sha2(_written(certain), 256).alias("base_sha256"), _written(F.col("found")).alias("spans")
    )


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the licence that its whole text is, and the licences that its lines name."""
    return licence_scan.scan_licences(read_table(spark, tables_dir, "documents"))


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep company most, with their counts."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def address_verdicts(spark: SparkSession, tables_dir: str, rules: tuple[HostRule, ...] = HOST_RULES) -> DataFrame:
    """Each page's host and path, whether it is allowed or blocked, and the rule that says so."""
    pages = read_table(spark, tables_dir, "pages")
    parts = pages.select("page_id", url_rules.host_of(F.col("url")).alias("host"), url_rules.path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("judged", url_rules.judge(spark, F.col("host"), F.col("path"), rules))
    return judged.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's leaf and proof in a Merkle tree per source, and whether the proof still leads to the root.

    To show that a change is found, every fifth document, chosen by its id's
    checksum, is verified with the letters A-Z of its text in lower case.
    """
    docs = read_table(spark, tables_dir, "documents")
    others = ("doc_id", "source", "lang", "n_chars")
    changed = merkle.digest(*others, F.translate("text", ascii_uppercase, ascii_lowercase))
    leaves = docs.select(
        "doc_id", "source", merkle.digest(*others, "text").alias("leaf"), F.when(_remainder(5) == 0, changed).alias("changed")
    )
    proven = merkle.with_proofs(leaves)
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
