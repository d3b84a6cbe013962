"""Find documents that are a known licence, or that name one in a line, by canonical digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.llm.licence_texts import HEADERS, KNOWN_TEXTS

# What follows "copyright" or the list mark "(c)" where a licence speaks of them and no holder is named.
NO_HOLDER = (
    r"also|and|are|disclaimers?|doctrines|holders?|if|in|interests?|is|laws?|licen[cs]es?|like|lines?|notices?|of|on|or|"
    r"owners?|ownership|patent|permission|representations|resulting|statements?|the(?: software| library|$)|those|to|"
    r"treaty|under|you"
)
# Lines that say who holds the copyright, and since when.  Others that begin with the word belong to the licence.
COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}]*(?:(?:copyright(?![\p{L}\p{N}])|\(c\)|©)[^\p{L}\p{N}]*"
    rf"(?!(?:{NO_HOLDER})(?![\p{{L}}\p{{N}}]))[\p{{L}}\p{{N}}]|all rights reserved)"
)
NOT_A_WORD = r"[^\p{L}\p{N}\n]+"
# Spellings that mean the same, as published guidelines for matching licences list them.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "cheque": "check",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilise": "utilize",
    "whilst": "while",
}
# Where a licence names its holder in the middle of a sentence, and what then stands for any holder.
HOLDERS = {
    r"neither the names? of (?:\S+ ){1,20}?nor the names of (?:\S+ ){1,8}?may be": "neither holder nor contributors may be",
    r"this software is provided by (?:\S+ ){1,20}?as is": "this software is provided by holder as is",
    r"in no event shall (?:\S+ ){1,20}?be liable": "in no event shall holder be liable",
}


def canonical_lines(text: Column) -> Column:
    """The lines of ``text`` without what licence texts may differ in; none for null.

    Letters are lower-cased, copyright lines and empty ones go, punctuation
    and white space become single spaces, and equivalent spellings become one.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    lines = F.filter(F.split(lowered, "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))
    words = F.regexp_replace(F.array_join(lines, "\n"), NOT_A_WORD, " ")
    for spelling, same in EQUIVALENT.items():
        words = F.replace(words, F.lit(spelling), F.lit(same))
    return F.filter(F.transform(F.split(words, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _joined(lines: Column) -> Column:
    return F.array_join(lines, " ")


def _digest(words: Column) -> Column:
    """The digest of a whole text, given as its canonical lines in one, whoever holds its copyright."""
    for holder, same in HOLDERS.items():
        words = F.regexp_replace(words, holder, same)
    return F.sha2(words, 256)


def known_digests(docs: DataFrame, known: Sequence[tuple[str, str]]) -> DataFrame:
    """The digest of each known text's canonical form: digest, licence."""
    texts = docs.sparkSession.createDataFrame(list(known), "licence string, text string")
    digests = texts.select(_digest(_joined(canonical_lines(F.col("text")))).alias("digest"), "licence")
    return digests.groupBy("digest").agg(F.min("licence").alias("licence"))


def _headers_in(words: Column, docs: DataFrame, headers: Sequence[tuple[str, str]]) -> Column:
    """The licences whose ``headers`` stand in ``words``, the canonical lines of a text in one."""
    texts = docs.sparkSession.createDataFrame(list(headers), "licence string, text string")
    passages = texts.select("licence", _joined(canonical_lines(F.col("text"))).alias("words")).collect()
    bounded = F.concat(F.lit(" "), words, F.lit(" "))
    found = (F.when(F.contains(bounded, F.lit(f" {p.words} ")), F.lit(p.licence)) for p in passages)
    return F.array_compact(F.array(*found, F.lit(None).cast("string")))


def scan_licences(
    docs: DataFrame,
    known: Sequence[tuple[str, str]] = tuple(KNOWN_TEXTS),
    id_column: str = "doc_id",
    text_column: str = "text",
    headers: Sequence[tuple[str, str]] = tuple(HEADERS),
) -> DataFrame:
    """Look up each document, and each of its lines, among the ``known`` licence texts.

    Returns one row per row of ``docs``: the id, ``licence`` if the document
    as a whole is a known text, else null, and ``notices``, the sorted
    licences that single lines or ``headers`` name.  Only entire texts match:
    a document that quotes part of a licence does not.  Headers run over
    several lines and are found wherever these break, but not in a known text,
    which may quote its own.  The lists of texts and headers are fixed, so
    the digests are broadcast.  Null and empty texts match nothing.
    Rows that repeat an id share what is found in any of them.
    """
    lined = docs.select(F.col(id_column).alias("_id"), canonical_lines(F.col(text_column)).alias("lines"))
    texts = lined.select("_id", "lines", _joined(F.col("lines")).alias("words"))

    def entry(kind: str, digest: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), digest.alias("digest"))

    entries = F.concat(
        F.array(entry("whole", _digest(F.col("words")))),
        F.transform("lines", lambda line: entry("line", F.sha2(line, 256))),
        F.transform(_headers_in(F.col("words"), docs, headers), lambda licence: entry("header", licence)),
    )
    # What is found in a header is a licence by name already, so it stands for itself.
    names = docs.sparkSession.createDataFrame([(n, n) for n in {n for n, _ in headers}], "digest string, licence string")
    looked_up = F.broadcast(known_digests(docs, known).union(names))

    def licences(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("licence"))

    found = (
        texts.select("_id", F.inline(entries))
        .join(looked_up, "digest")
        .groupBy("_id")
        .agg(
            F.min(licences("whole")).alias("licence"),
            F.collect_set(licences("line")).alias("in_lines"),
            F.collect_set(licences("header")).alias("in_headers"),
        )
    )
    none = F.array().cast("array<string>")
    in_headers = F.when(F.col("licence").isNull(), F.col("in_headers")).otherwise(none)
    found = found.select("_id", "licence", F.sort_array(F.array_union("in_lines", in_headers)).alias("notices"))
    ids = docs.select(id_column)
    return ids.join(found, F.col(id_column).eqNullSafe(F.col("_id")), "left").select(
        id_column, "licence", F.coalesce("notices", none).alias("notices")
    )
