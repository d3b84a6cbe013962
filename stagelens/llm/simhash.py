"""Near-duplicate documents by SimHash fingerprints that differ in two bits at most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.llm.components import connected_components
from stagelens.llm.staging import lookup, only_kept, staged

HASH_SEED = 42
MAX_DISTANCE = 2
# Hashes whose bits are counted at once; bounds the memory that a very long text takes.
HASHES_AT_ONCE = 1 << 16
LOWER_HALF = (1 << 32) - 1
# Fingerprints that share a half and are still compared one by one.
LARGEST_BUCKET = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words are split at ASCII white space.
    A text of fewer words than a shingle is one shingle; without any word the
    fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    total = len(words) - width + 1
    hashes = (xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles)
    set_in = np.zeros(64, dtype=np.int64)
    for first in range(0, total, HASHES_AT_ONCE):
        block = np.fromiter(hashes, dtype="<u8", count=min(HASHES_AT_ONCE, total - first))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > total, bitorder="little").view("<i8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text", hashed: bool = False
) -> DataFrame:
    """The fingerprint of every row of ``docs``: doc_id, fingerprint (long), and if ``hashed`` text_hash (long)."""
    hashes = ["text_hash"] if hashed else []

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            columns = [batch.column(0), pa.array(values, pa.int64()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", *hashes])

    own_hash = [F.xxhash64(text_column).alias(name) for name in hashes]
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_column, *own_hash)
    return rows.mapInArrow(of_batches, ", ".join(f"{name} long" for name in ("doc_id", "fingerprint", *hashes)))


def _single_bits(first: int, last: int) -> Column:
    """An array of the 64-bit values that have one bit set, from bit ``first`` to before ``last``."""
    return F.array(*(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(first, last)))


def _lookups(distinct: DataFrame) -> DataFrame:
    """The segment values under which each fingerprint looks for others: fingerprint, segment, value, flipped.

    Two bits can differ in three ways.  If none or one of them is in the lower
    half, a ball of one bit around that half finds the other fingerprint; if
    both are, the upper halves are equal.  Of two halves one bit apart, only
    the one that has the bit looks for the other, so just its set bits are flipped.
    """
    own = F.col("fingerprint")
    lower, upper = own.bitwiseAND(F.lit(LOWER_HALF)), F.shiftrightunsigned(own, 32)
    set_bits = F.filter(_single_bits(0, 32), lambda bit: bit.bitwiseAND(own) != 0)
    ball = F.transform(set_bits, lambda bit: F.struct(F.lit(0).alias("segment"), lower.bitwiseXOR(bit).alias("value"), F.lit(True).alias("flipped")))
    exact = F.array(*(F.struct(F.lit(n).alias("segment"), half.alias("value"), F.lit(False).alias("flipped")) for n, half in enumerate((lower, upper))))
    return distinct.select("fingerprint", F.inline(F.concat(exact, ball)))


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all ``distinct`` fingerprints within two bits of each other.

    One table for each half of the fingerprints is searched for all values of
    a small Hamming ball, and the matches are kept if their whole distance is
    two bits at most.  Where more than ``LARGEST_BUCKET`` fingerprints share a
    half, those that look there are linked by :func:`dense_links` instead, so
    the pairs of a dense group are never built.
    """
    key = ["segment", "value"]
    lookups = _lookups(distinct)
    table = lookups.where("not flipped").select(*key, F.col("fingerprint").alias("a"))
    crowded = staged(table.groupBy(*key).count().where(F.col("count") > LARGEST_BUCKET).select(*key), "crowded-buckets")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    matches = lookups.withColumnRenamed("fingerprint", "b").join(crowded, key, "left_anti").join(table, key)
    near = matches.where((F.col("flipped") | (F.col("a") < F.col("b"))) & (distance <= MAX_DISTANCE)).select("a", "b")
    return near.union(dense_links(lookups.join(crowded, key, "left_semi").select("fingerprint").distinct()))


def dense_links(distinct: DataFrame) -> DataFrame:
    """The same links as :func:`near_links`, at an even cost however many fingerprints are close together.

    Each fingerprint is entered under itself and all values one bit away, so
    two that are at most two bits apart meet under at least one entry, and all
    that meet there are within two bits.  An entry keeps the flipped bits of
    its members in one bit mask, and each member is linked to the smallest.
    """
    own = distinct.select(F.col("fingerprint").alias("entry"), F.lit(0).cast("long").alias("bit"))
    near = distinct.select("fingerprint", F.explode(_single_bits(0, 64)).alias("bit")).select(
        F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("entry"), "bit"
    )
    met = (
        own.union(near)
        .groupBy("entry")
        .agg(F.bit_or("bit").alias("flipped"), F.max(F.col("bit") == 0).alias("itself"))
        .where(F.bit_count("flipped") + F.col("itself").cast("int") > 1)
    )
    flipped = F.filter(_single_bits(0, 64), lambda bit: bit.bitwiseAND(F.col("flipped")) != 0)
    members = F.transform(flipped, lambda bit: bit.bitwiseXOR(F.col("entry")))
    members = F.when(F.col("itself"), F.array_append(members, F.col("entry"))).otherwise(members)
    linked = met.select(members.alias("members")).select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    return linked.where(F.col("a") != F.col("b"))


def _with_groups(rows: DataFrame, *values: str) -> DataFrame:
    """``rows`` of ``fingerprints`` with ``values`` of their groups: component_id, or label, which no two groups share."""
    distinct = staged(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents")),
        "distinct-fingerprints",
    )
    components = connected_components(near_links(distinct.select("fingerprint")))
    labelled = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    smallest = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("fingerprints")
    )
    named = lookup(labelled, smallest, "label", "fingerprints", distinct.count())
    found = lookup(rows, named.select("fingerprint", *values, "documents"), "fingerprint", "documents", rows.count())
    return found.select(*rows.columns, *values)


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of two bits at most.

    Returns one row per row of ``docs``: doc_id, fingerprint (long) and
    component_id, the smallest id that can be reached.  Equal fingerprints
    are merged first, so copies cost one entry together.  Null and empty
    texts have the fingerprint zero and are linked like any other.  Rows
    without an id get a component too, named by its smallest id if there is
    one.  Other columns are ignored.
    """
    rows = staged(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    return _with_groups(rows, "component_id")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near copies, one with the smallest id; all columns are kept."""
    rows = staged(fingerprints(docs, shingle_words, id_column, text_column, hashed=True), "fingerprints")
    grouped = staged(_with_groups(rows, "label"), "groups")
    # Nulls come first in the order of structs, so a row without an id says so before it.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = grouped.groupBy("label").agg(F.min(row).alias("first")).select("first.doc_id", "first.text_hash")
    first = first.toDF("first_id", "first_hash")
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    marks = grouped.join(first, same, "left").select("doc_id", "text_hash", F.col("first_hash").isNotNull().alias("kept"))
    return only_kept(docs, marks, id_column, F.xxhash64(text_column))
