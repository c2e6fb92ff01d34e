"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.llm.columns import unused_name
from closekit.llm.components import connected_components
from closekit.sources.staging import checkpointed

SEED = 42
# Shingles whose bits are counted at once, which bounds the memory for a very long text.
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats counted.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle is one shingle. No words, or no text, give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else (words,)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start : start + _BLOCK].view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` as a column, its 64 bits held in a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        marks = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(marks.view(np.int64))

    return of(text)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, links chained.

    Returns one row per row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored): ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` of the group. NULL and blank texts share fingerprint zero and group
    like any other; a NULL ``doc_id`` gets its group's id, NULL if no member has one.

    Two fingerprints within ``max_bits`` (an even number) have a value halfway
    between them. So every distinct fingerprint is listed under all values within
    half the distance, and fingerprints that meet under a value are linked in a
    chain. Copies are one fingerprint before that, and at most 65 distinct ones
    (for two bits) can meet under a value, so no group grows with the corpus.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    marked = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = _ball_links(prints.select("fingerprint"), max_bits)
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = grouped.join(first, "component").select("fingerprint", "component_id")
    return marked.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _ball_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of fingerprints that chain together all that lie within ``max_bits`` of each other."""
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    met = prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    return (
        met.selectExpr("fingerprint a", "lag(fingerprint) OVER (PARTITION BY variant ORDER BY fingerprint) b")
        .where(F.col("b").isNotNull())
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    The columns of ``docs`` are kept. Repeated rows of one ``doc_id`` stay as one
    row. Rows without a ``doc_id`` cannot be told apart by a group and are kept.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    nth = unused_name(docs, "nth")
    numbered = docs.join(dropped, "doc_id", "left_anti").withColumn(
        nth, F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(0)))
    )
    return numbered.where((F.col(nth) == 1) | F.col("doc_id").isNull()).select(docs.columns)
