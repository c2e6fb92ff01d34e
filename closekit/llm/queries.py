"""Reports over whole corpus tables, one ``(spark, folder)`` function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm import credentials as cred
from closekit.llm import personal_data as personal
from closekit.llm.decontamination import benchmark_overlaps
from closekit.llm.labelled import held_out
from closekit.llm.mixing import mix_sources
from closekit.llm.quality import fit_quality, quality
from closekit.llm.repeated_text import remove_repeats
from closekit.llm.repeated_words import remove_repeated_words
from closekit.llm.simhash import near_duplicates
from closekit.llm.token_alignment import align_tokens, link_support
from closekit.llm.toxicity import fit_toxicity, toxicity
from closekit.llm.vector_forest import near_vectors
from closekit.sources.staging import new_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near duplicates."""
    groups = near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many emails, addresses, cards and phones it holds, and where they and revealing words are."""
    found = personal.personal_data(_table(spark, folder, "documents"))
    # Words that reveal a value lie outside of it, so the order of start alone is total between both lists.
    every = F.array_sort(
        F.concat("spans", "revealing"), lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    )
    return found.select(
        "doc_id",
        *(_count(F.col("spans"), k) for k in personal.KINDS),
        F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
        _joined(F.when(F.size("revealing") == 0, F.col("spans")).otherwise(every)).alias("spans"),
    )


def credentials_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many credentials of each form it holds, and where they and random keys are."""
    names = F.array(*map(F.lit, cred.KINDS))
    found = cred.credentials(_table(spark, folder, "documents")).withColumn(
        "spans",
        F.transform("spans", lambda s: F.struct(F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
    )
    form = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *(_count(F.col("spans"), k) for k in cred.KINDS[:3]),
        F.sha2(_joined(form), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def _scored(docs: DataFrame, score: Column, limit: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels"))
    return _scored(docs, toxicity(F.col("text"), model, docs), 0.5)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    return _scored(docs, quality(F.col("text"), fit_quality(docs, _table(spark, folder, "labels"))), 0.3)


def repeated_text_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many bytes repeated passages of 200 bytes cover, and a digest of what is left."""
    cut = remove_repeats(_table(spark, folder, "documents"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label and the first of its group."""
    groups = near_vectors(_table(spark, folder, "embeddings"), min_cosine=0.93)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, by its source's target."""
    mix = mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of a benchmark item, with the item and the place."""
    return benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def aligned_tokens_of_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how a byte-level and a sentencepiece vocabulary cut it, and how common those links are.

    ``tokenizers`` is the folder of both vocabularies, by default that of ``TOKENIZER_DIR``.
    """
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in names]
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(_table(spark, folder, "documents"), *paths).withColumn("groups_sha256", digest).drop("groups")
    held = new_location(spark, "aligned_tokens")
    aligned.write.parquet(held)
    return link_support(spark.read.parquet(held)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def repeated_words_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words earlier passages of 20 words cover, and a digest of what is left."""
    cut = remove_repeated_words(_table(spark, folder, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
