"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closekit.llm.columns import unused_name
from closekit.sources.staging import checkpointed

# Parts that the documents of a source and size class are dealt to, so no source sits in one task.
_PARTS = 100
# Size classes for each doubling of the size.
_CLASSES = 8
# A document is long if it holds more than one part in this many of its source's words.
_LONG = 100
# Offsets of the running sum that are tried for each source.
_OFFSETS = 24


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: float = 3.0) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has ``source`` (each once) and ``source_size``. Sources in code point
    order, NULL last, get ``weights`` in turn and share the sum of all sizes. No target
    exceeds ``most_copies`` times its source's size; what is above goes to the other
    sources by weight, again until none is above. Adds ``target``.

    Sources are capped in the order of size for weight, smallest first, so one sorted
    pass finds the level that the rest share. The rows here are one per source.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    turn = F.array(*map(F.lit, weights))
    weighed = sizes.withColumn("weight", F.element_at(turn, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
    every = Window.partitionBy(F.lit(0))
    tightest = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    # The share per weight left if all tighter sources are capped.
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    free = weighed.withColumn("level", level).withColumn("held", F.col("cap") < F.col("level") * F.col("weight"))
    shared = free.withColumn("share", F.min(F.when(~F.col("held"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(every))
    return shared.select("source", "source_size", F.when(F.col("held"), F.col("cap")).otherwise(F.col("share.level") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: float = 3.0, seed: int = 11
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` has ``doc_id``, ``text``, ``source``; other columns are ignored. Returns
    one row per row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (see ``source_targets``) and ``copies``.

    A document of a source is expected ``target / source_size`` times. These are summed
    along the source from one offset, and a document is taken once for each whole number
    that the sum crosses with it. Documents stand in order of size, in classes about a
    tenth apart, so that all sizes are taken at the same rate; inside a class the order is
    that of a hash. Of a few offsets, the one whose words come nearest to the target is
    used. Offsets are hashes too, so reruns agree. Documents without words are taken zero
    times.

    A document with over a hundredth of its source's words can spoil the target alone. These
    few are drawn first, and the expected copies of all others make up for what they
    took too much or too little.

    The running sum is made in three steps: counts by source and part; sums over those
    few counts; places inside each part. So a source may hold most of the rows.
    """
    sized = checkpointed(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("mark"))
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    known = _with(sized, targets).withColumn("long", F.col("size") * _LONG > F.col("source_size"))
    size_class = F.floor(F.log2(F.greatest("size", F.lit(1))) * _CLASSES)
    part = F.struct("long", (size_class * _PARTS + F.pmod("mark", F.lit(_PARTS))).alias("part"))
    dealt = known.withColumn("part", part)
    totals = dealt.groupBy("source", "part").agg(F.sum((F.col("size") > 0).cast("long")).alias("rows"))
    along = Window.partitionBy("source", "part.long").orderBy("part.part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("of"), F.col("part").alias("of_part"), F.coalesce(F.sum("rows").over(along), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "part").orderBy(F.col("size") == 0, "mark", "doc_id")
    placed = checkpointed(
        dealt.withColumn("nth", F.row_number().over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
        .select("doc_id", "source", "size", "source_size", "target", "long", (F.col("start") + F.col("nth")).alias("place"))
    )
    first = _drawn(placed.where("long").withColumn("rate", F.col("target") / F.col("source_size")), seed)
    taken = first.groupBy("source").agg(F.sum("size").alias("long_size"), F.sum(F.col("size") * F.col("copies")).alias("long_taken"))
    left = F.col("target") - F.coalesce("long_taken", F.lit(0))
    rate = left / F.nullif(F.col("source_size") - F.coalesce("long_size", F.lit(0)), F.lit(0))
    others = _with(placed.where("NOT long"), taken).withColumn("rate", F.greatest(F.least(rate, F.lit(float(most_copies))), F.lit(0.0)))
    return first.unionByName(_drawn(others, seed + _OFFSETS))


def _with(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Add what is known of each row's source, where anything is."""
    return rows.join(by_source.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _drawn(placed: DataFrame, seed: int) -> DataFrame:
    """Draw each row about ``rate`` times by its ``place``, from the offset that suits its source best."""

    def crossed(offset: Column) -> Column:
        steps = F.floor(F.col("place") * F.col("rate") + offset) - F.floor((F.col("place") - 1) * F.col("rate") + offset)
        return F.when(F.col("size") > 0, steps).otherwise(0).cast("long")

    offsets = [F.pmod(F.xxhash64("source", F.lit(seed + i)), F.lit(1_000_003)) / 1_000_003 for i in range(_OFFSETS)]
    tried = placed.groupBy("source").agg(
        *(F.sum(F.col("size") * crossed(o)).alias(f"words{i}") for i, o in enumerate(offsets)),
        F.sum(F.col("size") * F.col("rate")).alias("wanted"),
    )
    miss = [F.struct(F.abs(F.col(f"words{i}") - F.col("wanted")).alias("miss"), o.alias("offset")) for i, o in enumerate(offsets)]
    chosen = tried.select("source", F.array_min(F.array(*miss))["offset"].alias("offset"))
    return _with(placed, chosen).select("doc_id", "source", "size", "source_size", "target", crossed(F.col("offset")).alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: float = 3.0, seed: int = 11) -> DataFrame:
    """The documents of the mix, each as often as ``mix_sources`` takes it.

    All columns of ``docs`` stay. Rows without a ``doc_id`` cannot be looked up and are
    left out; rows that repeat a ``doc_id`` are each taken as often as the most taken one.
    """
    copies = mix_sources(docs, weights, most_copies, seed).where("copies > 0 AND doc_id IS NOT NULL")
    times = unused_name(docs, "times")
    taken = docs.join(copies.groupBy("doc_id").agg(F.max("copies").cast("int").alias(times)), "doc_id")
    nth = unused_name(taken, "nth")
    return taken.withColumn(nth, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns)
