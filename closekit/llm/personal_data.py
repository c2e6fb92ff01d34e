"""Finding and removing personal data, and the words that give it away."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.columns import unused_name
from closekit.sources.staging import checkpointed, new_location

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_RUN = re.compile(r"[0-9]")
_WORD = re.compile(r"\w+")

_SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Disclosure:
    """When a word near a protected value gives it away.

    ``near_words`` on either side of a value are its context. A word's disclosure is
    the part of the value's information that the word carries: 1 if it stands near that
    value alone, 0 if it says nothing. From ``generalise`` on a word is replaced by its
    class, from ``remove`` on it is cut. Most values are too rare to prove that a word
    belongs to them, so a word counts if it goes with values of that kind more often
    than chance explains. Chance alone is expected to let ``by_chance`` words through.
    """

    near_words: int = 8
    by_chance: float = 1.0
    generalise: float = 0.85
    remove: float = 0.95


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all emails, IP addresses, card and phone numbers, in order of start."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        low = at
        while low > done and text[low - 1].isascii() and (text[low - 1].isalnum() or text[low - 1] in "._%+-"):
            low -= 1
        host = _DOMAIN.match(text, at + 1)
        if host and low < at:
            done = host.end()
            found.append((low, 0, done))
        at = text.find("@", max(done, at + 1))
    if _DIGIT_RUN.search(text):
        if text.count(".") > 2:
            for m in _IP.finditer(text):
                parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
                if all(len(p) < 4 and int(p) <= 255 for p in parts):
                    found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((m.start(), 3, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def _words_before(text: str, start: int, near: int) -> list[re.Match]:
    """The last ``near`` words before ``start``, looked for as far back as needed."""
    reach = 16 * near
    while True:
        low = max(0, start - reach)
        words = list(_WORD.finditer(text, low, start))
        # The first word of a view may be cut off, so it counts only at the start of the text.
        if low == 0 or len(words) > near:
            return words[-near:]
        reach *= 4


def _contexts(text: str, spans: list[tuple[int, int, str]], near: int) -> Iterator[tuple[int, str, str, int, int]]:
    """For each protected value: its hash and kind, and the words around it with their places."""
    starts = [s for s, _, _ in spans]
    furthest = list(accumulate((e for _, e, _ in spans), max))

    def protected(word: re.Match) -> bool:
        before = bisect_left(starts, word.end())
        return before > 0 and furthest[before - 1] > word.start()

    for start, end, kind in spans:
        words = [*_words_before(text, start, near), *islice(_WORD.finditer(text, end), near)]
        value = xxhash.xxh64_intdigest(f"{kind}:{text[start:end].lower()}".encode()) - (1 << 63)
        for m in words:
            if not protected(m):
                yield value, kind, m[0].lower(), m.start(), m.end()


def _scan(near: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, near_by = [], []
            for text in batch.column("text").to_pylist():
                found = base_spans(text or "")
                spans.append([{"kind": k, "start": s, "end": e} for s, e, k in found])
                near_by.append([dict(zip(("value", "of", "word", "start", "end"), c)) for c in _contexts(text or "", found, near)])
            kept = [batch.column(c) for c in ("doc_id", "doc", "copy")]
            kinds = (
                pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
                pa.list_(pa.struct([("value", pa.int64()), ("of", pa.string()), ("word", pa.string()), ("start", pa.int32()), ("end", pa.int32())])),
            )
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(spans, kinds[0]), pa.array(near_by, kinds[1])], ["doc_id", "doc", "copy", "spans", "near"]
            )

    return run


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word stands, each counted ``times``, added up within the task as far as memory allows."""
    counts: Counter = Counter()
    for batch in batches:
        for text, times in zip(batch.column("text"), batch.column("times").to_pylist()):
            words = set(_WORD.findall((text.as_py() or "").lower()))
            counts.update(words if times == 1 else dict.fromkeys(words, times))
            if len(counts) > 300_000:
                yield pa.RecordBatch.from_pydict({"word": pa.array(counts), "n": pa.array(counts.values(), pa.int64())})
                counts.clear()
    yield pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})


def personal_data(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """Find personal data in whole texts, and the words near it that reveal it.

    ``docs`` has ``doc_id``, ``text``; other columns are ignored. Returns one row per
    row: ``doc_id``, ``doc`` (a hash naming the row), ``spans`` (``kind``, ``start``,
    ``end`` in code points, end exclusive) of emails, IP addresses, card and phone
    numbers, and ``revealing``, the like for words of kind ``generalise`` or
    ``remove``. NULL and empty texts have none.

    How much a word reveals is estimated from all different texts: in how many the word
    stands, in how many it stands by the value, and in how many by any value of its kind.
    Copies of a text count once.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"), F.xxhash64("text").alias("copy"))
    span, near = "struct<kind:string,start:int,end:int>", "struct<value:long,of:string,word:string,start:int,end:int>"
    found = checkpointed(
        rows.mapInArrow(_scan(disclosure.near_words), f"doc_id long, doc long, copy long, spans array<{span}>, near array<{near}>")
    )
    near_by = found.select("doc", "copy", F.explode("near").alias("n")).select("doc", "copy", "n.*")
    pairs = near_by.select("value", "of", "word", "copy").distinct().groupBy("value", "of", "word").agg(F.count("*").alias("together"))
    values = near_by.select("value", "copy").distinct().groupBy("value").agg(F.count("*").alias("of_value"))
    by_kind = near_by.select("of", "word", "copy").distinct().groupBy("of", "word").agg(F.count("*").alias("by_kind"))
    words = checkpointed(_words_of_different_texts(rows, found))
    every = F.lit(float(max(2, found.select("copy").distinct().count())))
    # 1 - (bits still missing once the word is known) / (bits of the value)
    missing = F.log2(F.greatest(F.col("of_word") / F.col("together"), F.lit(1.0)))
    bits = F.log2(F.greatest(every / F.col("of_value"), F.lit(2.0)))
    telling = (
        pairs.join(_words_of_kinds(by_kind, words, disclosure.by_chance), ["of", "word"]).join(values, "value")
        .withColumn("part", 1 - missing / bits)
        .where(F.col("part") >= disclosure.generalise)
        .select("value", "word", F.when(F.col("part") >= disclosure.remove, "remove").otherwise("generalise").alias("kind"))
    )
    revealing = (
        near_by.join(telling, ["value", "word"])
        .groupBy("doc", "start", "end")
        .agg(F.max("kind").alias("kind"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("r"))
        .select("doc", F.transform("r", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("revealing"))
    )
    none = F.array().cast(_SPANS)
    return found.select("doc_id", "doc", "spans").join(revealing, "doc", "left").select(
        "doc_id", "doc", "spans", F.coalesce("revealing", none).alias("revealing")
    )


def _words_of_different_texts(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``word``, ``of_word``: in how many different texts it stands.

    All texts are counted where they lie. Of every repeated one a single row is counted
    once more, to take its further copies off again. The repeated ones are stored as a
    table, whose size Spark knows: it broadcasts a small one, so that no text is shuffled.
    """
    stored = new_location(rows.sparkSession, "repeated_texts")
    repeated = found.groupBy("copy").agg(F.min("doc").alias("doc"), (1 - F.count("*")).alias("times")).where("times < 0")
    repeated.write.parquet(stored)
    repeated = rows.sparkSession.read.schema("copy long, doc long, times long").parquet(stored)
    further = rows.select("doc", "text").join(repeated, "doc").dropDuplicates(["doc"]).select("text", "times")
    every = rows.select("text", F.lit(1).cast("long").alias("times"))
    counts = every.mapInArrow(_word_counts, "word string, n long").unionByName(further.mapInArrow(_word_counts, "word string, n long"))
    return counts.groupBy("word").agg(F.sum("n").alias("of_word"))


def _words_of_kinds(by_kind: DataFrame, words: DataFrame, by_chance: float) -> DataFrame:
    """``of``, ``word``, ``of_word`` of the words that stand by values of a kind more often than chance explains."""
    n_words, places = words.agg(F.count("*"), F.sum("of_word")).first()
    usual = by_kind.groupBy("of").agg((F.sum("by_kind") / F.lit(float(places or 1))).alias("usual"))
    share = F.col("by_kind") / F.col("of_word")
    # Chernoff's bound for so many of the word's texts, in bits.
    surprise = F.col("of_word") * (
        share * F.log2(share / F.col("usual")) + F.when(share < 1, (1 - share) * F.log2((1 - share) / (1 - F.col("usual")))).otherwise(0.0)
    )
    needed = math.log2(max(1, n_words) * len(KINDS) / by_chance)
    return (
        by_kind.join(words, "word").join(F.broadcast(usual), "of")
        .where((share > F.col("usual")) & (surprise >= needed))
        .select("of", "word", "of_word")
    )


def _masked(text: str, spans: list[dict]) -> str:
    """``text`` with every span replaced; spans that overlap go as one, marked by the first of them."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] < done:
            done = max(done, s["end"])
            continue
        word = text[s["start"] : s["end"]]
        mark = {"remove": "", "generalise": "<NUMBER>" if word.isdigit() else "<NAME>" if word[0].isupper() else "<WORD>"}
        out += [text[done : s["start"]], mark.get(s["kind"], f"<{s['kind'].upper()}>")]
        done = s["end"]
    return "".join((*out, text[done:]))


def sanitise(docs: DataFrame, disclosure: Disclosure = Disclosure()) -> DataFrame:
    """Replace personal data in ``text`` by its kind, and revealing words by their class or nothing.

    All rows and columns stay; overlapping spans are replaced as one, by the kind of the first.
    """
    found = personal_data(docs, disclosure).where("size(revealing) > 0").select("doc", "revealing").dropDuplicates(["doc"])
    key, more = unused_name(docs, "key"), unused_name(docs, "more")

    @F.pandas_udf("string")
    def masked(texts: pd.Series, revealing: pd.Series) -> pd.Series:
        out = []
        for text, words in zip(texts, revealing):
            spans = [{"kind": k, "start": s, "end": e} for s, e, k in base_spans(text or "")]
            spans += list(words) if words is not None else []
            out.append(_masked(text, spans) if spans else text)
        return pd.Series(out, dtype=object)

    named = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    joined = named.join(found.select(F.col("doc").alias(key), F.col("revealing").alias(more)), key, "left")
    return joined.withColumn("text", masked("text", more)).select(docs.columns)
