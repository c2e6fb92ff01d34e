"""Removing word sequences that stood earlier in a corpus, found by anchors at the places of a difference cover.

A difference cover is a set of places modulo a period that holds two places of every
distance. So wherever two equal passages start, within one period there is a spot where
both lie on a cover place. Only short windows at cover places, the anchors, are hashed
and compared; the passages around equal anchors are then compared word by word in hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.sources.staging import new_location

# Places of a difference cover, by period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SENT = "bucket int, docs binary, marks binary, begins binary, keys binary, details binary, at binary, known binary"
_HITS = "doc long, mark int, apart boolean, at int"


def period_for(window: int) -> int:
    """The longest period that leaves an anchor a third of the window."""
    return max(p for p in COVERS if p == 1 or 3 * p <= 2 * window)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of every word between ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


class _Sequences:
    """Hashes of any runs of words, each from two sums."""

    def __init__(self, words: np.ndarray):
        factors = np.full((2, len(words) + 1), [[_BASE], [_INVERSE]], dtype=np.uint64)
        factors[:, 0] = 1
        up, self._down = np.multiply.accumulate(factors, axis=1)
        self._sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * up[:-1], out=self._sums[1:])

    def between(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[high] - self._sums[low]) * self._down[low])


class _Chunk:
    """The words of several texts in a row, in order of document; a text given twice counts once."""

    def __init__(self, texts: dict[tuple[int, int], np.ndarray]):
        keys = sorted(texts)
        self.docs = np.array([k[0] for k in keys], dtype=np.int64)
        self.marks = np.array([k[1] for k in keys], dtype=np.int32)
        self.words = np.concatenate([texts[k] for k in keys])
        self.begins = np.concatenate(([0], np.cumsum([len(texts[k]) for k in keys])))

    def sent(self, at: np.ndarray, keys: np.ndarray, details: np.ndarray, buckets: int) -> pa.RecordBatch:
        """Rows for each bucket. What repeats inside the chunk is known already and only its first sighting is compared."""
        order = np.lexsort((details, keys))
        again = np.zeros(len(order), dtype=bool)
        again[1:] = (keys[order[1:]] == keys[order[:-1]]) & (details[order[1:]] == details[order[:-1]])
        first, known = order[~again], at[order[again]]
        of = (keys[first] % np.uint64(buckets)).astype(np.int64)
        first = first[np.argsort(of, kind="stable")]
        cuts = np.searchsorted(np.sort(of), np.arange(buckets + 1))
        rows = []
        for bucket in range(buckets):
            mine, seen = first[cuts[bucket] : cuts[bucket + 1]], known[known % buckets == bucket]
            if not len(mine) and not len(seen):
                continue
            here = np.unique(np.searchsorted(self.begins, np.concatenate((at[mine], seen)), side="right") - 1)
            parts = (self.docs[here], self.marks[here], self.begins[here].astype("<u4"), keys[mine], details[mine], at[mine].astype("<u4"), seen.astype("<u4"))
            rows.append((bucket, *(p.tobytes() for p in parts)))
        names = [c.split()[0] for c in _SENT.split(", ")]
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "bucket" else pa.binary()) for n, c in zip(names, columns)], names)


def _anchors(chunk: _Chunk, window: int, buckets: int) -> pa.RecordBatch:
    """The anchors of a chunk, each with a hash of all words that a window around it can hold."""
    period = period_for(window)
    width = window - period + 1
    sizes = np.diff(chunk.begins)
    begin, end = np.repeat(chunk.begins[:-1], sizes), np.repeat(chunk.begins[1:], sizes)
    place = np.arange(len(chunk.words))
    at = np.flatnonzero(np.isin((place - begin) % period, COVERS[period]) & (place + width <= end))
    low, high = np.maximum(begin[at], at - period + 1), np.minimum(end[at], at + window)
    hashes = _Sequences(chunk.words)
    around = hashes.between(low, high) + ((at - low) * 2 * window + high - at).astype(np.uint64)
    return chunk.sent(at, hashes.between(at, at + width), around, buckets)


def _windows(chunk: _Chunk, wanted: dict[tuple[int, int], np.ndarray], window: int, buckets: int) -> pa.RecordBatch:
    """All windows of a chunk that hold one of the wanted anchors."""
    marked = np.zeros(len(chunk.words) + window + 1, dtype=np.int32)
    for doc, mark, begin, end in zip(chunk.docs.tolist(), chunk.marks.tolist(), chunk.begins[:-1].tolist(), chunk.begins[1:].tolist()):
        anchors = wanted[doc, mark]
        np.add.at(marked, begin + np.maximum(0, anchors - period_for(window) + 1), 1)
        np.add.at(marked, begin + np.minimum(anchors, end - begin - window) + 1, -1)
    at = np.flatnonzero(np.cumsum(marked) > 0)
    return chunk.sent(at, _Sequences(chunk.words).between(at, at + window), _Sequences(_mixed(chunk.words)).between(at, at + window), buckets)


def _in_chunks(
    batches: Iterator[pa.RecordBatch], window: int, together: int, send: Callable[..., pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gather texts of at least one window, compressed or not, until there are enough to compare."""
    texts, wanted, size = {}, {}, 0
    for batch in batches:
        places = batch.column("at") if "at" in batch.schema.names else [None] * batch.num_rows
        for doc, mark, text, at in zip(batch.column("doc").to_pylist(), batch.column("mark").to_pylist(), batch.column("text"), places):
            data = text.as_py() or ""
            data = zstandard.decompress(data) if isinstance(data, bytes) else data.encode()
            words = word_hashes(data)
            if len(words) < window:
                continue
            texts[doc, mark] = words
            if at is not None:
                wanted[doc, mark] = np.array(at.as_py(), dtype=np.int64)
            size += len(data)
            if size >= together:
                yield send(_Chunk(texts), wanted)
                texts, wanted, size = {}, {}, 0
    if texts:
        yield send(_Chunk(texts), wanted)


def _settle(rows: pa.Table) -> pa.Table:
    """Compare the hashes of one bucket.

    Gives the places seen earlier with the same key and detail, and ``apart`` those
    first seen with their detail while their key stands elsewhere with another one.
    """
    parts = {name: [] for name in ("keys", "details", "doc", "mark", "at", "known")}
    for row in rows.select(["docs", "marks", "begins", "keys", "details", "at", "known"]).to_pylist():
        begins = np.frombuffer(row["begins"], "<u4")
        for places, known in ((row["at"], False), (row["known"], True)):
            at = np.frombuffer(places, "<u4")
            of = np.searchsorted(begins, at, side="right") - 1
            parts["doc"].append(np.frombuffer(row["docs"], "<i8")[of])
            parts["mark"].append(np.frombuffer(row["marks"], "<i4")[of])
            parts["at"].append((at - begins[of]).astype(np.int32))
            parts["known"].append(np.full(len(at), known))
            for name in ("keys", "details"):
                parts[name].append(np.zeros(len(at), np.uint64) if known else np.frombuffer(row[name], "<u8"))
    keys, details, doc, mark, at, known = (np.concatenate(p) for p in parts.values())
    fresh = np.flatnonzero(~known)
    fresh = fresh[np.argsort(keys[fresh])]
    same = keys[fresh[1:]] == keys[fresh[:-1]]
    shared = fresh[np.append(same, False) | np.append(False, same)]
    shared = shared[np.lexsort((at[shared], mark[shared], doc[shared], details[shared], keys[shared]))]
    new_key = np.diff(keys[shared], prepend=~keys[shared[:1]]) != 0
    new = new_key | (np.diff(details[shared], prepend=0) != 0)
    first = shared[np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
    # The first sighting itself may come twice, from a row that the corpus holds twice.
    later = (doc[shared] != doc[first]) | (mark[shared] != mark[first]) | (at[shared] != at[first])
    several = np.bincount(np.cumsum(new_key), weights=new)[np.cumsum(new_key)] > 1
    hits = np.concatenate((np.flatnonzero(known), shared[later], shared[new & several]))
    apart = np.arange(len(hits)) >= len(hits) - np.count_nonzero(new & several)
    return pa.table({"doc": doc[hits], "mark": mark[hits], "apart": apart, "at": at[hits]})


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [packer.compress((t.as_py() or "").encode()) for t in batch.column("text")]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Leave out the words that the found places cover."""
    for batch in batches:
        out = []
        for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "text", "found"))):
            words = zstandard.decompress(text.as_py()).split()
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            if found.is_valid:
                np.add.at(edge, np.maximum(0, found.values.field("low").to_numpy()), 1)
                np.add.at(edge, np.minimum(len(words), found.values.field("high").to_numpy()), -1)
            kept = [w for w, gone in zip(words, (np.cumsum(edge) > 0).tolist()) if not gone]
            out.append((doc_id.as_py(), len(words), len(words) - len(kept), b" ".join(kept).decode()))
        if out:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_words(docs: DataFrame, window: int = 20, together: int = 16_000_000, in_group: int = 1_000_000) -> DataFrame:
    """Cut every word covered by ``window`` words in a row that stood earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Earlier is a smaller
    ``doc_id``, or an earlier start in the same document, so the first of all copies stays
    whole. Words end at ASCII white space and are compared as they are; windows are judged
    on the texts as given. Returns one row per row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept`` (the words left, joined by one space). NULL and blank texts have no words. A
    NULL ``doc_id`` comes before all others, documents of one ``doc_id`` are ordered by a
    hash of their text, and a row that is given twice counts as one document.

    Each task compares ``together`` bytes of its own texts first and sends one sighting of each anchor, so a
    passage that very many documents share reaches a group once per task. Anchors with the
    same words all around them are settled there. Where the surroundings differ, the
    windows that hold the anchor are compared in a second round of the same kind. About
    ``in_group`` hashes meet in one group.
    """
    named = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash("text").alias("mark"), "text"
    )
    before = period_for(window) - 1
    # An anchor for about every 20 bytes of text.
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // (20 * in_group)
    sent = named.select("doc", "mark", "text").mapInArrow(
        lambda rows: _in_chunks(rows, window, together, lambda chunk, _: _anchors(chunk, window, groups)), _SENT
    )
    stored = new_location(docs.sparkSession, "repeated_words")
    sent.repartition(groups, "bucket").groupBy("bucket").applyInArrow(_settle, _HITS).write.parquet(stored)
    hits = docs.sparkSession.read.schema(_HITS).parquet(stored)

    # Both joins below read the texts from one shuffle.
    texts = named.select("doc_id", "doc", "mark", "text").mapInArrow(_compress, "doc_id long, doc long, mark int, text binary")
    unclear = hits.where("apart").groupBy("doc", "mark").agg(F.collect_list("at").alias("at"))
    more = 1 + hits.where("apart").count() * period_for(window) // (2 * in_group)
    compared = texts.join(unclear, ["doc", "mark"]).mapInArrow(
        lambda rows: _in_chunks(rows, window, together, lambda chunk, wanted: _windows(chunk, wanted, window, more)), _SENT
    )
    repeated = compared.repartition(more, "bucket").groupBy("bucket").applyInArrow(_settle, _HITS)
    high = (F.col("at") + window).alias("high")
    covered = hits.where("NOT apart").select("doc", "mark", (F.col("at") - before).alias("low"), high).unionByName(
        repeated.where("NOT apart").select("doc", "mark", F.col("at").alias("low"), high)
    )
    by_doc = covered.groupBy("doc", "mark").agg(F.collect_list(F.struct("low", "high")).alias("found"))
    return texts.join(by_doc, ["doc", "mark"], "left").mapInArrow(
        lambda rows: _cut(rows, window), "doc_id long, n_words long, n_removed long, kept string"
    )
