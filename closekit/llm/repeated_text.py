"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.run_index import repeated_starts
from closekit.sources.staging import checkpointed

# An odd multiplier of the rolling hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at once; the low bits of a hash give way to a position in such a piece.
_PIECE = 1 << 18
_POSITION = np.uint64((1 << 20) - 1)
# Bytes of one index, and the spans of one gram above which windows are counted instead.
_INDEX_BYTES = 40_000
_INDEX_SPANS = 2_000


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes at every position."""
    up, down = _powers(2 * _PIECE)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    out = (sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def anchors(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose one ``gram`` inside every ``length``-byte window, by the window's bytes alone.

    ``ends`` has for each position the end of its text; windows beyond it do not
    count. Returns for each chosen gram its hash and the first and last start of the
    windows that chose it. Equal windows choose the same gram.
    """
    hashes = _gram_hashes(data, gram)
    # The smallest hash wins; among equal ones the leftmost, since the position fills the low bits.
    least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, length - gram + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(data) - length + 1], least[span - width :])
    starts = np.flatnonzero(np.arange(len(least)) + length <= ends[: len(least)])
    at = (least[starts] & _POSITION).astype(np.int64)
    turn = np.flatnonzero(np.diff(at, prepend=-1))
    if not len(turn):
        return (np.zeros(0, dtype=np.int64),) * 3
    return hashes[at[turn]].view(np.int64), starts[turn], starts[np.append(turn[1:], len(at)) - 1]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _anchor_rows(length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of ``doc``, ``gram``, ``span`` (hash of all bytes of its windows) and ``at`` (their starts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begins = _bytes_of(batch.column("text"))
            keys = batch.column("doc").to_numpy(zero_copy_only=False)
            parts = []
            for low in range(0, len(data) - length + 1, _PIECE):
                piece = data[low : low + _PIECE + length - 1]
                of = np.searchsorted(begins, np.arange(low, low + len(piece)), side="right")
                grams, first, last = anchors(piece, begins[of] - low, length, gram)
                text = piece.tobytes()
                digest = xxhash.xxh3_64_intdigest
                spans = np.array([digest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())], dtype=np.uint64)
                doc = of[first] - 1
                parts.append((doc, grams, spans.view(np.int64), first + low - begins[doc], last + low - begins[doc]))
            if not parts:
                continue
            doc, grams, spans, first, last = map(np.concatenate, zip(*parts))
            order = np.lexsort((spans, grams, doc))
            doc, grams, spans = doc[order], grams[order], spans[order]
            new = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(grams, prepend=0) | np.diff(spans, prepend=0))
            at = np.stack((first[order], last[order]), axis=1).astype("<i4")
            offsets = pa.array(np.append(new, len(doc)) * 8, pa.int32())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": pa.array(keys[doc[new]], pa.int64()),
                    "gram": pa.array(grams[new], pa.int64()),
                    "span": pa.array(spans[new], pa.int64()),
                    "at": pa.Array.from_buffers(pa.binary(), len(new), [None, offsets.buffers()[1], pa.py_buffer(at.tobytes())]),
                }
            )

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress ``text`` before it is shuffled; NULL is empty."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [packer.compress((t.as_py() or "").encode()) for t in batch.column("text")]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.binary()))


def _slice_spans(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut the wanted spans out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(*(batch.column(c) for c in ("doc", "text", "wanted"))):
                data = zstandard.decompress(text.as_py())
                rows = [(w["gram"], w["unique"], *np.frombuffer(w["at"], "<i4")[:2].tolist()) for w in wanted.as_py()]
                grams, unique, first, last = zip(*rows)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc": pa.array([doc.as_py()] * len(rows), pa.int64()),
                        "gram": pa.array(grams, pa.int64()),
                        "unique": pa.array(unique, pa.bool_()),
                        "first": pa.array(first, pa.int32()),
                        "piece": pa.array([data[a : b + length] for a, b in zip(first, last)], pa.binary()),
                    }
                )

    return run


def _as_runs(starts: np.ndarray) -> bytes:
    """Sorted positions as first and last of each unbroken run."""
    cut = np.flatnonzero(np.diff(starts) > 1)
    return np.stack((starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]), axis=1).astype("<i4").tobytes()


def _repeats_in_index(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = repeated_starts(list(group["piece"]), length)
        rows = [(d, _as_runs(s + f)) for d, u, f, s in zip(group["doc"], group["unique"], group["first"], found) if u and len(s)]
        return pd.DataFrame(rows, columns=["doc", "at"])

    return run


def _windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A digest of every window of each span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, first, piece, unique in zip(*(batch.column(c).to_pylist() for c in ("doc", "first", "piece", "unique"))):
                n = len(piece) - length + 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc": pa.array([doc] * n, pa.int64()),
                        "start": pa.array(range(first, first + n), pa.int32()),
                        "unique": pa.array([unique] * n, pa.bool_()),
                        "window": pa.array([xxhash.xxh3_128_digest(piece[i : i + length]) for i in range(n)], pa.binary()),
                    }
                )

    return run


def repeated_windows(docs: DataFrame, length: int = 200, gram: int = 64) -> DataFrame:
    """Where a ``length``-byte string starts that starts anywhere else in the corpus too.

    ``docs`` has ``doc`` (a long naming the text) and ``text``. Returns ``doc`` and
    ``at``: first and last start of each run of such strings, as 32-bit integers.

    Every window names one gram inside it by its own bytes, so equal windows meet
    under one gram, and only about one gram in 70 bytes is shuffled. Where the windows
    around a gram are the same in all places, they all repeat. What differs around a
    repeated gram is put, once for each different span, into small run-length indexes
    that find the exact ends of the matches. A gram with more spans than an index
    takes has its windows counted by digest instead, which any number of tasks share.
    """
    rows = docs.mapInArrow(_anchor_rows(length, gram), "doc long, gram long, span long, at binary")
    times = F.length("at") / 8
    seen = rows.groupBy("gram").agg(F.sum(times).alias("times"), F.min("span").alias("low"), F.max("span").alias("high"))
    seen = seen.where("times > 1").select("gram", (F.col("low") != F.col("high")).alias("mixed"))
    hits = checkpointed(
        rows.join(seen, "gram").select("doc", "at", F.when(F.col("mixed"), F.col("gram")).alias("gram"), F.when(F.col("mixed"), F.col("span")).alias("span"))
    )
    mixed = hits.where("gram IS NOT NULL")
    spans = checkpointed(
        mixed.groupBy("gram", "span").agg(F.sum(times).alias("times"), F.min(F.struct("doc", "at")).alias("one"))
    )
    many = spans.groupBy("gram").agg(F.count("*").alias("spans"))
    wanted = (
        spans.select("one.doc", F.struct("gram", (F.col("times") == 1).alias("unique"), "one.at").alias("want"))
        .groupBy("doc")
        .agg(F.collect_list("want").alias("wanted"))
    )
    packed = docs.select("doc", "text").mapInArrow(_pack, "doc long, text binary").dropDuplicates(["doc"])
    pieces = (
        packed.join(wanted, "doc")
        .mapInArrow(_slice_spans(length), "doc long, gram long, unique boolean, first int, piece binary")
        .join(many, "gram")
    )
    pieces = checkpointed(pieces)
    few = pieces.where(F.col("spans") <= _INDEX_SPANS)
    total = few.agg(F.sum(F.length("piece"))).first()[0] or 0
    indexes = 1 + total // _INDEX_BYTES
    index = F.pmod(F.xxhash64("gram"), F.lit(indexes)).alias("index")
    edges = few.select(index, "doc", "unique", "first", "piece").groupBy("index").applyInPandas(
        lambda g: _repeats_in_index(length)(g), "doc long, at binary"
    )
    windows = pieces.where(F.col("spans") > _INDEX_SPANS).mapInArrow(
        _windows(length), "doc long, start int, unique boolean, window binary"
    )
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    single = F.udf(lambda start: int(start).to_bytes(4, "little") * 2, "binary")
    hot = windows.where("unique").join(twice, "window").select("doc", single("start").alias("at"))
    whole = mixed.join(spans.where("times > 1").select("gram", "span"), ["gram", "span"]).select("doc", "at")
    return hits.where("gram IS NULL").select("doc", "at").unionByName(whole).unionByName(edges).unionByName(hot)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts anywhere else too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are UTF-8
    bytes, NULL is empty, and a match never runs from one text into the next.
    Overlapping strings count, and all are judged on the texts as given, so every
    copy of a repeated passage goes. Returns one row per row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs), ``kept``
    (the bytes left, in one piece; a cut may fall inside a character).
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    repeated = repeated_windows(keyed, length)
    by_doc = repeated.groupBy("doc").agg(F.collect_list("at").alias("at"))
    packed = keyed.select("doc_id", "doc", "text").mapInArrow(_pack, "doc_id long, doc long, text binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, at in zip(*(batch.column(c) for c in ("doc_id", "text", "at"))):
                data = zstandard.decompress(text.as_py())
                runs = np.frombuffer(b"".join(at.as_py() or ()), "<i4").reshape(-1, 2)
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(edge, runs[:, 0], 1)
                np.add.at(edge, runs[:, 1] + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((doc_id.as_py(), len(data), len(data) - len(kept), n_spans, kept))
            if out:
                columns = zip(*out)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return packed.join(by_doc, "doc", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
