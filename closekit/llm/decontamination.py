"""Finding benchmark passages in training texts by spaced seeds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that a seed compares (1) and skips (0), so a replaced word can fall into a gap.
# Whichever fifth of 10 to 20 words is replaced, one of these seeds fits between them.
SEEDS = ("101111", "11011001", "1011001001", "1010010101")
# The start of a short item, which has to stand in a text word for word.
SHORT_SEED = "11111"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHIFT = 1 << 39
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class Overlap:
    """When a text holds a passage: ``share`` of ``words`` words in a row stand at the same places.

    An item with fewer words is held as a whole by that share, one with fewer than
    ``whole_below`` only word for word. One with fewer than ``least_words`` is too common
    a phrase to identify a benchmark and is never held.
    """

    words: int = 20
    share: float = 0.8
    whole_below: int = 10
    least_words: int = 5

    def needed(self, span: int) -> float:
        """How many of ``span`` words have to be equal."""
        return span if span < self.whole_below else self.share * span


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word of a text, without case and punctuation."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _WORD_BYTE[data]
    turn = np.flatnonzero(np.diff(inside))
    starts, ends = turn[::2], turn[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    out = (sums[ends] - sums[starts]) * down[starts]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(29))


_powers_kept: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    if not _powers_kept or len(_powers_kept[0]) < n:
        size = max(n, 1 << 17)
        rows = []
        for factor in (_BASE, _INVERSE):
            row = np.full(size, factor, dtype=np.uint64)
            row[0] = 1
            rows.append(np.multiply.accumulate(row))
        _powers_kept[:] = rows
    return _powers_kept


def _seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """A hash of the compared words of ``seed`` at every place."""
    n = len(words) - len(seed) + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    if n > 0:
        for i, used in enumerate(seed):
            if used == "1":
                out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
        out ^= out >> np.uint64(32)
    return out


class Passages:
    """Benchmark items ready to be looked up in texts. Holds one bounded block of them."""

    def __init__(self, items: list[tuple[int, str]], overlap: Overlap):
        self.overlap = overlap
        self.ids, self.words = [], []
        for item_id, text in items:
            words = word_hashes(text or "")
            if len(words) >= overlap.least_words:
                self.ids.append(item_id)
                self.words.append(words)
        self.tables = []
        short = [len(w) < overlap.whole_below for w in self.words]
        for seed in (*SEEDS, SHORT_SEED):
            # Short items are looked up by their start alone, the others by every place.
            hashes = [_seed_hashes(w, seed)[: 1 if is_short else None] if is_short == (seed == SHORT_SEED) else w[:0] for w, is_short in zip(self.words, short)]
            item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.zeros(0, int)])
            flat = np.concatenate(hashes or [np.zeros(0, np.uint64)])
            order = np.argsort(flat, kind="stable")
            bits = max(16, int(len(flat)).bit_length() + 5)
            known = np.zeros(1 << bits, dtype=bool)
            known[flat >> np.uint64(64 - bits)] = True
            self.tables.append((seed, flat[order], item[order], place[order], known, np.uint64(64 - bits)))

    def found_in(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Item id, first word, words compared and words equal of the best overlap with each held item."""
        words = word_hashes(text or "")
        pairs = []
        for seed, flat, item, place, known, shift in self.tables:
            hashes = _seed_hashes(words, seed)
            at = np.flatnonzero(known[hashes >> shift])
            if not len(at):
                continue
            low = np.searchsorted(flat, hashes[at], side="left")
            many = np.searchsorted(flat, hashes[at], side="right") - low
            at, low, many = at[many > 0], low[many > 0], many[many > 0]
            hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            # Item and shift in one number, so that equal pairs are quickly found.
            pairs.append(np.unique((item[hit] << 40) + np.repeat(at, many) - place[hit] + _SHIFT))
        if not pairs:
            return []
        found = np.unique(np.concatenate(pairs))
        items, shifts = found >> 40, (found & ((1 << 40) - 1)) - _SHIFT
        cuts = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
        best = (self._best_overlap(words, int(items[low]), shifts[low:high]) for low, high in zip(cuts[:-1], cuts[1:]))
        return [row for row in best if row]

    def _best_overlap(self, words: np.ndarray, item: int, shifts: np.ndarray) -> tuple[int, int, int, int] | None:
        """The best overlap of one item, laid over the text at each of the given shifts."""
        wanted = self.words[item]
        span = min(self.overlap.words, len(wanted))
        best = None
        together = max(1, 1_000_000 // len(wanted))
        for start in range(0, len(shifts), together):
            at = shifts[start : start + together, None] + np.arange(len(wanted))
            inside = (at >= 0) & (at < len(words))
            same = inside & (words[np.clip(at, 0, len(words) - 1)] == wanted)
            sums = [np.cumsum(np.pad(x, ((0, 0), (1, 0))), axis=1) for x in (same, inside)]
            equal, whole = (x[:, span:] - x[:, :-span] for x in sums)
            equal = np.where(whole == span, equal, -1)
            top = int(equal.argmax())
            n_equal = int(equal.flat[top])
            if n_equal >= self.overlap.needed(span) and (best is None or n_equal > best[3]):
                row, place = divmod(top, equal.shape[1])
                best = (self.ids[item], int(at[row, place]), span, n_equal)
        return best


def _blocks(benchmark: DataFrame, overlap: Overlap, block_bytes: int) -> Iterator[Passages]:
    """The benchmark in blocks of about ``block_bytes`` of text, so any size of it can be looked up."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Passages([tuple(r) for r in mine.collect()], overlap)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap(), block_bytes: int = 8_000_000
) -> DataFrame:
    """Find the texts that hold passages of a benchmark, also with some words replaced.

    ``docs`` has ``doc_id``, ``text``; ``benchmark`` has ``item_id``, ``text``; other
    columns are ignored. Returns one row per text and item held: ``doc_id``,
    ``item_id``, ``first_word`` (place of the best overlap in the text), ``n_words``
    compared there and ``n_equal``. NULL and short texts hold nothing.

    Each seed hashes some of the words in a short window and skips others. The texts'
    hashes are looked up in the benchmark's, and around every hit the words of both are
    compared in place. The benchmark goes to the tasks in blocks of bounded size, one
    pass over the texts for each, so the texts themselves are never shuffled.
    """
    found = None
    for passages in _blocks(benchmark, overlap, block_bytes):
        part = _look_up(docs, passages)
        found = part if found is None else found.unionByName(part)
    return found


def _look_up(docs: DataFrame, passages: Passages) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(i, *hit) for i, text in zip(ids, batch.column("text")) for hit in shared.value.found_in(text.as_py())]
            if rows:
                names = ["doc_id", "item_id", "first_word", "n_words", "n_equal"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    )


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, overlap: Overlap = Overlap(), block_bytes: int = 8_000_000
) -> DataFrame:
    """Drop the texts that hold a passage of the benchmark; the rest keep all their columns."""
    for passages in _blocks(benchmark, overlap, block_bytes):
        docs = docs.where(_holds_none(docs, passages))
    return docs


def _holds_none(docs: DataFrame, passages: Passages) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(passages)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not shared.value.found_in(t) for t in texts], dtype=bool)

    return clean("text")
