"""Aligning the tokens that two tokenizers cut the same text into.

Both token sequences are lists of ascending end offsets in the same bytes, so aligning
them is a merge. Binary searches along diagonals of the merge cut it into pieces of equal
work that need nothing from each other; each piece emits the overlaps of its tokens, and
the places where both sequences end together join the pieces into groups.
"""

from __future__ import annotations

import base64
import json
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Merge steps of one piece, text characters that are aligned at once, and those whose pairs are counted together.
_PIECE = 1 << 18
_AT_ONCE = 1_000_000
_TOGETHER = 16_000_000


def _byte_of_sign() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the signs from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE vocabulary, from a ``.json`` file of tokenizers or a ``.tiktoken`` file of ranks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as lines:
            if path.endswith(".json"):
                stored = json.load(lines)
                special = {t["id"] for t in stored["added_tokens"]}
                signs = _byte_of_sign()
                ranks = {bytes(signs[s] for s in t): i for t, i in stored["model"]["vocab"].items() if i not in special}
            else:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
        self._encoding = tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A sentencepiece vocabulary, which puts a space before the text itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = []
        for i in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(i)
            self.tokens.append(bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> ByteLevel | Pieces:
    """The vocabulary in a file, read once per process."""
    return Pieces(path) if path.endswith(".model") else ByteLevel(path)


def diagonals(a: np.ndarray, b: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """How much of ``a`` and of ``b`` is merged after every ``step`` steps; of equal ends, ``a``'s comes first."""
    steps = np.append(np.arange(0, len(a) + len(b), step), len(a) + len(b))
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while np.any(low < high):
        open_ = low < high
        middle = (low + high) // 2
        first = np.zeros(len(steps), dtype=bool)
        first[open_] = a[middle[open_]] <= b[steps[open_] - middle[open_] - 1]
        low = np.where(open_ & first, middle + 1, low)
        high = np.where(open_ & ~first, middle, high)
    return low, steps - low


@dataclass
class Overlaps:
    """Token numbers of every overlapping pair, and how many tokens of each side end at every common end."""

    of_a: np.ndarray
    of_b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray


def merge(a: np.ndarray, b: np.ndarray, step: int = _PIECE) -> Overlaps:
    """Merge two ascending lists of token ends that reach the same last end, piece by piece."""
    at_a, at_b = diagonals(a, b, step)
    parts = []
    for a0, a1, b0, b1 in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        # Every step but the second of two equal ends closes one stretch of text, which one token of each side covers.
        beside_a = b0 + np.searchsorted(b[b0:b1], a[a0:a1], side="left")
        passed = a0 + np.searchsorted(a[a0:a1], b[b0:b1], side="right")
        common = (passed > 0) & (a[passed - 1] == b[b0:b1])
        alone = np.flatnonzero(~common)
        ends = np.flatnonzero(common)
        parts.append(
            (
                np.concatenate((np.arange(a0, a1), passed[alone])),
                np.concatenate((beside_a, b0 + alone)),
                passed[ends],
                b0 + ends + 1,
            )
        )
    return Overlaps(*map(np.concatenate, zip(*parts)))


@lru_cache(maxsize=4)
def _written(size: int) -> list[str]:
    """Every id as text, followed by each sign that can stand behind it."""
    return [f"{i}{sign}" for i in range(size) for sign in ",|;"]


def write_groups(a: np.ndarray, b: np.ndarray, found: Overlaps, first: np.ndarray, size: int) -> list[str]:
    """``a1,a2|b1;a3|b2`` for every text; ``first`` has each text's first group, and the end."""
    count_a, count_b = np.diff(found.cut_a, prepend=0), np.diff(found.cut_b, prepend=0)
    place_a = np.arange(len(a)) + np.repeat(found.cut_b - count_b, count_a)
    place_b = np.arange(len(b)) + np.repeat(found.cut_a, count_b)
    signs = np.zeros(len(a) + len(b), dtype=np.int64)
    signs[place_a], signs[place_b] = 3 * a, 3 * b
    signs[place_a[found.cut_a - 1]] += 1
    signs[place_b[found.cut_b - 1]] += 2
    ends = np.concatenate(([0], found.cut_a + found.cut_b))[first].tolist()
    words = list(map(_written(size).__getitem__, signs.tolist()))
    return ["".join(words[low:high])[:-1] for low, high in zip(ends[:-1], ends[1:])]


_ROW = {
    "batch": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
    "groups": pa.string(), "pairs": pa.list_(pa.int64()), "times": pa.list_(pa.int32()),
}


def _align(number: int, ids: list, texts: list[str], tokens_a: ByteLevel | Pieces, tokens_b: ByteLevel | Pieces) -> pa.RecordBatch:
    """Align all texts in one merge; those that a tokenizer does not give back whole have no tokens."""
    codes = []
    for vocab in (tokens_a, tokens_b):
        encoded = vocab.encode(texts)
        codes.append([c if t and b"".join(map(vocab.tokens.__getitem__, c)) == b" " + t.encode() else [] for t, c in zip(texts, encoded)])
    whole = [bool(a) and bool(b) for a, b in zip(*codes)]
    sides = []
    for side, vocab in zip(codes, (tokens_a, tokens_b)):
        kept = [c if ok else [] for c, ok in zip(side, whole)]
        flat = np.fromiter((i for c in kept for i in c), dtype=np.int64, count=sum(map(len, kept)))
        lengths = np.fromiter(map(len, vocab.tokens), dtype=np.int64, count=len(vocab.tokens))
        sides.append((flat, np.cumsum(lengths[flat]), np.concatenate(([0], np.cumsum([len(c) for c in kept])))))
    (a, ends_a, text_a), (b, ends_b, text_b) = sides
    found = merge(ends_a, ends_b)
    first = np.searchsorted(found.cut_a, text_a, side="left") + (text_a > 0)
    size = max(len(tokens_a.tokens), len(tokens_b.tokens))
    groups = write_groups(a, b, found, first, size) if len(a) else [""] * len(texts)
    text_of = np.searchsorted(text_a, found.of_a, side="right") - 1
    pair = (a[found.of_a] << 32) | b[found.of_b]
    order = np.lexsort((pair, text_of))
    text_of, pair = text_of[order], pair[order]
    new = np.flatnonzero(np.diff(text_of, prepend=-1) | np.diff(pair, prepend=-1))
    times = np.diff(np.append(new, len(pair)))
    of_text = pa.array(np.searchsorted(text_of[new], np.arange(len(texts) + 1)), pa.int32())
    columns = {
        "batch": np.full(len(texts), number),
        "doc_id": ids,
        "n_a": np.diff(text_a),
        "n_b": np.diff(text_b),
        "n_groups": np.diff(first),
        "n_links": np.bincount(text_of, minlength=len(texts)),
        "groups": groups,
        "pairs": pa.ListArray.from_arrays(of_text, pa.array(pair[new])),
        "times": pa.ListArray.from_arrays(of_text, pa.array(times, pa.int32())),
    }
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, _ROW[n]) for n, c in columns.items()], list(_ROW))


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of two vocabularies over a space and each whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The paths name a
    ``.json`` or ``.tiktoken`` file of a byte-level vocabulary or a ``.model`` file of
    sentencepiece, readable on every executor. Returns one row per row: ``doc_id``, the
    numbers of tokens, groups and links (overlapping pairs), ``groups`` (ids of both sides
    between common ends, ``a1,a2|b1;a3|b2``), ``pairs`` (each different pair of linked
    ids, the first one in the upper 32 bits), how many ``times`` each is linked, and
    ``batch``, a number for the texts whose pairs are counted together.

    NULL and empty texts, and texts that a vocabulary does not give back byte by byte,
    have no tokens. Special tokens written in a text are ordinary text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_a, tokens_b = vocabulary(path_a), vocabulary(path_b)
        ids, texts, size = [], [], 0
        number, counted = secrets.randbits(63), 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                texts.append(text.as_py() or "")
                ids.append(doc_id)
                size += len(texts[-1])
                if size >= _AT_ONCE:
                    yield _align(number, ids, texts, tokens_a, tokens_b)
                    counted += size
                    ids, texts, size = [], [], 0
                    if counted >= _TOGETHER:
                        number, counted = secrets.randbits(63), 0
        if ids:
            yield _align(number, ids, texts, tokens_a, tokens_b)

    shape = "batch long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, shape)


def _weigh(held: pd.DataFrame, support: pd.DataFrame) -> pd.DataFrame:
    """Look up every pair of the texts of one batch in that batch's pairs."""
    support = support.sort_values("pair")
    known, texts, best = (support[c].to_numpy() for c in ("pair", "texts", "best"))
    sums = []
    for pairs, times in zip(held["pairs"], held["times"]):
        at = np.searchsorted(known, pairs)
        sums.append((int(times[best[at]].sum()), int((times * texts[at]).sum())) if len(pairs) else (0, 0))
    out = held.drop(columns=["batch", "pairs", "times"])
    out["n_best"], out["count_sum"] = zip(*sums)
    return out


def link_support(aligned: DataFrame) -> DataFrame:
    """Compare each text's links with how many texts of the corpus hold the same pair of ids.

    ``aligned`` is a stored result of ``align_tokens``, since it is read twice; further
    columns stay. Replaces ``pairs`` and ``times`` by ``n_best``, the links whose pair is
    the most held one of its first id, ties included, and ``count_sum``, the sum over all
    links of the texts that hold their pair.

    Pairs are counted per batch of texts before they are shuffled. Each batch gets back
    the counts of its own pairs alone, so no task ever holds those of the whole corpus.
    """
    in_batch = aligned.select("batch", F.explode("pairs").alias("pair")).groupBy("batch", "pair").agg(F.count("*").alias("texts"))
    totals = in_batch.groupBy("pair").agg(F.sum("texts").alias("texts"))
    first = F.shiftright("pair", 32)
    most = totals.groupBy(first.alias("first")).agg(F.max("texts").alias("most"))
    support = totals.join(most, first == F.col("first")).select("pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    wanted = in_batch.select(F.col("batch").alias("of_batch"), "pair").join(support, "pair")
    kept = [f for f in aligned.schema.fields if f.name not in ("batch", "pairs", "times")]
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.groupBy("batch").cogroup(wanted.groupBy("of_batch")).applyInPandas(_weigh, f"{shape}, n_best long, count_sum long")
