"""Restoring disguised words with a character model and a noisy channel."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a written sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
_SIGN_COST, _SKIP_COST, _REPEAT_COST = 1.0, 6.0, 0.5
# Signs that often stand before or after a word as punctuation.
_PUNCTUATION = "!(|"

# Symbols of the model: 0 for anything between words, a-z, and five classes for all other letters.
_SYMBOLS = 32
_CODES = np.zeros(256, dtype=np.int64)
_CODES[97:123] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 5

_SPACED = re.compile(r"(?<![\w@$!|+(€])(?:[^\W_]|[@$!|+(€])(?:[ ._*-](?:[^\W_]|[@$!|+(€])(?![^\W_]|[@$!|+(€]))+")
_EDGE = re.compile(r"^[^\w@$!|+(€]+|[^\w@$!|+(€]+$")
_TRIPLE = re.compile(r"(.)\1\1", re.S)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, over every text of ``docs``.

    The counts form one table of fixed size, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                code = _CODES[np.frombuffer(f"  {text.as_py() or ''} ".lower().encode(), dtype=np.uint8)]
                total += np.bincount((code[:-2] * _SYMBOLS + code[1:-1]) * _SYMBOLS + code[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})

    table = np.full(_SYMBOLS**3, 0.5)
    counted = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for cell, n in counted.collect():
        table[cell] += n
    table = table.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    return np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)


def _code(letter: str) -> int:
    return int(_CODES[letter.encode()[-1]])


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind ``word``, in lower case.

    Every sign offers the letters it may stand for, or may be mere decoration, or
    punctuation at either end; a letter written three times or more may be meant once
    or twice; a space may end a word or not. The best path under the letter model and
    the costs of these changes is taken.
    """
    word = word.lower()
    inner = [i for i, c in enumerate(word) if c.isalnum()] or [0]
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", word, re.S):
        sign, n = run[1], len(run[0])
        options: list[tuple[float, str]] = []
        if sign.isalpha():
            options = [(0.0, sign * n)] if n < 3 else [(_REPEAT_COST, sign), (_REPEAT_COST, 2 * sign)]
        elif sign == " ":
            options = [(0.0, ""), (0.0, " ")]
        else:
            outside = sign in _PUNCTUATION and not inner[0] < run.start() < inner[-1]
            options = [(0.0 if outside else _SKIP_COST * n, "")] + [(_SIGN_COST * n, letter * min(n, 2)) for letter in SIGNS.get(sign, "")]
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for cost, letters in options:
                x, y, new = a, b, score - cost
                for letter in letters:
                    z = _code(letter)
                    new += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in ahead or new > ahead[x, y][0]:
                    ahead[x, y] = (new, text + letters)
        paths = ahead
    return max((score + float(model[a, b, 0]), text) for (a, b), (score, text) in paths.items())[1]


class Restorer:
    """Plain words of a text. Remembers words it has seen, up to a fixed number."""

    def __init__(self, model: np.ndarray, remembered: int = 200_000):
        self.model, self.remembered, self.seen = model, remembered, {}

    def __getstate__(self) -> dict:
        return {"model": self.model, "remembered": self.remembered, "seen": {}}

    def words(self, text: str) -> set[str]:
        """The distinct words of ``text`` in lower case, disguised ones restored."""
        tokens = set(text.split())
        # A word of one letter may stand at either end of a spaced word, so it is read without them too.
        runs = {re.sub(r"[._*-]", " ", m[0]) for m in _SPACED.finditer(text)}
        spaced = {part for run in runs for part in (run, run[2:], run[:-2]) if " " in part}
        tokens |= spaced
        seen, out = self.seen, set()
        for token in tokens:
            word = seen.get(token)
            if word is None:
                word = self._plain(token)
                if len(seen) >= self.remembered:
                    seen.clear()
                seen[token] = word
            if token in spaced:
                out.update(word.split())
            else:
                out.add(word)
        out.discard("")
        return out

    def _plain(self, token: str) -> str:
        word = _EDGE.sub("", token).lower()
        if word.isalpha() and not _TRIPLE.search(word):
            return word
        if not any(c.isalpha() for c in word):
            return ""
        return restore(word, self.model)
