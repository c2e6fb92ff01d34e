"""Removal of repeated word sequences against counting every window."""

from __future__ import annotations

import random

import pytest

from closekit.llm.repeated_words import COVERS, period_for, remove_repeated_words


def plain(rows: list[tuple], window: int) -> dict:
    """Kept words by document, found by looking at every window in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        out[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


def test_covers_hold_every_distance():
    for period, places in COVERS.items():
        assert {(a - b) % period for a in places for b in places} == set(range(period))
    assert period_for(20) == 13


@pytest.mark.parametrize(("window", "together"), [(20, 32_000_000), (20, 1), (5, 3000), (2, 500)])
def test_removal_equals_looking_at_every_window(spark, window, together):
    rng = random.Random(window)
    words = ["".join(rng.choices("abcdé", k=3)) for _ in range(300)]
    passages = [rng.choices(words, k=rng.choice([window, window + 1, window + 9, 3 * window])) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = [p for _ in range(rng.randint(1, 3)) for p in (rng.choices(words, k=rng.randint(0, 25)), rng.choice(passages))]
        made = [w for p in parts for w in p]
        for _ in range(rng.choice([0, 0, 1, 3])):
            made[rng.randrange(len(made))] = "changed"
        texts.append(rng.choice([" ", "\n", " \t"]).join(made))
    texts += [texts[3], texts[3], "ha " * 90, "ha " * 40, None, "", " \n", " ".join(words * 20)]
    rows = list(enumerate(texts)) + [(None, texts[5]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = remove_repeated_words(docs, window, together, in_group=40).collect()
    assert len(found) == len(rows)
    want = plain(rows, window)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == want


def test_no_documents_give_no_rows(spark):
    assert remove_repeated_words(spark.createDataFrame([], "doc_id long, text string, doc int")).count() == 0
