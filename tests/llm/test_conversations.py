"""Conversation repair against an exhaustive search. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from closekit.llm import conversations
from closekit.llm.conversations import repair_report, repaired

TURNS = "conv_id long, turn long, role string, text string, place int"
NAMES = {"u": "user", "a": "assistant"}


def best_repair(rows: list[tuple[str, str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Cost, letters and lines of the cheapest repair of (role, text, fault) rows, found by trying every edit."""

    @lru_cache(None)
    def rest(i: int, said: str, inserts: int) -> tuple:
        tries = []
        if i == len(rows) and said in ("", "a"):
            tries.append((0, "", ()))
        due = "a" if said == "u" else "u"
        if inserts < 3:
            cost, letters, lines = rest(i, due, inserts + 1)
            tries.append((cost + 3, "I" + letters, (f"{NAMES[due]}:", *lines)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, letters, lines = rest(i + 1, said, 0)
            tries.append((cost + 4, "D" + letters, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role[0] == due or (role[0] == "s" and said == ""):
                    cost, letters, lines = rest(i + 1, role[0], 0)
                    tries.append((cost + more, "K" + letters, (f"{role}:{text}", *lines)))
                cost, letters, lines = rest(i + 1, due, 0)
                tries.append((cost + more + 3, "R" + letters, (f"{NAMES[due]}:{text}", *lines)))
        return min(tries) if tries else (1 << 30, "", ())

    return rest(0, "", 0)


def expected(turns: list[tuple]) -> dict:
    rows = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for _, t, r, x, _ in turns))
    seen, marked = set(), []
    for _, _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = {t for _, t, *_ in turns if t is not None}
    cost, letters, lines = best_repair(marked)
    faults = [f for *_, f in marked]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{k: faults.count(k) for k in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
        "cost": cost,
        "audit": letters,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def made_up(rng: random.Random, conv: int | None, length: int) -> list[tuple]:
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "é.", "So it is. ", "Well"]
    turns = [rng.choice([None, *range(6)]) if rng.random() < 0.1 else i for i in range(length)]
    return [(conv, t, rng.choices(roles, (5, 5, 2, 1, 1))[0], rng.choice(texts) and f"{rng.randint(0, 9)} {rng.choice(texts)}", 7) for t in turns]


@pytest.mark.parametrize("block", [64, 2])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "_LEAST_BLOCK", block)
    monkeypatch.setattr(conversations, "_PART_TURNS", 5)
    rng = random.Random(21)
    convs = {i: made_up(rng, i, rng.choice([1, 2, 5, 9, 20])) for i in range(150)} | {None: made_up(rng, None, 5)}
    convs[0] = [(0, None, None, None, 7)]
    turns = spark.createDataFrame([row for rows in convs.values() for row in rows], TURNS)
    found = {r["conv_id"]: r.asDict() for r in repair_report(turns).collect()}
    assert set(found) == set(convs)
    for conv, rows in convs.items():
        assert found[conv] == {"conv_id": conv} | expected(rows), rows


def test_a_long_conversation_is_repaired_in_order(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i}.", 7) for i in range(9000) if i != 5000]
    edits = repaired(spark.createDataFrame(rows, TURNS)).orderBy("place").collect()
    assert [r["place"] for r in edits] == list(range(9000))
    assert [(r["place"], r["edit"], r["role"], r["text"]) for r in edits if r["edit"] != "K"] == [(5000, "I", "user", "")]


def test_no_conversations_give_no_rows(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
