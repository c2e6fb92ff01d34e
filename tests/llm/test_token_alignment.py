"""Token alignment against a plain loop over every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from closekit.llm.queries import aligned_tokens_of_documents
from closekit.llm.token_alignment import diagonals, merge, vocabulary

TEXTS = [
    "The quick brown fox.", "the the the", "  two  spaces \n\n", "naïve café ☕ 😀 日本語", "<|endoftext|> <s> is text", "", None, " ", "x" * 3000,
    "a\u0000b", "ﬁ ligature ½", "The quick brown fox.", "12345 67,890.12", "▁ underline",
]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def test_pieces_of_any_size_give_the_same_merge():
    rng = random.Random(31)
    for _ in range(200):
        last = rng.randint(1, 40)
        a, b = (np.array(sorted({last, *rng.choices(range(1, last + 1), k=rng.randint(0, 30))})) for _ in "ab")
        links = sorted(
            (i, j) for i in range(len(a)) for j in range(len(b)) if max(a[i - 1] * (i > 0), b[j - 1] * (j > 0)) < min(a[i], b[j])
        )
        for step in (1, 2, 7, 1000):
            at_a, at_b = diagonals(a, b, step)
            assert np.all(np.diff(at_a + at_b)[:-1] == step)
            found = merge(a, b, step)
            assert sorted(zip(found.of_a.tolist(), found.of_b.tolist())) == links
            assert [int(a[i - 1]) for i in found.cut_a] == [int(b[j - 1]) for j in found.cut_b] == sorted(set(a.tolist()) & set(b.tolist()))


def test_byte_level_ids_are_those_of_the_tokenizer_file():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert vocabulary(path).encode(texts) == [plain.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_report_equals_a_plain_loop(spark, tmp_path):
    rng = random.Random(32)
    texts = TEXTS + [" ".join("".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", None)]
    spark.createDataFrame(rows, "doc_id long, text string, batch string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    a, b = (vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    links, want = {}, {}
    for doc_id, text, _ in rows:
        cut = [(v.encode([text])[0], v) for v in (a, b)] if text else []
        tokens = [[v.tokens[i] for i in ids] for ids, v in cut]
        if not text or any(b"".join(t) != b" " + text.encode() for t in tokens):
            links[doc_id], want[doc_id] = [], (0, 0, 0, "")
            continue
        (ids_a, _), (ids_b, _) = cut
        in_a, in_b = map(ranges, tokens)
        links[doc_id] = [(x, y) for x, (s, e) in zip(ids_a, in_a) for y, (t, f) in zip(ids_b, in_b) if max(s, t) < min(e, f)]
        common = sorted({e for _, e in in_a} & {e for _, e in in_b})
        groups = []
        for low, high in zip([0, *common], common):
            sides = [",".join(str(i) for i, (s, e) in zip(ids, spans) if low <= s and e <= high) for ids, spans in ((ids_a, in_a), (ids_b, in_b))]
            groups.append("|".join(sides))
        want[doc_id] = (len(ids_a), len(ids_b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    held = Counter(pair for found in links.values() for pair in set(found))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    found = {r["doc_id"]: r for r in aligned_tokens_of_documents(spark, str(tmp_path)).collect()}
    assert set(found) == set(links)
    for doc_id, pairs in links.items():
        r = found[doc_id]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups_sha256"]) == want[doc_id], doc_id
        assert r["n_links"] == len(pairs)
        assert r["n_best"] == sum(held[p] == most[p[0]] for p in pairs) and r["count_sum"] == sum(held[p] for p in pairs)


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert aligned_tokens_of_documents(spark, str(tmp_path)).count() == 0
