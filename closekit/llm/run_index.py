"""Long repeats in a set of byte fragments, by a run-compressed Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def _ranks(data: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The suffix array of ``data``, and the rank of every position's first 8, 16, 32 ... bytes."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    key = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    depth, levels = 8, []
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, dtype=np.uint32)
        rank[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])), dtype=np.uint32)
        levels.append((depth, rank))
        if rank[order[-1]] == n - 1 or depth >= n:
            return order, levels
        key = rank.astype(np.uint64) << np.uint64(32)
        key[: max(0, n - depth)] |= rank[depth:] + np.uint64(1)
        depth *= 2


def repeated_starts(fragments: list[bytes], length: int) -> list[np.ndarray]:
    """For each fragment, the starts of its ``length``-byte strings that start elsewhere in the set too.

    Fragments are pieces of UTF-8 text, so the byte 0xFF can part them.

    The fragments are sorted into one transform. Where its symbol stays the same
    from row to row, a suffix matches its neighbour by one byte less than the suffix
    before it does. So matches are measured at the ends of runs alone and streamed
    along the text from there, and a repetitive set needs few of them.
    """
    sizes = np.array([len(f) + 1 for f in fragments])
    ends = np.cumsum(sizes) - 1
    data = np.frombuffer(b"\xff".join(fragments) + b"\xff", dtype=np.uint8)
    order, levels = _ranks(data)
    before = data[order - 1]
    head = np.concatenate(([True], before[1:] != before[:-1]))
    # Nothing comes before the first position, so its row and the next start runs of their own.
    top = int(np.flatnonzero(order == 0)[0])
    head[top : top + 2] = True
    heads = np.flatnonzero(head)
    here, above = order[heads], order[heads - 1]
    matched = np.zeros(len(heads), dtype=np.int64)
    inside = len(data) - np.maximum(here, above)
    inside[heads == 0] = 0
    for step, rank in reversed(levels):
        ahead = np.flatnonzero(matched + step <= inside)
        ahead = ahead[rank[here[ahead] + matched[ahead]] == rank[above[ahead] + matched[ahead]]]
        matched[ahead] += step
    for _ in range(7):
        ahead = np.flatnonzero(matched < inside)
        ahead = ahead[data[here[ahead] + matched[ahead]] == data[above[ahead] + matched[ahead]]]
        if not len(ahead):
            break
        matched[ahead] += 1
    sampled = np.zeros(len(data), dtype=np.int64)
    known = np.zeros(len(data), dtype=np.int64)
    known[here], sampled[here] = here, matched
    last = np.maximum.accumulate(known)
    match = sampled[last] - (np.arange(len(data)) - last)
    long = match[order] >= length
    long[:-1] |= long[1:]
    marks = np.zeros(len(data), dtype=bool)
    marks[order[long]] = True
    return [np.flatnonzero(marks[e + 1 - s : max(e + 1 - s, e + 1 - length)]) for e, s in zip(ends, sizes)]
