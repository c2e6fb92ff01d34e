"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.components import connected_components
from closekit.sources.staging import checkpointed


@dataclass(frozen=True)
class Forest:
    """How vectors are dealt to leaves.

    Trees are fitted on at most ``sample_rows`` vectors. A node is cut across the best
    of ``tries`` random directions, and vectors near the cut go to both sides: two
    vectors just close enough to be linked lie ``margin`` times their usual distance
    along a direction apart before the cut can part them. A node stays whole when it is
    expected to hold ``leaf_rows`` vectors of a label or fewer, or when no cut leaves
    less than the share ``worth`` of its comparisons, as in a dense group.
    """

    trees: int = 8
    leaf_rows: int = 800
    margin: float = 1.0
    worth: float = 0.8
    tries: int = 4
    sample_rows: int = 20_000
    block_rows: int = 3_000
    seed: int = 7


# Direction, highest place that goes left, lowest place that goes right, left and right node; None for a leaf.
Node = tuple[np.ndarray, float, float, int, int] | None


def fit_trees(sample: np.ndarray, labels: np.ndarray, rows: int, min_cosine: float, forest: Forest) -> list[list[Node]]:
    """The nodes of every tree for ``rows`` vectors of which ``sample`` is a part, the root first."""
    rng = np.random.default_rng(forest.seed)
    half = forest.margin * math.sqrt(max(0.0, 2 - 2 * min_cosine) / sample.shape[1]) / 2
    codes = np.unique(labels, return_inverse=True)[1]
    trees = []
    for _ in range(forest.trees):
        nodes: list[Node] = [None]
        todo = [(0, np.arange(len(sample)))]
        while todo:
            at, members = todo.pop()
            # Too few vectors of the sample say nothing about a cut.
            if len(members) < 16 or np.bincount(codes[members]).max() * rows <= forest.leaf_rows * len(sample):
                continue
            share, direction, low, high = min(
                (_best_cut(sample[members], rng.standard_normal(sample.shape[1]), half) for _ in range(forest.tries)), key=lambda c: c[0]
            )
            if share > forest.worth:
                continue
            along = sample[members] @ direction
            nodes[at] = (direction, high, low, len(nodes), len(nodes) + 1)
            todo += [(len(nodes), members[along <= high]), (len(nodes) + 1, members[along >= low])]
            nodes += [None, None]
        if len(nodes) == 1:
            # One leaf holds every pair, so other trees add nothing.
            return [nodes]
        trees.append(nodes)
    return trees


def _best_cut(rows: np.ndarray, direction: np.ndarray, half: float) -> tuple[float, np.ndarray, float, float]:
    """The share of comparisons left by the best cut across ``direction``, its unit vector and the cut's margins."""
    direction = direction / np.linalg.norm(direction)
    along = np.sort(rows @ direction)
    cuts = np.quantile(along, np.linspace(0.1, 0.9, 17))
    left = np.searchsorted(along, cuts + half, side="right") / len(along)
    right = 1 - np.searchsorted(along, cuts - half, side="left") / len(along)
    share = left**2 + right**2
    best = int(share.argmin())
    return float(share[best]), direction, float(cuts[best] - half), float(cuts[best] + half)


def leaves_of(vectors: np.ndarray, nodes: list[Node]) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that ``vectors`` reach in one tree, each with the positions that reach it."""
    stack = [(0, np.arange(len(vectors)))]
    while stack:
        at, rows = stack.pop()
        if not len(rows):
            continue
        if nodes[at] is None:
            yield at, rows
            continue
        direction, high, low, left, right = nodes[at]
        along = vectors[rows] @ direction
        stack.append((left, rows[along <= high]))
        stack.append((right, rows[along >= low]))


def _earlier(leaves: pd.Series, leaf: int) -> np.ndarray:
    """Which leaves before ``leaf`` each row reaches, as bits, 64 leaves a line, the fullest first."""
    flat = np.concatenate(leaves.to_numpy())
    row = np.repeat(np.arange(len(leaves)), leaves.map(len))
    before = flat < leaf
    _, code, count = np.unique(flat[before], return_inverse=True, return_counts=True)
    place = np.empty(len(count), dtype=np.int64)
    place[np.argsort(-count, kind="stable")] = np.arange(len(count))
    row, code = row[before][count[code] > 1], place[code[count[code] > 1]]
    bits = np.zeros((code.max(initial=-1) // 64 + 1, len(leaves)), dtype=np.uint64)
    np.bitwise_or.at(bits, (code // 64, row), np.uint64(1) << (code % 64).astype(np.uint64))
    return bits


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, each place's smallest place of its group, after the groups of every ``a`` and ``b`` are joined."""
    while True:
        one, two = root[a], root[b]
        apart = one != two
        if not apart.any():
            return root
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        root = root.copy()
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, forest: Forest = Forest()) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers), ``label``; other
    columns are ignored. Returns one row per row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest ``vec_id`` reachable).
    A NULL label, and a vector that is NULL, empty, zero or has NULL or non-finite
    parts, links with nothing. Vectors of different lengths never link.

    The cosine of every reported link is exact, in double precision. A pair is
    missed only if no tree brings it into one leaf. Equal vectors are one row with a
    count while the forest runs, and a leaf reports sums and the smallest vector of each
    of its linked groups instead of pairs. A leaf above ``block_rows`` is compared block by block in separate tasks.
    """
    sound = (
        F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.expr("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
        & F.expr("exists(embedding, x -> x <> 0)")
    )
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    alike = checkpointed(
        rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    counted = alike.groupBy(F.size("embedding").alias("width")).count()
    found = None
    for width, count in sorted(map(tuple, counted.collect())):
        part = _link_in_leaves(alike.where(F.size("embedding") == width), count, min_cosine, forest)
        found = part if found is None else found.unionByName(part)
    plain = rows.select("vec_id", "label", "embedding", "sound")
    if found is None:
        return plain.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = checkpointed(found)
    links = found.groupBy("node").agg(F.sum("links").cast("long").alias("links"))
    labels = connected_components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    nodes = alike.join(links, "node", "left").join(labels, "node", "left")
    marks = nodes.select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"), F.coalesce("component", "node").alias("c")
    )
    linked = plain.where("sound").join(marks, ["label", "embedding"]).select(
        "vec_id", F.col("n").alias("n_links"), F.col("c").alias("component_id")
    )
    alone = plain.where("NOT sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)


def _link_in_leaves(alike: DataFrame, count: int, min_cosine: float, forest: Forest) -> DataFrame:
    """``node``, ``links`` (a share of its linked vectors), ``least`` (the smallest node it reaches there) for each leaf."""
    spark = alike.sparkSession
    picked = alike.select("embedding", "label").orderBy(F.xxhash64("node")).limit(forest.sample_rows).toPandas()
    trees = spark.sparkContext.broadcast(fit_trees(_unit(picked["embedding"]), picked["label"].to_numpy(), count, min_cosine, forest))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            if frame.empty:
                continue
            unit = _unit(frame["embedding"])
            tree, leaf, row = [], [], []
            for t, nodes in enumerate(trees.value):
                for at, rows in leaves_of(unit, nodes):
                    tree.append(np.full(len(rows), t))
                    leaf.append(np.full(len(rows), at))
                    row.append(rows)
            tree, leaf, row = map(np.concatenate, (tree, leaf, row))
            leaf = tree * (1 << 32) + leaf
            order = np.lexsort((leaf, row))
            leaf, row = leaf[order], row[order]
            where = np.split(leaf, np.flatnonzero(np.diff(row)) + 1)
            out = frame.iloc[row]
            yield pa.RecordBatch.from_pydict(
                {
                    "label": pa.array(out["label"], pa.int64()),
                    "leaf": pa.array(leaf, pa.int64()),
                    "node": pa.array(out["node"], pa.int64()),
                    "copies": pa.array(out["copies"], pa.int64()),
                    "embedding": pa.array(list(out["embedding"]), pa.list_(pa.float64())),
                    "leaves": pa.array([where[r] for r in row], pa.list_(pa.int64())),
                }
            )

    dealt = checkpointed(
        alike.select(F.col("label").cast("long").alias("label"), F.col("node").cast("long").alias("node"), "copies", "embedding").mapInArrow(
            deal, "label long, leaf long, node long, copies long, embedding array<double>, leaves array<long>"
        )
    )
    blocks = dealt.groupBy("label", "leaf").agg(F.ceil(F.count("*") / forest.block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (
        dealt.join(blocks, ["label", "leaf"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("one", F.least("own", "other"))
        .withColumn("two", F.greatest("own", "other"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        unit = _unit(group["embedding"])
        node, copies, own_block = (group[c].to_numpy() for c in ("node", "copies", "own"))
        leaf, one, two = (int(group[c].iloc[0]) for c in ("leaf", "one", "two"))
        links, root = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
        earlier = _earlier(group["leaves"], leaf)
        for start in range(0, len(node), 512):
            near = unit[start : start + 512] @ unit[start:].T >= min_cosine
            if one != two:
                near &= own_block[start : start + 512, None] != own_block[None, start:]
            a, b = np.nonzero(near)
            a, b = a[a < b] + start, b[a < b] + start
            # A pair that shares several leaves counts in the first of them alone.
            for bits in earlier:
                new = (bits[a] & bits[b]) == 0
                a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = _joined(root, a, b)
        kept = links > 0
        return pd.DataFrame({"node": node[kept], "links": links[kept], "least": node[root[kept]]})

    return tasks.select("label", "leaf", "one", "two", "own", "node", "copies", "embedding", "leaves").groupBy(
        "label", "leaf", "one", "two"
    ).applyInPandas(compare, "node long, links long, least long")
