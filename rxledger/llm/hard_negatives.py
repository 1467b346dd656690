"""Hard negatives: for an anchor and one of its positives, rows of other labels that
score nearly as high, yet not so high that they may be positives themselves.

Anchors are taken in groups. A minimum spanning tree links those of a group, and bounds
what rows score: from an anchor to its child a score changes by no more than the length
of the edge times the length of the row's vector. Only rows whose bounds leave them a
chance are scored exactly. All rows meet a group in blocks, and a task returns only the
best that it has for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger import runtime

#: Anchors of a group, about; they and their tree pass through the driver.
GROUP = 4_096
#: Rows scored at a time.
BLOCK_ROWS = 1 << 14
#: Vectors with a larger component take no part: their scores may not fit 64 bits.
LARGEST = float(1 << 19)


def spanning_tree(vectors: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Visiting order and parents (-1: none) of a minimum spanning tree. Small branches
    come first, so that few anchors at a time have children still to come."""
    n = len(vectors)
    squares = (vectors**2).sum(axis=1)
    near, parent, new = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    joined = [0] if n else []
    while joined:
        new[joined[-1]] = False
        if len(joined) == n:
            break
        far = squares + squares[joined[-1]] - 2 * (vectors @ vectors[joined[-1]])
        closer = new & (far < near)
        near[closer], parent[closer] = far[closer], joined[-1]
        joined.append(int(np.argmin(np.where(new, near, np.inf))))
    size, children = np.ones(n, int), [[] for _ in range(n)]
    for at in reversed(joined[1:]):
        size[parent[at]] += size[at]
        children[parent[at]].append(at)
    order, waiting = [], joined[:1]
    while waiting:
        order.append(waiting.pop())
        waiting += sorted(children[order[-1]], key=lambda c: -size[c])
    return order, parent


class Anchors:
    """A group of anchors, ready to be scored against blocks of rows."""

    def __init__(self, rows: list, dims: int, scale: int):
        self.ids, self.labels = [r["vec_id"] for r in rows], [r["label"] for r in rows]
        self.scale, self.dims = scale, dims
        self.vectors = whole(pa.array([r["embedding"] for r in rows], pa.list_(pa.float64())), dims, scale)
        self.order, self.parent = spanning_tree(self.vectors)
        self.edge = np.sqrt(((self.vectors - self.vectors[self.parent]) ** 2).sum(axis=1)) * (1 + 1e-9)
        self.last_child = {int(self.parent[at]): at for at in self.order}
        #: for each anchor its positives as (id, score), best first
        self.positives: list[list[tuple[int, int]]] = [[] for _ in rows]


def whole(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Vectors with whole components, rounded down after scaling; short ones end in zeros."""
    length = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < length[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return out


class Scores:
    """What the rows of a block score at one anchor: bounds, and exact values on demand."""

    def __init__(self, block: np.ndarray, length: np.ndarray, anchor: np.ndarray, parent: Scores | None, edge: float):
        self.block, self.anchor = block, anchor
        if parent is None:
            self.low = self.high = self._exact(slice(None))
        else:
            reach = edge * length + 1
            self.low, self.high = parent.low - reach, parent.high + reach

    def _exact(self, rows) -> np.ndarray:
        block = self.block[rows]
        if block.size and np.abs(block).max() * np.abs(self.anchor).max() * len(self.anchor) >= 2.0**52:
            return block.astype(np.int64) @ self.anchor.astype(np.int64)
        return block @ self.anchor

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Exact scores of some rows. If they are many, all rows are scored, for the children's sake."""
        if 4 * len(rows) > len(self.block):
            self.low = self.high = self._exact(slice(None))
            return self.low[rows]
        exact = self._exact(rows)
        if self.low is self.high:
            self.high = self.high.copy()
        self.low[rows] = self.high[rows] = exact
        return exact


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _scored(batches: Iterator[pa.RecordBatch], group: Anchors) -> Iterator[tuple[int, Scores, np.ndarray, np.ndarray]]:
    """Every anchor of the group with every block: its scores, the ids and the labels."""
    for table in _blocks(batches):
        block = whole(table["embedding"].combine_chunks(), group.dims, group.scale)
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        if len(np.unique(ids)) < len(ids):
            once = np.unique(np.column_stack((ids, labels, block)), axis=0, return_index=True)[1]
            block, ids, labels = block[once], ids[once], labels[once]
        length = np.sqrt((block**2).sum(axis=1)) * (1 + 1e-9)
        waiting: dict[int, Scores] = {}
        for at in group.order:
            parent = int(group.parent[at])
            scores = Scores(block, length, group.vectors[at], waiting.get(parent), group.edge[at])
            yield at, scores, ids, labels
            if group.last_child.get(parent) == at:
                waiting.pop(parent, None)
            if at in group.last_child:
                waiting[at] = scores


def _best(score: np.ndarray, ids: np.ndarray, k: int | None = None) -> np.ndarray:
    """Where the ``k`` best (None: all) stand, best first; a row that comes again counts once."""
    order = np.lexsort((ids, -score))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(score[order]) != 0) | (np.diff(ids[order]) != 0)
    return order[new][:k]


def _positives(shared: Broadcast, k: int):
    """The ``k`` best rows of a task that have an anchor's label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = shared.value
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in group.ids]
        for at, scores, ids, labels in _scored(batches, group):
            rows = np.flatnonzero((labels == group.labels[at]) & (ids != group.ids[at]))
            known, known_ids = best[at]
            floor = known[-1] if len(known) == k else -np.inf
            if len(rows) > k:
                floor = max(floor, np.partition(scores.low[rows], -k)[-k])
            rows = rows[scores.high[rows] >= floor]
            score, own = np.concatenate((known, scores.of(rows))), np.concatenate((known_ids, ids[rows]))
            first = _best(score, own, k)
            best[at] = score[first], own[first]
        for anchor, (score, own) in zip(group.ids, best, strict=True):
            columns = [np.full(len(own), anchor), own, score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(shared: Broadcast, k: int, window: tuple[int, int]):
    """The ``k`` best rows of a task in the window of each positive."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = shared.value
        none = np.zeros(0), np.zeros(0, np.int64)
        spans = [[(-(-window[0] * s // 100), window[1] * s // 100) for _, s in own] for own in group.positives]
        best = [[none] * len(own) for own in spans]
        for at, scores, ids, labels in _scored(batches, group):
            open_ = [(max(low, found[0][-1] if len(found[0]) == k else low), high) for (low, high), found in zip(spans[at], best[at], strict=True) if low <= high]
            if not open_:
                continue
            lowest, highest = min(low for low, _ in open_), max(high for _, high in open_)
            rows = np.flatnonzero((scores.high >= lowest) & (scores.low <= highest) & (labels != group.labels[at]))
            score, own = scores.of(rows), ids[rows]
            inside = (score >= lowest) & (score <= highest)
            score, own = score[inside], own[inside]
            order = _best(score, own)
            score, own = score[order], own[order]
            for j, (low, high) in enumerate(spans[at]):
                a, b = np.searchsorted(-score, (-high, -low + 0.5))
                new = score[a : min(b, a + k)], own[a : min(b, a + k)]
                both, both_ids = (np.concatenate(x) for x in zip(best[at][j], new, strict=True))
                first = _best(both, both_ids, k)
                best[at][j] = both[first], both_ids[first]
        for anchor, own, found in zip(group.ids, group.positives, best, strict=True):
            for (positive, s), (score, negatives) in zip(own, found, strict=True):
                columns = [*(np.full(len(score), x) for x in (anchor, positive, s)), negatives, score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """The best rows of other labels in the window below each positive of each anchor.

    A score is the inner product of two vectors, whose components are first multiplied by
    ``scale`` and rounded down. Equal scores are ordered by ``vec_id``.

    Args:
        vectors: ``vec_id``, ``embedding`` (an array of numbers) and ``label``. Rows with a
            null among these or in the vector, or with a component that isn't finite or is
            beyond LARGEST, take no part. A vector shorter than others counts as ending in
            zeros. Equal rows count once, rows that only share a vec_id each. Other columns
            are ignored.
        is_anchor: which rows are anchors; of anchors with one vec_id the first by label counts.
        positives: rows of the anchor's label, best first, without the anchor itself.
        negatives: rows for each positive.
        window: percent of the positive's score that a negative has at least and at most.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
        ``negative_score``. No row for a positive without negatives, nor for an empty table.
    """
    spark = vectors.sparkSession
    runtime.ensure_package_on_executors(spark)
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    anchors = rows.where(is_anchor).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), numbers.alias("embedding"))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    size = anchors.agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("dims")).first()
    dims = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    groups = -(-size["n"] // GROUP)
    path = runtime.fresh_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(path)
    for number in range(groups):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == number).orderBy("vec_id", "label", "embedding").collect()
        group = Anchors([r for r, before in zip(own, [None, *own], strict=False) if before is None or r["vec_id"] != before["vec_id"]], dims, scale)
        found = rows.mapInArrow(_positives(spark.sparkContext.broadcast(group), positives), "anchor_id long, positive_id long, positive_score long")
        first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        place = {anchor: i for i, anchor in enumerate(group.ids)}
        for r in found.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives).orderBy("anchor_id", "rank").collect():
            group.positives[place[r["anchor_id"]]].append((r["positive_id"], r["positive_score"]))
        found = rows.mapInArrow(
            _negatives(spark.sparkContext.broadcast(group), negatives, window),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
        first = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
        ranked = found.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
        ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
