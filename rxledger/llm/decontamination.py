"""Documents that contain benchmark items.

An item is looked for by its rarest shingles, as many of them as outweigh what a
passage may lack: a passage that has none of these can't be similar enough, so none
is missed, wherever words are changed or left out. What is found is then compared by
all its shingles, weighted by how few items share them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import tables
from rxledger.llm.words import Words, parts, runs

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Items held by a task at a time; more items take more passes over the documents.
ITEMS_PER_PASS = 50_000


class Items:
    """Benchmark items, and an index of the shingles that they are looked for by."""

    def __init__(self, ids: list, texts: list[str], similarity: float):
        words = Words(pc.utf8_lower(pa.array(texts, pa.string())))
        self.ids, self.length = ids, np.diff(words.first).tolist()
        spans = zip(words.first[:-1], self.length, strict=True)
        every = [runs(words.hash[a : a + n], min(SHINGLE_WORDS, max(n, 1))) for a, n in spans]
        self.shingles = [np.unique(x) for x in every]
        shared = Counter(h for s in self.shingles for h in s.tolist())
        self.weight = [np.array([1 / shared[h] for h in s.tolist()]) for s in self.shingles]
        seeds = defaultdict(list)
        for i, (own, weight) in enumerate(zip(self.shingles, self.weight, strict=True)):
            rarest = np.argsort(-weight, kind="stable")
            enough = np.searchsorted(np.cumsum(weight[rarest]), (1 - similarity) * weight.sum() + 1e-9) + 1
            offset = np.flatnonzero(np.isin(every[i], own[rarest[:enough]]))
            if len(offset):
                seeds[min(SHINGLE_WORDS, self.length[i])].append((every[i][offset], np.full(len(offset), i), offset))
        self.seeds = {}
        for size, found in seeds.items():
            seed, item, offset = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(seed, kind="stable")
            self.seeds[size] = seed[order], item[order], offset[order]

    def begins(self, size: int, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where shingles of an item stand, the item, and where it would begin."""
        seed, item, offset = self.seeds[size]
        low = np.searchsorted(seed, shingles)
        hit = np.flatnonzero(seed[np.minimum(low, len(seed) - 1)] == shingles)
        n = np.searchsorted(seed, shingles[hit], "right") - low[hit]
        at = np.repeat(hit, n)
        which = np.repeat(low[hit] - np.cumsum(n) + n, n) + np.arange(len(at))
        return at, item[which], at - offset[which]

    def similarity(self, i: int, shingles: np.ndarray) -> float:
        """Share of the item's shingles, by weight, among ``shingles``."""
        there = np.isin(self.shingles[i], shingles)
        return float(self.weight[i][there].sum() / self.weight[i].sum())


def _found(items, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Items = items.value
        for batch in batches:
            for part in parts(batch):
                words = Words(pc.utf8_lower(part["text"]))
                of_doc = np.repeat(np.arange(len(words)), np.diff(words.first))
                best: dict[tuple[int, int], float] = {}
                for size in known.seeds:
                    shingles = runs(words.hash, size)
                    at, item, begin = known.begins(size, shingles)
                    inside = at + size <= words.first[of_doc[at] + 1]
                    places = np.unique(np.column_stack((of_doc[at], item, begin))[inside], axis=0)
                    for doc, i, start in places.tolist():
                        low = max(int(words.first[doc]), start - SHINGLE_WORDS)
                        high = min(int(words.first[doc + 1]), start + known.length[i] + SHINGLE_WORDS)
                        alike = known.similarity(i, shingles[low : high - size + 1])
                        if alike >= similarity and alike > best.get((doc, i), 0):
                            best[doc, i] = alike
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array([d for d, _ in best], pa.int64())),
                        pa.array([known.ids[i] for _, i in best], pa.int64()),
                        pa.array(list(best.values()), pa.float64()),
                    ],
                    ["doc_id", "item_id", "similarity"],
                )

    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items that stand in documents.

    Args:
        docs: ``doc_id`` and ``text``; whole texts are searched.
        benchmark: ``item_id`` and ``text``. Items without words are in no document.
        similarity: share of an item's 5-word shingles, by weight, that must be there.

    Returns:
        ``doc_id``, ``item_id``, ``similarity``: one row for each item in each row
        of ``docs``. Without items or documents there are no rows.
    """
    spark = docs.sparkSession
    runtime.ensure_package_on_executors(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, similarity double"
    out = spark.createDataFrame([], schema)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    for rows in batched(items.distinct().toLocalIterator(), ITEMS_PER_PASS):
        known = spark.sparkContext.broadcast(Items([r.item_id for r in rows], [r.text for r in rows], similarity))
        out = out.unionByName(docs.mapInArrow(_found(known, similarity), schema))
    return out


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` in the rows of ``documents``."""
    return benchmark_passages(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
