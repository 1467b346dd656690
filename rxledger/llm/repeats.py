"""Passages that repeat in a corpus, by a sparse suffix array.

Of all suffixes of all texts only those are kept that start at a minimiser, a word
whose hash is the smallest of ``NEIGHBOURS`` in a row; two equal passages keep the
same ones. Those whose first ``PREFIX`` words surely stand nowhere else are left out.
The rest is sorted word by word, once by what follows these words and once by what
stands in front of them. Neighbours in either order are compared, and what they share
is extended to the left and to the right as far as it goes. A passage that n texts
share makes n - 1 neighbours in each order, not n * n pairs; tasks sort ranges of the
array, so one that very many texts share is spread over several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import slots, tables
from rxledger.llm.words import Words, mix, parts, runs
from rxledger.operators.sizing import broadcast_if_small

#: Words of the shortest passage that is reported.
LEAST_WORDS = 50
#: A passage of LEAST_WORDS has a minimiser with PREFIX words behind it.
NEIGHBOURS = 16
PREFIX = LEAST_WORDS - NEIGHBOURS
#: Starts of suffixes are counted in a slot for about so many bytes of text.
SLOT_BYTES = 2
#: Bytes of each word by which suffixes with one start are sorted.
KEY_BYTES = 3

_SUFFIX = "side int, start long, context binary, doc_id long, at int"
_NEIGHBOURS = "doc_id long, at int, other long, other_at int, part int, edge struct<side: int, start: long, doc_id: long, at: int, ends: boolean>"


def sparse_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes of a text, and hashes of their first PREFIX words."""
    start = runs(words, PREFIX)
    if len(words) < LEAST_WORDS:
        return np.zeros(0, np.int64), start[:0]
    low = mix(words)
    for step in (1, 2, 4, 8):
        low = np.minimum(low[:-step], low[step:])
    high = np.concatenate((np.zeros(15, np.uint64), low, np.zeros(15, np.uint64)))
    for step in (1, 2, 4, 8):
        high = np.maximum(high[:-step], high[step:])
    at = np.flatnonzero(high == mix(words))
    at = at[at < len(start)]
    return at, start[at]


def _starts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in parts(batch):
        words = Words(part["text"])
        found = (sparse_suffixes(words.hash[a:b])[1] for a, b in zip(words.first[:-1], words.first[1:], strict=True))
        yield np.concatenate([np.zeros(0, np.uint64), *found])


def _contexts(words: np.ndarray, at: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """For each suffix the NEIGHBOURS words behind its start, and those in front of it read
    backwards, as keys that sort word by word. Beyond the text they are zero."""
    edge = np.zeros(NEIGHBOURS, np.uint64)
    around = np.concatenate((edge, words, edge)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    steps = np.arange(NEIGHBOURS)
    behind, ahead = around[at[:, None] + NEIGHBOURS + PREFIX + steps], around[at[:, None] + NEIGHBOURS - 1 - steps]
    return [x.tobytes() for x in behind], [x.tobytes() for x in ahead]


def _suffixes(repeated: Broadcast):
    """Suffixes whose start may stand elsewhere, with each of their two keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                words = Words(part["text"])
                docs, places, starts, keys = [], [], [], ([], [])
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    at, start = sparse_suffixes(words.hash[a:b])
                    twice = slots.is_marked(repeated.value, start)
                    if twice.any():
                        at = at[twice]
                        docs.append(np.full(len(at), i))
                        places.append(at)
                        starts.append(start[twice])
                        for own, context in zip(keys, _contexts(words.hash[a:b], at), strict=True):
                            own += context
                if docs:
                    doc, at = part["doc_id"].take(pa.array(np.concatenate(docs))), pa.array(np.concatenate(places), pa.int32())
                    start = pa.array(np.concatenate(starts).view(np.int64))
                    for side, context in enumerate(keys):
                        columns = [pa.array(np.full(len(doc), side, np.int32)), start, pa.array(context, pa.binary()), doc, at]
                        yield pa.RecordBatch.from_arrays(columns, ["side", "start", "context", "doc_id", "at"])

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of a sorted range with the one before them, if both start alike. The first
    and the last of the range come as ``edge``, to be compared with those of other ranges."""
    part, before = TaskContext.get().partitionId(), None
    names = ["side", "start", "doc_id", "at"]

    def edge(row: pa.RecordBatch, last: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"part": part, "edge": row.to_pylist()[0] | {"ends": last}}], schema=schema)

    ends = pa.struct([("side", pa.int32()), ("start", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("ends", pa.bool_())])
    schema = pa.schema(
        [("doc_id", pa.int64()), ("at", pa.int32()), ("other", pa.int64()), ("other_at", pa.int32()), ("part", pa.int32()), ("edge", ends)]
    )
    for batch in batches:
        if not len(batch):
            continue
        own = batch.select(names)
        if before is None:
            yield edge(own.slice(0, 1), False)
        else:
            own = pa.Table.from_batches([before, own]).combine_chunks().to_batches()[0]
        side, start, doc, at = (own[n].to_numpy() for n in names)
        same = np.flatnonzero((side[1:] == side[:-1]) & (start[1:] == start[:-1]))
        columns = [doc[same + 1], at[same + 1], doc[same], at[same], np.full(len(same), part, np.int32)]
        yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), pa.nulls(len(same), ends)], schema=schema)
        before = own.slice(len(own) - 1, 1)
    if before is not None:
        yield edge(before, True)


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            words = Words(part["text"])
            rows = [words.hash[a:b].astype(np.uint32).tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "words"])


def _same(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the common beginning."""
    n = min(len(x), len(y))
    at, step = 0, 64
    while at < n:
        different = np.flatnonzero(x[at : min(at + step, n)] != y[at : min(at + step, n)])
        if len(different):
            return at + int(different[0])
        at, step = at + step, 2 * step
    return n


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        columns = (batch[c] for c in ("doc_id", "other", "words", "other_words", "matches"))
        for doc, other, own, theirs, matches in zip(*columns, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (own, theirs))
            done: dict[int, int] = {}  # a match on a diagonal covers those inside it
            for m in sorted(matches.as_py(), key=lambda m: m["at"]):
                a, b = m["at"], m["other_at"]
                if a < done.get(a - b, 0):
                    continue
                right = _same(x[a:], y[b:])
                left = _same(x[:a][::-1], y[:b][::-1])
                done[a - b] = a + right
                if left + right >= LEAST_WORDS:
                    rows.append((doc.as_py(), a - left, a + right))
                    rows.append((other.as_py(), b - left, b + right))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["doc_id", "first", "last"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of LEAST_WORDS words or more that stand in the corpus more than once.

    Args:
        docs: ``doc_id`` and ``text``; whole texts are searched. Texts that are null
            or shorter have none. Rows that repeat a doc_id count as one document.

    Returns:
        ``doc_id``, ``first_word``, ``last_word`` (exclusive): the parts of each text
        that also stand elsewhere, overlapping ones joined.
    """
    spark = docs.sparkSession
    runtime.ensure_package_on_executors(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeated = spark.sparkContext.broadcast(slots.frequent_slots(docs, _starts, slots.slot_bits(size, SLOT_BYTES), 2))
    suffixes = tables.saved(docs.mapInArrow(_suffixes(repeated), _SUFFIX), "suffixes")
    order = ["side", "start", "context", "doc_id", "at"]
    ranges = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    near = tables.saved(ranges.mapInArrow(_neighbours, _NEIGHBOURS), "neighbours")
    # two rows for each range: the last one of a range and the first of the next are neighbours too
    ends = near.where("edge is not null").select("edge.*", "part")
    along = Window.orderBy("part", "ends")
    before = [F.lag(c).over(along).alias(f"b_{c}") for c in ("side", "start", "doc_id", "at", "part")]
    ends = ends.select("*", *before).where("side = b_side and start = b_start and part <> b_part")
    near = near.where("edge is null").select("doc_id", "at", "other", "other_at").unionByName(
        ends.select("doc_id", "at", F.col("b_doc_id").alias("other"), F.col("b_at").alias("other_at"))
    )
    pairs = near.where("doc_id <> other or at <> other_at").groupBy("doc_id", "other").agg(F.collect_set(F.struct("at", "other_at")).alias("matches"))
    pairs = tables.saved(pairs, "neighbours")
    ids = broadcast_if_small(pairs.select(F.explode(F.array("doc_id", "other")).alias("doc_id")).distinct())
    texts = docs.join(ids, "doc_id").dropDuplicates(["doc_id"])
    words = tables.saved(texts.mapInArrow(_word_hashes, "doc_id long, words binary"), "words")
    both = pairs.join(words, "doc_id").join(words.toDF("other", "other_words"), "other")
    spans = both.mapInArrow(_extended, "doc_id long, first long, last long").distinct()
    inside = Window.partitionBy("doc_id").orderBy("first", "last")
    reach = F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("first") > reach), 1).otherwise(0)
    numbered = spans.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(inside))
    return numbered.groupBy("doc_id", "passage").agg(F.min("first").alias("first_word"), F.max("last").alias("last_word")).drop("passage")


def repeated_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages in the rows of ``documents``."""
    return repeated_passages(tables.read(spark, tables_dir, "documents"))
