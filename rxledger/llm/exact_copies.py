"""Documents whose texts are equal but for white space, found without moving texts
that have no copy.

Texts are read in blocks. Each block sends the sorted fingerprints of its texts,
Golomb coded, to the owners of their ranges, and gets a bitmap back: which of them
another block sent too. Only texts whose fingerprint is marked are shuffled and
compared byte by byte; copies meet inside their tasks first, so a text that a third
of all documents share is one row for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import tables
from rxledger.operators.sizing import DEFAULT_BROADCAST_BYTES, estimated_bytes
from rxledger.operators.skew import salted_join

#: Text bytes that a block holds while its fingerprints are sorted.
BLOCK_BYTES = 64 << 20
#: Fingerprints of an owner, about.
OWNED = 250_000
#: A text without a copy is compared all the same once in 2 ** SPARE_BITS times.
SPARE_BITS = 8

_WHITE = bytes(range(9, 14)) + b" "
_PLACE = "block long, owner int, place int, again boolean"
_ROW = "doc_id long, n_chars int, digest binary, content binary, row long"
_LIST = "codes binary, n int, low_bits int"
_SENT = pa.schema(
    [("block", pa.int64()), ("owner", pa.int32()), ("place", pa.int32()), ("again", pa.bool_()), ("doc_id", pa.int64()), ("n_chars", pa.int32())]
    + [("digest", pa.binary()), ("content", pa.binary()), ("row", pa.int64()), ("codes", pa.binary()), ("n", pa.int32()), ("low_bits", pa.int32())]
)


def golomb(values: np.ndarray, low_bits: int) -> bytes:
    """Ascending integers as the gaps between them: the multiples of 2 ** ``low_bits``
    in unary, one after another, then what is left of each gap in ``low_bits`` bits."""
    gaps = np.diff(values, prepend=0)
    ends = np.cumsum((gaps >> low_bits) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(low_bits)) & 1
    return np.packbits(np.concatenate((unary, rest.ravel().astype(np.uint8)))).tobytes()


def from_golomb(codes: bytes, n: int, low_bits: int) -> np.ndarray:
    """The ``n`` integers that ``golomb`` coded."""
    bits = np.unpackbits(np.frombuffer(codes, np.uint8))
    ends = np.flatnonzero(bits[: len(bits) - n * low_bits])[:n] + 1
    start = ends[-1] if n else 0
    rest = bits[start : start + n * low_bits].reshape(n, low_bits).astype(np.int64)
    return np.cumsum((np.diff(ends, prepend=0) - 1 << low_bits) + (rest << np.arange(low_bits)).sum(axis=1))


def _block(number: int, rows: list[tuple], bits: int, owners: int) -> Iterator[pa.RecordBatch]:
    """The rows of a block, each with its place in the list sent to its owner, and these lists."""
    prints = np.array([int.from_bytes(digest[:8], "big") >> (64 - bits) for _, _, digest, _, _ in rows], np.int64)
    sent, at, times = np.unique(prints, return_inverse=True, return_counts=True)
    owner = sent * owners >> bits
    first = np.searchsorted(owner, np.arange(owners))
    for a in range(0, len(rows), 1_000):
        own, part = at[a : a + 1_000], [pa.array(c) for c in zip(*rows[a : a + 1_000], strict=True)]
        head = [np.full(len(own), number), owner[own], own - first[owner[own]], times[own] > 1]
        columns = [*(pa.array(c) for c in head), *part, *(pa.nulls(len(own)) for _ in range(3))]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, _SENT, strict=True)], schema=_SENT)
    lists = []
    for o in np.unique(owner).tolist():
        own = sent[owner == o] - (-(-(o << bits) // owners))
        low_bits = max(((1 << bits) // owners // len(own)).bit_length() - 1, 0)
        lists.append({"block": number, "owner": o, "codes": golomb(own, low_bits), "n": len(own), "low_bits": low_bits})
    yield pa.RecordBatch.from_pylist(lists, schema=_SENT)


def _sent(bits: int, owners: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = row = TaskContext.get().partitionId() << 40
        rows, size = [], 0
        for batch in batches:
            for doc, n_chars, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_chars", "text")), strict=True):
                content = text.translate(None, _WHITE)
                rows.append((doc, n_chars, hashlib.sha256(content).digest(), content, row))
                row, size = row + 1, size + len(content) + 200
                if size >= BLOCK_BYTES:
                    yield from _block(block, rows, bits, owners)
                    block, rows, size = block + 1, [], 0
        if rows:
            yield from _block(block, rows, bits, owners)

    return run


def _answers(lists: pa.Table) -> pa.Table:
    """For each block the bits of the fingerprints in its list, set where another block has it too."""
    own = [from_golomb(*row) for row in zip(*(lists[c].to_pylist() for c in ("codes", "n", "low_bits")), strict=True)]
    values, times = np.unique(np.concatenate(own), return_counts=True)
    twice = values[times > 1]
    marks = []
    for sent in own:
        bits = np.zeros(-(-len(sent) // 64) * 64, np.uint8)
        bits[: len(sent)] = np.isin(sent, twice)
        marks.append(np.packbits(bits, bitorder="little").view(np.int64))
    return pa.table({"block": lists["block"], "owner": lists["owner"], "marks": pa.array(marks, pa.list_(pa.int64()))})


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which documents have equal texts, and which one of them stays.

    Texts are equal if they are identical without the characters 9 to 13 and space. The
    one with the most code points in the original text stays, then the smallest doc_id.

    Args:
        docs: ``doc_id`` and ``text``. A text that is null counts as empty; empty texts are
            copies of each other. A row without a doc_id stays only if all its copies have
            none. Of rows that repeat doc_id and text one stays. Other columns are ignored.

    Returns:
        A row for each row: ``doc_id``, ``keep_id`` (doc_id of the row that stays),
        ``group_size`` (rows with this text), ``kept``, ``text_sha256`` (of the text
        without white space).
    """
    runtime.ensure_package_on_executors(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("n_chars"), text.cast("binary").alias("text"))
    n = max(docs.count(), 1)
    sent = docs.mapInArrow(_sent(n.bit_length() + SPARE_BITS, -(-n // OWNED)), f"{_PLACE}, {_ROW}, {_LIST}")
    sent = tables.saved(sent, "fingerprints")
    lists = sent.where("codes is not null").select("block", "owner", "codes", "n", "low_bits")
    answers = tables.saved(lists.groupBy("owner").applyInArrow(_answers, "block long, owner int, marks array<long>"), "answers")

    rows = sent.where("codes is null")
    suspects = rows.join(F.broadcast(answers) if _is_small(answers) else answers, ["block", "owner"])
    suspects = suspects.where("again or getbit(marks[place div 64], place % 64) = 1")
    # texts are grouped by their bytes; the largest of these structs is the row that stays
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("doc_id"), F.bitwise_not("row").alias("row")))
    groups = suspects.groupBy("digest", "content").agg(F.count("*").alias("size"), best.alias("best")).where("size > 1")
    groups = groups.select("digest", "size", F.bitwise_not("best.doc_id").alias("keep"), F.bitwise_not("best.row").alias("keep_row"))
    groups = tables.saved(groups, "copies")
    rows = rows.select("doc_id", "digest", "row")
    found = rows.join(F.broadcast(groups), "digest", "left") if _is_small(groups) else salted_join(rows, groups, "digest", ["row"], how="left")
    return found.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) <= DEFAULT_BROADCAST_BYTES


def copies_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among the rows of ``documents``."""
    return exact_copies(tables.read(spark, tables_dir, "documents"))
