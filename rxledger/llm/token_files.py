"""Corpora as token ids in ORC files.

Every document is one row: its id, its token ids and how many ids stand before
it in the file. Files follow each other in document order, so the ids of all
files, read one after another, are the training stream. ORC keeps the ids in
run-length encoded integer streams, splits a file into stripes that tasks read
independently, and has an index entry and a Bloom filter of the document ids
for every few thousand rows: a reader that asks for some documents skips the
stripes and row groups that can't hold them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import tables
from rxledger.llm.words import Words, parts

END_ID = 1
VOCABULARY = "word_bpe_49k.json"

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "5000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

class Encoder:
    """Token ids of texts, with the ids of words seen before remembered.

    A tokenizer that drops white space and case gives a text the ids of its
    words one after another, so each word is encoded once and found again by
    its 64-bit hash. Texts with a special token, which case may make or break, are
    encoded whole; so are all texts with any other tokenizer.
    """

    #: Remembered words at most (about 30 bytes each); then memory starts anew.
    WORDS = 2_000_000

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "(?i)" + "|".join(special) if special else None
        self.by_word = self.whole("To be\nor") == self.whole("to") + self.whole("be") + self.whole("or")
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode new words in one call; a token belongs to the word it starts in."""
        got = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.fromiter((a for a, _ in got.offsets), np.int64, len(got.offsets))
        counts = np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(words))
        at = np.searchsorted(self.known, hashes)
        self.slot = np.insert(self.slot, at, np.arange(len(words)) + len(self.first) - 1)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.append(self.first, np.cumsum(counts) + self.first[-1])
        self.ids = np.append(self.ids, np.array(got.ids, np.int32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and the number for each text."""
        if not self.by_word:
            every = [self.whole(t) + [END_ID] for t in texts.fill_null("").to_pylist()]
            return np.array([i for ids in every for i in ids], np.int32), np.array([len(ids) for ids in every])
        if self.special is None:
            return self._by_word(texts)
        apart = pc.fill_null(pc.match_substring_regex(texts, self.special), False).to_numpy(zero_copy_only=False)
        ids, n = self._by_word(pc.if_else(pa.array(apart), "", texts))
        if apart.any():
            own = np.split(ids, np.cumsum(n)[:-1])
            for i in np.flatnonzero(apart):
                own[i] = np.array([*self.whole(texts[i].as_py()), END_ID], np.int32)
            ids, n = np.concatenate(own), np.array([len(x) for x in own])
        return ids, n

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > self.WORDS:
            self._forget()
        words = Words(texts)
        own, example, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, own)
        new = np.append(self.known, np.uint64(0))[at] != own
        new[at == len(self.known)] = True
        if new.any():
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist(), strict=True)
            data = words.data.tobytes()
            self._learn(own[new], [data[a:b].decode() for a, b in spans])
        # the end id takes the place of one more word behind each text
        index = self.slot[np.searchsorted(self.known, own)][inverse]
        index = np.insert(index, words.first[1:], len(self.first) - 1)
        size = np.append(self.first[1:] - self.first[:-1], 1)[index]
        at = np.cumsum(size)
        take = np.repeat(self.first[index] - (at - size), size) + np.arange(at[-1] if len(at) else 0)
        n = np.diff(np.append(0, at)[np.append(0, words.first[1:] + np.arange(1, len(words) + 1))])
        return np.append(self.ids, np.int32(END_ID))[take], n


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One for each Python worker, which lives through many tasks."""
    return Encoder(vocabulary)


def _encoded(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(vocabulary), 0
        for batch in batches:
            for part in parts(batch, size=4 << 20):
                ids, n = encoder.encode(part["text"])
                ends = np.cumsum(n)
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ends - n + before), tokens], ["doc_id", "before", "tokens"]
                )
                before += int(ends[-1])

    return run


def write_token_files(docs: DataFrame, path: str, vocabulary: str, order: list[str] | None = None) -> None:
    """Encode whole texts and write them to a new folder ``path``.

    Args:
        docs: ``doc_id`` (long) and ``text`` (null: empty), and the columns of ``order``.
        vocabulary: file of a tokenizer of the ``tokenizers`` library, on every machine.
        order: columns that put the documents in order; ``doc_id`` by default.
            Rows without a value come first, equal ones in any order.
    """
    runtime.ensure_package_on_executors(docs.sparkSession)
    order = order or ["doc_id"]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = rows.mapInArrow(_encoded(vocabulary), "doc_id long, before long, tokens array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``tokens`` and ``start``, the number of ids in front of the
    document in the whole corpus. Filters on ``doc_id`` reach the files."""
    rows = spark.read.schema("doc_id long, before long, tokens array<int>").orc(path)
    rows = rows.select("*", F.col("_metadata.file_name").alias("file"))
    sizes = rows.groupBy("file").agg(F.sum(F.size("tokens")).alias("n"))
    ahead = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    base = sizes.select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))
    return rows.join(base, "file").select("doc_id", "tokens", (F.col("base") + F.col("before")).alias("start"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        ids, at = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], pa.array((at[1:] - at[:-1]).astype(np.int64)), pa.array(crc, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_digest(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: ``doc_id``, ``start``, ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers."""
    runtime.ensure_package_on_executors(spark)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, path).select("doc_id", "start", "tokens").mapInArrow(_digest, schema)


def tokenized(docs: DataFrame, vocabulary: str | None = None, order: list[str] | None = None) -> DataFrame:
    """Write ``docs`` to token files below the session's checkpoint folder and
    return their digest. ``vocabulary`` defaults to a file of ``$TOKENIZER_DIR``."""
    spark = docs.sparkSession
    path = runtime.fresh_dir(spark, "tokens")
    write_token_files(docs, path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), order)
    return token_file_digest(spark, path)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table as token files, in ascending doc_id order."""
    return tokenized(tables.read(spark, tables_dir, "documents").select("doc_id", "text"))
