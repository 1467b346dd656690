"""Phrases whose words stand together more often than chance would have it.

Each word is counted once, as the first of a window of the longest phrase; windows
that end earlier are padded. ROLLUP then sums the counts over ever shorter beginnings,
which gives the number of every phrase, every word and each language's words without
listing phrases of each length.

Most windows are unique. Before they are counted, they end where their words can't be a
frequent phrase any more, so there are about as many different ones as frequent phrases.
What can be frequent is counted by hash, in slots that may count too much but never too
little: first neighbouring words, then the longer phrases made of frequent neighbours.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import slots, tables
from rxledger.llm.words import Words, mix, parts, runs, with_bytes
from rxledger.operators.sizing import broadcast_if_small

#: A phrase has 2 to LONGEST words and stands in the texts of a language LEAST times or more.
LONGEST = 5
LEAST = 100
#: Phrases listed for each language.
LISTED = 2_000
#: Phrases are counted by hash in a slot for about so many bytes of text.
SLOT_BYTES = 24

# letters as lower case, what ends a piece of text as a line feed
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*b".,;:!?\n\x0b\x0c\r"]] = 10


class Pieces:
    """The words of a batch of texts, the text that each is from, and whether the next word
    stands in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = Words(with_bytes(batch["text"], _PLAIN))
        self.text = np.repeat(np.arange(len(words)), np.diff(words.first))
        piece = np.cumsum(words.data == 10)[words.start]
        self.joined = (np.diff(piece) == 0) & (np.diff(self.text) == 0)
        langs = batch["lang"].dictionary_encode()
        self._seeds = np.array([zlib.crc32(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)
        self.lang, self.langs = langs.indices.to_numpy()[self.text], langs.dictionary

    def phrases(self, frequent: bytes | None, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 2 to ``longest`` words: a hash of the phrase that begins at each word, with its
        language, and whether it stands in one piece and all its beginnings are ``frequent``
        (None: whatever they are)."""
        whole = np.ones(len(self.text), bool)
        for k in range(2, longest + 1):
            phrase = runs(self.words.hash, k)
            phrase = mix(phrase + self._seeds[self.lang[: len(phrase)]])
            whole = whole[: len(phrase)] & self.joined[k - 2 :]
            if frequent is not None:
                whole &= slots.is_marked(frequent, phrase)
            yield phrase, whole

    def strings(self) -> pa.DictionaryArray:
        """The words themselves."""
        words = self.words
        length = words.end - words.start
        at = np.repeat(words.start - np.concatenate(([0], np.cumsum(length)[:-1])), length) + np.arange(length.sum())
        offsets = np.concatenate(([0], np.cumsum(length)))
        return pa.LargeStringArray.from_buffers(len(length), pa.py_buffer(offsets), pa.py_buffer(words.data[at])).dictionary_encode()


def _pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Hashes of neighbouring words."""
    for part in parts(batch):
        for pair, whole in Pieces(part).phrases(None, 2):
            yield pair[whole]


def _phrases_of(pairs: Broadcast, longest: int):
    """Hashes of the phrases in which all neighbours may be frequent."""

    def run(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in parts(batch):
            pieces = Pieces(part)
            _, linked = next(pieces.phrases(pairs.value, 2))
            every = linked
            for k, (phrase, _) in enumerate(pieces.phrases(None, longest)):
                every = every[: len(phrase)] & linked[k:]
                yield phrase[every]

    return run


def _windows(frequent: Broadcast, longest: int):
    """How often each window of ``longest`` words begins in a part of the texts. It is padded
    with empty words where its piece ends or its beginning can't be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                pieces = Pieces(part)
                length = np.ones(len(pieces.text), np.int64)
                for _, whole in pieces.phrases(frequent.value, longest):
                    length[: len(whole)] += whole
                strings = pieces.strings()
                ids = np.concatenate((strings.indices.to_numpy(), np.full(longest, len(strings.dictionary))))
                words = {f"w{k}": np.where(length > k, ids[k : k + len(length)], len(strings.dictionary)) for k in range(longest)}
                counted = pa.table({"lang": pieces.lang} | words).group_by(["lang", *words]).aggregate([([], "count_all")])
                known = pa.concat_arrays([strings.dictionary.cast(pa.string()), pa.array([""])])
                columns = [pieces.langs.take(counted["lang"].combine_chunks()), *(known.take(counted[w].combine_chunks()) for w in words)]
                yield pa.RecordBatch.from_arrays([*columns, counted["count_all"].combine_chunks()], ["lang", *words, "n"])

    return run


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Phrases of up to ``longest`` words that stand in the texts of a language ``least``
    times or more, single words too.

    Args:
        docs: ``text`` and ``lang`` (null: ``und``). The letters A-Z count as a-z. Texts end,
            and break into pieces, at ``.,;:!?`` and line ends; words are what spaces and tabs
            part. Overlapping occurrences all count. Null and empty texts have no words.

    Returns:
        ``lang``, ``words`` (their number), ``phrase`` (words parted by a space), ``f``. The
        row with 0 words has the number of all words of the language.
    """
    spark = docs.sparkSession
    runtime.ensure_package_on_executors(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(text.alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = slots.slot_bits(size, SLOT_BYTES)
    frequent = slots.frequent_slots(docs, _pairs, bits, least)
    if longest > 2:
        frequent = slots.frequent_slots(docs, _phrases_of(spark.sparkContext.broadcast(frequent), longest), bits, least)

    words = [f"w{k}" for k in range(longest)]
    schema = "lang string, " + ", ".join(f"{w} string" for w in words) + ", n long"
    windows = docs.mapInArrow(_windows(spark.sparkContext.broadcast(frequent), longest), schema)
    windows = windows.groupBy("lang", *words).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *words).agg(F.sum("n").alias("f"), F.bit_count(F.grouping_id()).alias("cut"))
    sums = sums.withColumn("words", (longest - F.col("cut")).cast("int"))
    whole = F.expr(f"words = 0 or (words > 0 and f >= {least} and array({', '.join(words)})[greatest(words, 1) - 1] != '')")
    return sums.where(whole).select("lang", "words", F.concat_ws(" ", *words).alias("phrase"), "f")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, listed: int = LISTED, contained_percent: int = 100) -> DataFrame:
    """The phrases of each language that hold together best.

    A phrase is cut in two after each of its words; its score is that of the cut that
    explains it best, the least of 1000 * a * n / (l * r), rounded down (ties: the first cut).

    Args:
        docs: as for ``phrase_counts``.
        least, longest: occurrences and words of a phrase.
        listed: phrases listed for each language, best first; ties: more frequent, then by bytes.
        contained_percent: a phrase is left out if a longer one that contains it is as
            frequent as this share of it.

    Returns:
        ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of
        its two parts), ``n`` (words of the language), ``score``. Nothing for an empty table.
    """
    counts = tables.saved(phrase_counts(docs, least, longest), "phrases")
    phrases = counts.where("words > 0").select("lang", "phrase", "f")
    candidates = counts.where("words > 1").withColumnRenamed("f", "a")
    word = F.split("phrase", " ")

    def part(first: str, size: str):
        return F.array_join(F.slice(word, F.expr(first), F.expr(size)), " ")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("left", part("1", "k")).withColumn("right", part("k + 1", "words - k"))
    cuts = cuts.join(broadcast_if_small(phrases.toDF("lang", "left", "l")), ["lang", "left"])
    cuts = cuts.join(broadcast_if_small(phrases.toDF("lang", "right", "r")), ["lang", "right"])
    cuts = cuts.join(F.broadcast(counts.where("words = 0").select("lang", F.col("f").alias("n"))), "lang")
    big = {c: f"cast({c} as decimal(19, 0))" for c in "alrn"}
    cuts = cuts.withColumn("score", F.expr(f"({big['a']} * {big['n']} * 1000) div ({big['l']} * {big['r']})"))
    lowest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where("words > 2").withColumn("size", F.explode(F.expr("sequence(2, words - 1)")))
    inner = inner.withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)"))).select("lang", part("first", "size").alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {contained_percent} * a")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", place.cast("long")).where(F.col("rank") <= listed)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language in ``documents``."""
    return collocations(tables.read(spark, tables_dir, "documents"))
