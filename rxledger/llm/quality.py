"""Text quality by a generalised additive model with pairwise interactions.

A score is a sum of one number per feature and one per pair of features that
interact, looked up in small tables. Boosting goes over the features in turn,
again and again; each visit fits a shallow tree on that feature alone to what is
still unexplained and adds a little of it to the feature's table. What remains
is then fitted by tables over pairs of features. To score a text is to find the
bins of its features and add up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import tables
from rxledger.llm.words import Words, parts, with_bytes

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000

FEATURES = (
    "words",
    "bytes_per_word",
    "upper_case",
    "digits",
    "marks",
    "odd_symbols",
    "words_ending_in_symbols",
    "symbol_words",
    "distinct_words",
    "repeated_neighbours",
    "most_frequent_word",
    "words_per_line",
    "distinct_lines",
    "sentence_ends",
)


def _table(chars: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars.encode())] = True
    return out


_UPPER, _DIGIT = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")
_MARK, _SYMBOL = _table(".,;:!?'\"()-"), _table("#$%&*+/<=>@[\\]^_`{|}~")
#: Bytes with marks, digits and symbols as spaces: what is left are letters.
_LETTERS = np.where(_MARK | _SYMBOL | _DIGIT, 32, np.arange(256)).astype(np.uint8)
_END, _LINE = _table(".!?"), _table("\n")


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a text without words has zeros."""
    words = Words(texts)
    data, base, first = words.data, words.base, words.first
    n = np.diff(first)
    size = np.maximum(np.diff(base), 1)
    count = np.maximum(n, 1)

    def share(which: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(which[data]))[base]) / size

    def of_words(flag: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flag))[first]) / count

    last = data[words.end - 1] if len(words.end) else data[:0]
    once = words.end - words.start == 1
    same = np.zeros(len(words.hash), bool)
    same[1:] = words.hash[1:] == words.hash[:-1]
    distinct, most, lines, own_lines = (np.zeros(len(n)) for _ in range(4))
    raw = data.tobytes()
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if b > a:
            found = np.sort(words.hash[a:b])
            edges = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            distinct[i] = len(edges) / (b - a)
            most[i] = np.diff(np.append(edges, b - a)).max() / (b - a)
        every = [x for x in raw[base[i] : base[i + 1]].split(b"\n") if x]
        lines[i], own_lines[i] = len(every), len(set(every)) / max(len(every), 1)
    columns = [
        np.log1p(n),
        np.minimum(size / count, 100.0) * (n > 0),
        share(_UPPER),
        share(_DIGIT),
        share(_MARK),
        share(_SYMBOL),
        of_words((_SYMBOL | _table("!"))[last]),
        of_words(once & _SYMBOL[last]),
        distinct,
        of_words(same),
        most,
        np.log1p(n / np.maximum(lines, 1)),
        own_lines,
        of_words(_END[last]),
    ]
    return np.column_stack(columns)


@dataclass
class AdditiveModel:
    """``intercept``, a table of each feature over its bins, and one over the bins
    of each pair. ``cuts``: the inner edges of the bins of each feature."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray, cuts: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(c, x[:, j], "right") for j, c in enumerate(cuts)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        fine, coarse = self.bins(x, self.cuts), self.bins(x, self.coarse)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.single):
            total += table[fine[j]]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _quantile_cuts(x: np.ndarray, n: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]


def _steps(error: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """The step function with at most ``leaves`` steps over the bins of a feature
    that follows the error best: each split is the one that gains most."""
    e, w = np.append(0, np.cumsum(error)), np.append(0, np.cumsum(weight))
    edges = [0, len(error)]

    def gain(a: int, b: int) -> tuple[float, int]:
        if b - a < 2:
            return 0.0, a
        m = np.arange(a + 1, b)
        left, right, both = (
            (e[m] - e[a]) ** 2 / (w[m] - w[a] + ridge),
            (e[b] - e[m]) ** 2 / (w[b] - w[m] + ridge),
            (e[b] - e[a]) ** 2 / (w[b] - w[a] + ridge),
        )
        k = int(np.argmax(left + right))
        return float((left + right)[k] - both), int(m[k])

    while len(edges) <= leaves:
        most, at = max(gain(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True))
        if most <= 1e-9:
            break
        edges = sorted([*edges, at])
    out = np.zeros(len(error))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        out[a:b] = (e[b] - e[a]) / (w[b] - w[a] + ridge)
    return out


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, leaves: int = 4, pairs: int = 6, ridge: float = 2.0
) -> AdditiveModel:
    """Fit the tables to labels 0 and 1. Both labels weigh the same in total, so
    0.5 lies between them however rare one is. One label only: a constant."""
    cuts, coarse = _quantile_cuts(x, 64), _quantile_cuts(x, 8)
    single = [np.zeros(len(c) + 1) for c in cuts]
    model = AdditiveModel(cuts, coarse, 0.0, single, {})
    ones = y.mean() if len(y) else 0.5
    if ones in (0, 1) or not len(y):
        model.intercept = {0.0: -5.0, 1.0: 5.0}.get(float(ones), 0.0)
        return model
    weight = np.where(y == 1, 0.5 / ones, 0.5 / (1 - ones))
    fine, total = model.bins(x, cuts), np.zeros(len(y))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weight * (y - p), weight * p * (1 - p)

    for _ in range(rounds):
        for j, at in enumerate(fine):
            error, curve = slopes()
            size = len(single[j])
            step = rate * _steps(np.bincount(at, error, size), np.bincount(at, curve, size), leaves, ridge)
            single[j] += step
            total += step[at]
    rough = model.bins(x, coarse)
    error, curve = slopes()
    found = []
    for a, b in combinations(range(x.shape[1]), 2):
        width = len(coarse[b]) + 1
        cell = rough[a] * width + rough[b]
        e, w = np.bincount(cell, error), np.bincount(cell, curve)
        found.append((float((e**2 / (w + ridge)).sum()), a, b))
    chosen = sorted(found, reverse=True)[:pairs]
    model.pairs = {(a, b): np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for _, a, b in chosen}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            error, curve = slopes()
            cell = rough[a] * table.shape[1] + rough[b]
            e, w = np.bincount(cell, error, table.size), np.bincount(cell, curve, table.size)
            step = rate * (e / (w + ridge)).reshape(table.shape)
            table += step
            total += step[rough[a], rough[b]]
    return model


@dataclass
class ToxicWords:
    """Words that stand in toxic texts more often than in others: sorted hashes and, for
    each, the logarithm of how many times as often. ``model`` weighs what a text has of them."""

    words: np.ndarray
    weight: np.ndarray
    model: AdditiveModel | None = None

    def features(self, texts: pa.Array) -> np.ndarray:
        """The strongest weight of each text, the two strongest together, their sum, and the
        share of such words."""
        words = Words(with_bytes(texts.fill_null(""), _LETTERS))
        at = np.minimum(np.searchsorted(self.words, words.hash), len(self.words) - 1)
        weight = np.where(self.words[at] == words.hash, self.weight[at], 0.0) if len(self.words) else np.zeros(len(words.hash))
        out = np.zeros((len(words), 4))
        for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            own = weight[a:b][weight[a:b] > 0]
            if len(own):
                top = np.sort(own)[-2:]
                out[i] = top[-1], top.sum(), own.sum(), len(own) / (b - a)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.model.score(self.features(texts))


def _words_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a batch have each word."""
    for batch in batches:
        for part in parts(batch):
            words, toxic = Words(with_bytes(part["text"].fill_null(""), _LETTERS)), part["label"].to_numpy() == 1
            own = [np.unique(words.hash[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            hashes, at = np.unique(np.concatenate(own), return_inverse=True)
            of = np.repeat(toxic, [len(x) for x in own])
            counts = (np.bincount(at[which], minlength=len(hashes)) for which in (of, ~of))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (hashes, *counts)], ["word", "bad", "good"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicWords:
    """Learn ``labels.toxic`` (0 or 1) from the texts of ``docs``: which words are telling from
    one half of the labelled documents, and how much of them is toxic from the other half.
    At most ``rows`` documents are used, as in ``fit_quality``."""
    runtime.ensure_package_on_executors(docs.sparkSession)
    known = _labelled(docs, labels, "toxic", rows)
    n = {r["label"]: r["n"] for r in known.where("half = 1").groupBy("label").agg(F.count("*").alias("n")).collect()}
    seen = known.where("half = 1").select("label", "text").mapInArrow(_words_seen, "word long, bad long, good long")
    seen = seen.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (n.get(0, 0) + 1))
    telling = seen.withColumn("weight", weight).where("bad >= 3 and weight > 1").select("word", "weight").toArrow()
    hashes = telling["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    found = ToxicWords(hashes[order], telling["weight"].to_numpy()[order])
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                x = pa.array(shared.value.features(part["text"]).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part["label"], x], ["label", "x"])

    got = known.where("half = 0").select("label", "text").mapInArrow(run, "label int, x array<double>").toArrow()
    x, y = np.array(got["x"].to_pylist(), float).reshape(-1, 4), got["label"].to_numpy().astype(float)
    order = np.lexsort((*x.T, y))
    found.model = fit(x[order], y[order], pairs=2)
    return found


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            rows = [r.tolist() for r in features(part["text"])]
            yield pa.RecordBatch.from_arrays([part["quality"], pa.array(rows, pa.list_(pa.float64()))], ["quality", "x"])


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                score = pa.array(model.value.score(features(part["text"])))
                yield pa.RecordBatch.from_arrays([part["doc_id"], score], ["doc_id", "score"])

    return run


def _good(models, least: float, most: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, toxic = models.value
        for batch in batches:
            for part in parts(batch):
                part = part.filter(pa.array(model.score(features(part["text"])) >= least))
                if toxic is not None and part.num_rows:
                    part = part.filter(pa.array(toxic.score(part["text"]) < most))
                yield part

    return run


def _labelled(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``half`` (0 or 1, by doc_id) of the documents to learn from."""
    learn = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    learn = learn.where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) != 1)
    learn = learn.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    chosen = learn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)  # bounded by rows
    chosen = chosen.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``docs``.

    The third of the documents with crc32(doc_id) mod 3 = 1 is never learned
    from. Of the other labelled documents, at most ``rows`` are used: those with
    the smallest hash of their doc_id. Without any such document every text scores 0.5.
    """
    runtime.ensure_package_on_executors(docs.sparkSession)
    found = _labelled(docs, labels, "quality", rows).select(F.col("label").alias("quality"), "text")
    got = found.mapInArrow(_features_of, "quality int, x array<double>").toArrow()
    y = got["quality"].to_numpy().astype(float)
    x = np.array(got["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort((*x.T, y))  # the fit doesn't depend on the order of arrival
    return fit(x[order], y[order])


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for each row of ``docs``.
    A text that is null, empty or blank is scored like any other, as one without
    words."""
    spark = docs.sparkSession
    runtime.ensure_package_on_executors(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scores(spark.sparkContext.broadcast(model)), "doc_id long, score double")


def good_documents(
    docs: DataFrame, model: AdditiveModel, toxic: ToxicWords | None = None, least: float = 0.5, most: float = 0.5
) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``least`` or more for
    quality and, if ``toxic`` is given, less than ``most`` for toxicity. If no label
    tells toxic texts from others, toxicity removes nothing. Each task reads its texts
    once for both."""
    spark = docs.sparkSession
    runtime.ensure_package_on_executors(spark)
    if toxic is not None and not len(toxic.words):
        toxic = None
    return docs.mapInArrow(_good(spark.sparkContext.broadcast((model, toxic)), least, most), docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels``: ``doc_id``,
    ``held_out`` (not learned from), ``score`` and ``predicted`` (1: good)."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, tables.read(spark, tables_dir, "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    return quality_scores(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
