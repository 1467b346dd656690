"""Passages of several lines that stand in many documents.

A text is cut into chunks of whole lines, blank ones left out. A line is a cut where
its hash is the smallest of some window of lines, so lines put in or taken out
elsewhere move no other cut, and a passage that documents share is cut alike in all
of them. A chunk goes from one cut to the next and holds both. With windows of ``w``
lines, every shared passage of ``2 * w`` lines holds two cuts at least, thus a whole
chunk, and its edges are less than ``w`` lines away from one.

Chunks that occur again anywhere are found by their hash. They are then looked up
byte by byte, alone and with up to ``w - 1`` lines before or behind them, which
reaches the edges of the passage. The first occurrence of each stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm import tables
from rxledger.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small, estimated_bytes


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _blank(line: Column) -> Column:
    return F.trim(F.translate(line, "\n\r\t", "")) == ""


def _filled(lines: Column) -> Column:
    """The lines that aren't blank. Spans count in these."""
    return F.filter(lines, lambda x: ~_blank(x))


def _cuts(hashes: Column, window: int) -> Column:
    """Where the smallest hash of each window stands; of equal ones the last."""
    keys = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), (-i).alias("back")))

    def cuts(k: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(k) - window + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda s: -F.array_min(F.slice(k, s, window))["back"]))

    return F.when(F.size(hashes) >= window, F.transform(F.array(keys), cuts)[0])


def _between(cuts: Column) -> Column:
    """From each cut to the next one, both included."""

    def spans(c: Column) -> Column:
        last = F.greatest(F.size(c) - 1, F.lit(0))
        return F.transform(F.slice(c, F.lit(1), last), lambda x, i: F.struct(x.alias("start"), (F.get(c, i + 1) - x + 1).alias("n")))

    return F.transform(F.array(cuts), spans)[0]


def chunks(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``start``, ``n`` and ``hash`` of each chunk."""
    hashed = docs.select("doc_id", F.transform(_filled(_lines(F.col("text"))), lambda x: F.xxhash64(x)).alias("lines"))
    rows = hashed.select("doc_id", "lines", F.explode(_between(_cuts(F.col("lines"), window))).alias("at"))
    return rows.select("doc_id", "at.start", "at.n", F.xxhash64(F.slice("lines", F.col("at.start") + 1, F.col("at.n"))).alias("hash"))


def _widened(spans: Column, lines: Column, window: int) -> Column:
    """``spans`` with their text, and each with up to ``window - 1`` lines more on one side."""
    sides = [(0, 0), *((k, 0) for k in range(1, window)), *((0, k) for k in range(1, window))]

    def wider(x: Column) -> Column:
        return F.array(*(F.struct((x["start"] - a).alias("start"), (x["n"] + a + b).alias("n")) for a, b in sides))

    inside = F.filter(F.flatten(F.transform(spans, wider)), lambda x: (x["start"] >= 0) & (x["start"] + x["n"] <= F.size(lines)))
    text = lambda x: F.array_join(F.slice(lines, x["start"] + 1, x["n"]), "\n")
    return F.transform(F.array_distinct(inside), lambda x: F.struct(x["start"].alias("start"), x["n"].alias("n"), text(x).alias("chunk")))


def _by_document(spans: DataFrame, name: str) -> DataFrame:
    """``spans`` of each doc_id in text order, broadcast if they are small."""
    found = tables.saved(spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans")), name)
    size = estimated_bytes(found.select(F.explode("spans").alias("at")).select("at.*"))
    return F.broadcast(found) if size <= DEFAULT_BROADCAST_BYTES else found


def _joined(spans: DataFrame) -> DataFrame:
    """``spans`` with those that overlap or touch made one."""
    inside = Window.partitionBy("doc_id").orderBy("start", "n")
    end = F.col("start") + F.col("n")
    reach = F.max(end).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0)
    runs = spans.withColumn("begins", begins).withColumn("run", F.sum("begins").over(inside)).groupBy("doc_id", "run")
    return runs.agg(F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("n"))


def _outside(lines: Column, cut: Column) -> Column:
    """The lines before, between and behind the spans of ``cut``."""

    def gap(i: Column) -> Column:
        before = F.get(cut, i - 1)
        start = F.coalesce(before["start"] + before["n"], F.lit(0))
        return F.slice(lines, start + 1, F.greatest(F.coalesce(F.get(cut, i)["start"], F.size(lines)) - start, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(cut)), gap))


def _in_text(spans: Column, lines: Column) -> Column:
    """``spans`` counted in all lines, blank ones too."""
    places = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~_blank(F.get(lines, i)))

    def span(p: Column) -> Column:
        first, last = (lambda x: F.get(p, x["start"])), (lambda x: F.get(p, x["start"] + x["n"] - 1))
        return F.transform(spans, lambda x: F.struct(first(x).alias("start"), (last(x) - first(x) + 1).alias("n")))

    return F.transform(F.array(places), span)[0]


def without_repeated_chunks(docs: DataFrame, shortest: int = 2) -> DataFrame:
    """Remove runs of lines that occurred before.

    Args:
        docs: ``doc_id`` and ``text`` (null: empty); other columns are ignored. The
            first occurrence is that with the smallest doc_id, then the first line.
        shortest: Lines that a run must have to be removed, 2 or more. Every repeated
            run of that many is found. Blank lines don't count and may differ; those
            inside a run go with it.

    Returns:
        ``doc_id``, ``text`` without the repeated lines, and ``removed_lines``, for
        each row. Rows that repeat a doc_id are cut alike; rows without one stay as
        they are.
    """
    if shortest < 2:
        raise ValueError("a run has two lines or more")
    window = shortest // 2
    docs = docs.select("doc_id", "text")
    found = tables.saved(chunks(docs.where("doc_id is not null"), window), "chunks")
    place = F.xxhash64("doc_id", "start")
    twice = found.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("hash")
    maybe = _by_document(found.join(broadcast_if_small(tables.saved(twice, "twice")), "hash"), "spans")

    wide = F.transform(F.array(_filled(_lines(F.col("text")))), lambda lines: _widened(F.col("spans"), lines, window))[0]
    texts = docs.join(maybe, "doc_id").select("doc_id", F.explode(wide).alias("at"))
    texts = tables.saved(texts.select("doc_id", "at.*").withColumn("hash", F.xxhash64("chunk")), "texts")
    first = texts.groupBy("chunk").agg(F.min(F.struct("doc_id", "start", "n", "hash")).alias("first")).select("first.*")
    # where lines repeat at once, the next occurrences share lines with the first: they stay too
    first = first.select("doc_id", "hash", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("start"))
    again = texts.drop("chunk").join(first, ["doc_id", "start", "hash"], "left_anti")
    runs = _joined(again.select("doc_id", "start", "n").distinct()).where(F.col("n") >= shortest)
    cut = _by_document(runs, "cut")
    kept = F.transform(
        F.array(_lines(F.col("text"))), lambda x: F.struct(F.size(x).alias("all"), _outside(x, _in_text(F.col("spans"), x)).alias("lines"))
    )[0]
    rows = docs.join(cut, "doc_id", "left").select("doc_id", "text", F.when(F.col("spans").isNotNull(), kept).alias("kept"))
    return rows.select(
        "doc_id",
        F.coalesce(F.array_join("kept.lines", "\n"), "text", F.lit("")).alias("text"),
        F.coalesce(F.col("kept.all") - F.size("kept.lines"), F.lit(0)).cast("long").alias("removed_lines"),
    )


def documents_without_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``documents`` without runs of four or more lines that occurred before;
    shorter ones are often part of how code or lists are written."""
    return without_repeated_chunks(tables.read(spark, tables_dir, "documents"), shortest=4)
