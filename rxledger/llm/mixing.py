"""Sources interleaved so that every stretch of a corpus has the target mix.

Each source is cut into blocks of text. A source with weight w is due a block
every 1/w turns: block j may start at turn floor(j/w) and has to be over by
ceil((j+1)/w). In each turn, of the blocks that may start, the one that is due
first is taken. All deadlines are met (the weights add up to 1), so at any turn
no source is a whole block ahead or behind. With whole shares the order repeats
after as many turns as there are shares; one period is worked out and every
block finds its turn in it by division.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.llm import tables

#: Characters of text in a block.
BLOCK_CHARS = 100_000
#: Turns of a period that tempered shares are rounded to.
PERIOD = 1_000
#: Documents of a source that are put in order together, about.
RUN_DOCUMENTS = 20_000


def period(shares: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, turn) of one period: ``shares[s]`` blocks of each source s."""
    turns = sum(shares.values())
    waiting = sorted(
        (j * turns // n, -(-(j + 1) * turns // n), source, j) for source, n in shares.items() for j in range(n)
    )
    due, out, at = [], [], 0
    for turn in range(turns):
        while at < len(waiting) and waiting[at][0] <= turn:
            _, deadline, source, j = waiting[at]
            heapq.heappush(due, (deadline, source, j))
            at += 1
        _, source, j = heapq.heappop(due)
        out.append((source, j, turn))
    return out


def tempered_shares(sizes: dict[str, int], power: float = 0.5, turns: int = PERIOD) -> dict[str, int]:
    """Shares in proportion to size ** power, one at least: with a power below 1
    small sources count for more than their size."""
    weights = {s: max(n, 1) ** power for s, n in sizes.items()}
    total = sum(weights.values())
    return {s: max(1, round(turns * w / total)) for s, w in weights.items()}


def turns(docs: DataFrame, shares: dict[str, int], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document its turn in the mix.

    Args:
        docs: ``doc_id``, ``source`` and ``text``; other columns are ignored. Rows
            that repeat a doc_id count as one document.
        shares: target share of each source, whole numbers above 0. They are held
            until a source runs out; the others then go on in their proportions.
        block_chars: characters of a block. A document belongs to the block that it
            begins in.

    Returns:
        ``doc_id``, ``source``, ``turn`` and ``place``, the order within a turn, for
        every doc_id. Documents whose source is null or has no share, have no turn.
    """
    if any(n < 1 for n in shares.values()):
        raise ValueError("shares are whole numbers above 0")
    spark = docs.sparkSession
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    every = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min("source").alias("source"), F.max(size).alias("size"))
    share = F.broadcast(spark.createDataFrame(list(shares.items()), "source string, share long"))
    kept = tables.saved(every.join(share, "source", "left"), "sizes")
    # a source is put in random order: first by run, then within each run
    count = kept.where("share is not null").groupBy("source").agg(F.ceil(F.count("*") / RUN_DOCUMENTS).alias("runs"))
    by = F.pmod(F.xxhash64("doc_id", F.lit("run")), F.col("runs"))
    dealt = kept.join(F.broadcast(count), "source").withColumn("run", by)
    before = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    of_run = dealt.groupBy("source", "run").agg(F.sum("size").alias("chars"))  # a row for each run
    base = of_run.select("source", "run", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "run").orderBy(F.xxhash64("doc_id"), "doc_id")
    ahead = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.withColumn("ahead", ahead).join(F.broadcast(base), ["source", "run"])
    placed = placed.withColumn("place", F.col("base") + F.col("ahead"))
    block = F.floor(F.col("place") / block_chars)
    first = spark.createDataFrame(period(shares), "source string, of_period long, first long")
    turn = F.floor(F.col("block") / F.col("share")) * sum(shares.values()) + F.col("first")
    found = (
        placed.withColumn("block", block)
        .withColumn("of_period", F.col("block") % F.col("share"))
        .join(F.broadcast(first), ["source", "of_period"])
        .select("doc_id", "source", turn.alias("turn"), "place")
    )
    none = F.lit(None).cast("long")
    return found.unionByName(kept.where("share is null").select("doc_id", "source", none.alias("turn"), none.alias("place")))


def in_turn(docs: DataFrame, shares: dict[str, int], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All rows and columns of ``docs`` in the order of the mix; those without a turn
    come last. Written to files, the order of files and rows is that of the mix."""
    place = turns(docs, shares, block_chars).select(
        "doc_id", F.struct(F.col("turn").isNull(), "turn", "place", "doc_id").alias("order of the mix")
    )
    order = F.col("order of the mix").asc_nulls_last()
    rows = docs.join(place, "doc_id", "left").repartitionByRange(order).sortWithinPartitions(order)
    return rows.select(*docs.columns)


def source_sizes(docs: DataFrame) -> dict[str, int]:
    """Characters of each source; a row for each source comes to the driver."""
    size = F.sum(F.char_length("text")).alias("chars")
    return {r.source: r.chars or 0 for r in docs.where("source is not null").groupBy("source").agg(size).collect()}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turns of the rows of ``documents``, with shares in proportion to the square
    root of what each source holds."""
    docs = tables.read(spark, tables_dir, "documents")
    return turns(docs, tempered_shares(source_sizes(docs)))
