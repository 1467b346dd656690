"""Near-duplicate documents by an inverted join of MinHash coordinates.

Every text becomes the set of its word shingles and a signature of 64 minima.
A (coordinate, minimum) pair is posted for a document like a word is in a
search index; two documents collide once for each posting they share, and the
share of colliding coordinates estimates the Jaccard similarity of their sets.

* *Prefix merging*: of 64 postings, only the ``64 - matches + 1`` rarest are
  joined. Two documents that collide at least ``matches`` times share one of
  them, and passages that very many documents share stay out of the join.
* *Skip merging*: only connected groups are asked for, so a posting list whose
  documents are already in one group is skipped. In the first rounds the
  documents of a list meet a few random members of it, which is linear in the
  length of the list; the pairs that then still stand between different groups
  are all compared.

Each candidate is confirmed on the two full shingle sets. Documents with equal
sets are one node from the start, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.llm import tables
from rxledger.llm.words import PART_BYTES, Words, mix, parts, shingle_sets
from rxledger.operators.graph import connected_components, min_label_components
from rxledger.operators.sizing import broadcast_if_small

COORDINATES = 64
#: Collisions of a candidate. A pair at similarity 0.85 has 54 on average, and
#: fewer than 40 about once in a million.
MATCHES = 40
#: Rounds in which documents meet a few random members of their lists, and how
#: many. Only what they leave apart is compared pair by pair.
ROUNDS, MEET = 2, 4
#: Shingle sets of so many bytes are compared with as many others in one task.
BLOCK_BYTES = 4 << 20

_rng = np.random.Generator(np.random.PCG64(7))
_FLIP = _rng.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
_TURN = _rng.integers(0, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each of 64 orders of the shingles, for each non-empty set."""
    if not sets:
        return np.zeros((0, COORDINATES), np.uint32)
    x = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    at = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), COORDINATES), np.uint32)
    for i in range(COORDINATES):
        out[:, i] = np.minimum.reduceat((x ^ _FLIP[i]) * _TURN[i], at)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _sketches(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                sets = shingle_sets(Words(part["text"]), k)
                full = [s for s in sets if len(s)]
                sig = iter(signatures(full))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                        pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                        pa.array([next(sig).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "sum_1", "sum_2", "signature"],
                )

    return run


def _postings(column: pa.Array) -> np.ndarray:
    sig = np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mix(sig.astype(np.uint64) | (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)))


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        posting = _postings(batch["signature"]).ravel().view(np.int64)
        doc = np.repeat(batch["doc_id"].to_numpy(), COORDINATES)
        yield pa.RecordBatch.from_arrays([pa.array(posting), pa.array(doc)], ["posting", "doc_id"])


def posting_lists(signature: DataFrame, matches: int) -> DataFrame:
    """(posting, doc_id) of the lists to be merged: of each document the
    ``COORDINATES - matches + 1`` rarest postings, without those that no other
    document has. A document with fewer than ``matches`` shared ones has none."""
    posted = signature.mapInArrow(_posted, "posting long, doc_id long")
    shared = posted.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    own = posted.join(shared, "posting").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("p"))
    rare = own.where(F.size("p") >= matches).withColumn("p", F.expr(f"slice(p, 1, size(p) - {matches} + 1)"))
    return rare.select(F.explode("p.posting").alias("posting"), "doc_id")


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                sets = shingle_sets(Words(part["text"]), k)
                yield pa.RecordBatch.from_arrays([part["doc_id"], _binary(sets)], ["doc_id", "shingles"])

    return run


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate((x, y)))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _links(percent: int):
    """Keep the pairs with 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                keep.append(_similar(x, y, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


class _Groups:
    """Groups of linked documents, found round by round over the posting lists."""

    def __init__(self, docs: DataFrame, lists: DataFrame, signature: DataFrame, k: int, matches: int, percent: int):
        self.docs, self.lists, self.signature = docs, lists, signature
        self.k, self.matches, self.percent = k, matches, percent
        self.group = lists.select("doc_id", F.col("doc_id").alias("group")).distinct()

    def open_lists(self, turn: int) -> DataFrame:
        """The postings of lists that hold several groups, with random members. Lists
        of much the same documents have the same ones, so their pairs coincide."""
        posted = self.lists.join(self.group, "doc_id")
        some = [
            F.min(F.struct(F.xxhash64("doc_id", F.lit(MEET * turn + i)).alias("by"), "doc_id", "group"))
            for i in range(MEET)
        ]
        lists = posted.groupBy("posting").agg(
            F.min("group").alias("low"), F.max("group").alias("high"), F.array(*some).alias("others")
        )
        return posted.join(lists.where("low < high").select("posting", "others"), "posting")

    def colliding(self, pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose signatures collide often enough, with the count."""
        a = self.signature.select(F.col("doc_id").alias("a"), F.col("signature").alias("of_a"))
        b = self.signature.select(F.col("doc_id").alias("b"), F.col("signature").alias("of_b"))
        return pairs.join(a, "a").join(b, "b").mapInArrow(_collisions(self.matches), "a long, b long, n int")

    def shingles(self, ids: DataFrame) -> DataFrame:
        """The full shingle sets of some documents."""
        some = self.docs.join(broadcast_if_small(ids), "doc_id").dropDuplicates(["doc_id"])
        return tables.saved(some.mapInArrow(_sets(self.k), "doc_id long, shingles binary"), "shingles")

    def confirm(self, pairs: DataFrame) -> None:
        """Merge the groups of the pairs that are similar enough."""
        pairs = tables.saved(pairs.select("a", "b"), "pairs")
        shingles = self.shingles(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
        a = shingles.select(F.col("doc_id").alias("a"), F.col("shingles").alias("shingles_a"))
        b = shingles.select(F.col("doc_id").alias("b"), F.col("shingles").alias("shingles_b"))
        links = pairs.join(a, "a").join(b, "b").mapInArrow(_links(self.percent), "a long, b long")
        of_a, of_b = self.group.toDF("a", "group_a"), self.group.toDF("b", "group_b")
        self.merge(links.join(of_a, "a").join(of_b, "b").select("group_a", "group_b"))

    def merge(self, links: DataFrame) -> None:
        merged = connected_components(links, "group_a", "group_b").toDF("group", "merged")
        self.group = tables.saved(
            self.group.join(merged, "group", "left").select("doc_id", F.coalesce("merged", "group").alias("group")),
            "groups",
        )

    def meet_some(self, turn: int) -> None:
        """Each document meets random ones of each of its lists; it is compared
        with those that it collides with most."""
        met = self.open_lists(turn).select("doc_id", "group", F.explode("others").alias("other"))
        pairs = met.where("group != other.group").select(F.col("doc_id").alias("a"), F.col("other.doc_id").alias("b"))
        most = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("n"), "b"))
        self.confirm(self.colliding(pairs.distinct()).withColumn("rank", most).where(f"rank <= {MEET}"))

    def blocks(self) -> DataFrame:
        """(pair, doc_id, group, shingles): what is left of the posting lists, dealt
        out so that every two documents that may be linked and still stand in two
        groups share a pair of blocks. A block holds about BLOCK_BYTES. A group that
        fills blocks of its own isn't compared with itself."""
        rest = tables.saved(self.open_lists(0).select("posting", "doc_id"), "open")
        area = min_label_components(rest, "doc_id", "posting").withColumnRenamed("component", "area")
        shingles = self.shingles(rest.select("doc_id").distinct())
        left = tables.saved(area.join(self.group, "doc_id").join(shingles, "doc_id"), "left")
        size = F.sum(F.octet_length("shingles") + 64)
        of_group = left.groupBy("area", "group").agg(size.alias("size"))
        own = F.when(F.col("size") >= BLOCK_BYTES, F.col("group"))
        shares = of_group.withColumn("own", own)
        counts = shares.groupBy("area", "own").agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("n"))
        dealt = (
            left.join(shares.drop("size"), ["area", "group"])
            .join(counts.withColumnRenamed("own", "whose"), "area")
            .where("own <=> whose")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n"))
        )
        block = counts.select("area", "own", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"))
        block = block.withColumn("id", F.struct(F.coalesce("own", F.lit(-1)).alias("own"), "block"))
        pairs = (
            block.alias("x")
            .join(block.alias("y"), "area")
            .where("x.id <= y.id and (x.own is null or not x.own <=> y.own)")
            .select(F.xxhash64("area", "x.id", "y.id").alias("pair"), "area", F.array_distinct(F.array("x.id", "y.id")).alias("ids"))
            .select("pair", "area", F.explode("ids").alias("id"))
            .select("pair", "area", F.col("id.own").alias("owner"), F.col("id.block").alias("block"))
        )
        dealt = dealt.withColumn("owner", F.coalesce("own", F.lit(-1)))
        return dealt.join(pairs, ["area", "owner", "block"]).select("pair", "doc_id", "group", "shingles")

    def meet_all(self) -> None:
        """Compare all that still stands in different groups of one area."""
        compare = _compare(self.matches, self.percent)
        self.merge(self.blocks().groupBy("pair").applyInArrow(compare, "group_a long, group_b long"))


def _compare(matches: int, percent: int):
    """Links between the groups in two blocks, enough to connect what is linked."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        group = table["group"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        sig, size = signatures(sets), np.array([len(x) for x in sets])
        root = {g: g for g in group.tolist()}

        def find(g: int) -> int:
            while root[g] != g:
                root[g] = root[root[g]]
                g = root[g]
            return g

        links = []
        for i in range(1, len(sets)):
            n = (sig[:i] == sig[i]).sum(1)
            near = 100 * np.minimum(size[:i], size[i]) >= percent * np.maximum(size[:i], size[i])
            met = np.flatnonzero((n >= matches) & near & (group[:i] != group[i]))
            for j in met[np.argsort(-n[met], kind="stable")].tolist():
                a, b = find(int(group[i])), find(int(group[j]))
                if a != b and _similar(sets[i], sets[j], percent):
                    root[a] = b
                    links.append((a, b))
        return pa.table({c: pa.array([x[k] for x in links], pa.int64()) for k, c in enumerate(("group_a", "group_b"))})

    return run


def _collisions(matches: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, COORDINATES)
                for c in ("of_a", "of_b")
            )
            n = (x == y).sum(1).astype(np.int32)
            both = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(n)], ["a", "b", "n"])
            yield both.filter(pa.array(n >= matches))

    return run


def near_duplicates(docs: DataFrame, percent: int = 85, k: int = 5, matches: int = MATCHES) -> DataFrame:
    """Groups of documents whose shingle sets are alike.

    Args:
        docs: ``doc_id`` (long) and ``text``; other columns are ignored.
        percent: documents are linked if 100 * intersection >= percent * union.
        k: words of a shingle.
        matches: colliding coordinates of a candidate, of 64.

    Returns:
        For each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
        (the smallest doc_id reachable over links) and ``kept`` (whether this is
        that document). A text that is null or has no words is linked with
        nothing. A row without doc_id is kept and has no component. Rows that
        repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    runtime.ensure_package_on_executors(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, sum_1 long, sum_2 long, signature binary"
    sketches = tables.saved(docs.mapInArrow(_sketches(k), schema), "sketches")
    equal = ["n_shingles", "sum_1", "sum_2"]
    nodes = tables.saved(
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy(*equal)
        .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
        .select(*equal, "first.*"),
        "nodes",
    )
    signature = nodes.select("doc_id", "signature")
    lists = tables.saved(posting_lists(signature, matches), "lists")
    groups = _Groups(docs, lists, signature, k, matches, percent)
    for turn in range(ROUNDS):
        groups.meet_some(turn)
    groups.meet_all()
    component = nodes.join(groups.group, "doc_id", "left").select(
        *equal, F.coalesce("group", "doc_id").alias("component_id")
    )
    return (
        sketches.join(component, equal, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
