"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last one writes them as token files and
returns what these hold. What a stage returns is written as Parquet and read
again, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import decontamination, mixing, near_dedup, quality, tables, token_files
from rxledger.operators.sizing import broadcast_if_small


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without some doc_ids; rows that have none stay."""
    return docs.join(broadcast_if_small(tables.saved(ids, "dropped")), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the models fitted on ``labels`` reject neither as poor nor as toxic."""
    labels = tables.read(spark, tables_dir, "labels")
    return quality.good_documents(docs, quality.fit_quality(docs, labels), quality.fit_toxicity(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its shingles or more, and one
    row of those that repeat a doc_id."""
    again = tables.saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "again")
    if not again.isEmpty():
        docs = _without(docs, again).unionByName(docs.join(again, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns))
    groups = near_dedup.near_duplicates(docs, percent=80, matches=35)
    return _without(docs, groups.where("not kept").select("doc_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    found = decontamination.benchmark_passages(docs, tables.read(spark, tables_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def interleave_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that holds the target share of each source."""
    return mixing.in_turn(docs, mixing.tempered_shares(mixing.source_sizes(docs)))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files in the order in which the documents stand in their own files."""
    at = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return token_files.tokenized(at, order=["file", "row"])


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing to target weights", interleave_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the digest of the token files."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = tables.saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
