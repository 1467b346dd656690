"""The drug dictionary: JSON objects that map a key to a product code and name.

Each file body is one JSON object ``{key: {"id": ..., "genericName": ...}}``.
Bodies are parsed strictly in the executors, one at a time, and repeated keys are
kept in text order. A body that is anything but one valid JSON object, and an
entry whose ``id`` or ``genericName`` is missing, null or not a string, fail the
job, whichever columns are asked for.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime, schemas

_ENTRIES = "file_name string, pos int, lookup_key string, ndc_9 string, generic_name string"


class _Pairs(list):
    """The members of a JSON object in text order, repeated keys included."""


def _entries_of(file_name: str | None, body: str | None) -> Iterator[tuple]:
    try:
        members = json.loads(body or "", object_pairs_hook=_Pairs)
    except ValueError as error:
        raise ValueError(f"drug dictionary file is not one JSON object: {file_name}: {error}") from None
    if not isinstance(members, _Pairs):
        raise ValueError(f"drug dictionary file is not one JSON object: {file_name}")
    for pos, (key, entry) in enumerate(members):
        fields = dict(entry) if isinstance(entry, _Pairs) else {}
        for name in ("id", "genericName"):
            if not isinstance(fields.get(name), str):
                raise ValueError(f"drug dictionary entry without a string {name}: key {key} in {file_name}")
        yield file_name, pos, key, fields["id"], fields["genericName"]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["file_name", "pos", "lookup_key", "ndc_9", "generic_name"]
    kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        for file_name, body in zip(batch["file_name"].to_pylist(), batch["body"].to_pylist(), strict=True):
            rows = list(_entries_of(file_name, body))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names)


def lookup_entries(files: DataFrame) -> DataFrame:
    """Every entry of every body, checked: (file_name, pos, lookup_key, ndc_9,
    generic_name). pos is the entry's position in its body's text."""
    runtime.ensure_package_on_executors(files.sparkSession)
    return files.select("file_name", "body").mapInArrow(_parse, _ENTRIES)


def kept_entries(entries: DataFrame) -> DataFrame:
    """One entry per outer key: the last occurrence within a body, and among
    files the one with the greatest file name. Keeps file_name for reports."""
    winner = F.max_by(
        F.struct("file_name", "ndc_9", "generic_name"), F.struct("file_name", "pos")
    )
    return (
        entries.groupBy("lookup_key")
        .agg(winner.alias("w"))
        .select("lookup_key", "w.file_name", "w.ndc_9", "w.generic_name")
    )


def prepare_drug_lookup(files: DataFrame) -> DataFrame:
    """(lookup_key, ndc_9, generic_name), one row per outer key, all verbatim.
    Several keys may share one ndc_9; they all stay."""
    return kept_entries(lookup_entries(files)).select("lookup_key", "ndc_9", "generic_name")


def read_drug_lookup_json(spark: SparkSession, path: str) -> DataFrame:
    """Read dictionary files (a file, folder or glob of JSON files) whole, one
    row per file, in the shape of ``ndc_lookup_files``."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("body"),
    ).select([F.col(f.name).cast(f.dataType) for f in schemas.LOOKUP_FILES_SCHEMA.fields])
