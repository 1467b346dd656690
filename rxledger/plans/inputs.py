"""Default parameters and the prepared inputs every report starts from."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import claims as claim_ops
from rxledger.operators import drugs as drug_ops
from rxledger.operators import members as member_ops
from rxledger.sources import csv_files, drug_lookup, tables

# Parameters of the patient summary: enrollment date and fill period.
AS_OF = dt.date(2020, 7, 1)
PERIOD_START = dt.date(2020, 1, 1)
PERIOD_END = dt.date(2020, 6, 30)


def prepared_claims(spark: SparkSession, tables_dir: str, legacy_types: bool = False) -> DataFrame:
    rows = tables.claim_rows(spark, tables_dir)
    if legacy_types:
        rows = claim_ops.legacy_amounts(rows)
    return claim_ops.prepare_claims(rows)


def enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_ops.prepare_enrollment(tables.member_spans(spark, tables_dir))


def drug_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drug_lookup.prepare_drug_lookup(tables.lookup_files(spark, tables_dir))


def period_claims(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    legacy_types: bool = False,
) -> DataFrame:
    return claim_ops.in_period(prepared_claims(spark, tables_dir, legacy_types), start, end)


def named_period_claims(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    how: str = "left",
    legacy_types: bool = False,
) -> DataFrame:
    """Period claims joined to the dictionary on ndc_9 (``left`` keeps unknown
    codes with a NULL generic_name)."""
    claims = period_claims(spark, tables_dir, start, end, legacy_types)
    return drug_ops.attach_generic_names(claims, drug_lookup_table(spark, tables_dir), how=how)


@dataclass
class RawInputs:
    """What the summary job reads, as delivered: claim rows, enrollment spans and
    dictionary files."""

    claim_rows: DataFrame
    member_spans: DataFrame
    lookup_files: DataFrame


def from_tables(spark: SparkSession, tables_dir: str) -> RawInputs:
    """The Parquet tables of a folder."""
    return RawInputs(
        tables.claim_rows(spark, tables_dir),
        tables.member_spans(spark, tables_dir),
        tables.lookup_files(spark, tables_dir),
    )


def from_files(spark: SparkSession, claims: str, enrollment: str, dictionary: str) -> RawInputs:
    """Claims extracts and the enrollment file as CSV, the dictionary as JSON
    files; each a file, a folder or a glob."""
    return RawInputs(
        csv_files.read_extract_files(spark, claims),
        csv_files.read_enrollment_csv(spark, enrollment),
        drug_lookup.read_drug_lookup_json(spark, dictionary),
    )
