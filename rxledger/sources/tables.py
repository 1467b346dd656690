"""Readers for the claims, enrollment and dictionary tables stored as Parquet.

Every table is a folder or file named after the table inside one directory
(``<tables_dir>/<name>.parquet``). The readers pass the fixed schema, so a
projection reads only the columns it needs and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rxledger import schemas

CLAIM_ROWS = "rx_claim_rows"
THERAPY_ROWS = "refill_claim_rows"
MEMBER_SPANS = "member_spans"
LOOKUP_FILES = "ndc_lookup_files"
EXTRACT_TEXT = "claim_extract_text"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def claim_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claim transaction lines of every extract, 26 columns."""
    return spark.read.schema(schemas.CLAIMS_SCHEMA).parquet(table_path(tables_dir, CLAIM_ROWS))


def therapy_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim transaction lines of long-term therapies, in the layout of ``claim_rows``."""
    return spark.read.schema(schemas.CLAIMS_SCHEMA).parquet(table_path(tables_dir, THERAPY_ROWS))


def member_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment spans as delivered: one row per coverage span, ids not normalised."""
    return spark.read.schema(schemas.ENROLLMENT_SCHEMA).parquet(table_path(tables_dir, MEMBER_SPANS))


def lookup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug dictionary files, one row per file with its whole JSON text."""
    return spark.read.schema(schemas.LOOKUP_FILES_SCHEMA).parquet(table_path(tables_dir, LOOKUP_FILES))


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw claims extract files, one row per text line."""
    return spark.read.schema(schemas.EXTRACT_TEXT_SCHEMA).parquet(table_path(tables_dir, EXTRACT_TEXT))
