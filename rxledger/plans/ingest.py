"""Ingest raw claims extract files into typed claim rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxledger import runtime
from rxledger.schemas import CLAIM_COLUMNS
from rxledger.sources import extract_parser, tables
from rxledger.streaming import ingest as extract_tables


def claims_extract_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every raw extract file parsed by position into the
    26 claim columns, keyed by (extract_name, line_no)."""
    claims, _ = extract_parser.parse_extract_lines(tables.extract_text(spark, tables_dir))
    return claims


def claims_extract_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a wrong field count or an unparseable field, with the reason."""
    _, quarantine = extract_parser.parse_extract_lines(tables.extract_text(spark, tables_dir))
    return quarantine


@dataclass
class IngestRun:
    appended_rows: int
    quarantined_lines: int


def append_extracts(lines: DataFrame, claims_table: str, quarantine_table: str) -> IngestRun:
    """Parse extract lines and add the claim rows to a Parquet claims table and the
    bad lines to a quarantine table, both partitioned by extract. An extract that
    is there already is replaced, so that a second run adds nothing."""
    extract_tables.ingest_batch(lines, claims_table, quarantine_table)
    claims, quarantine = extract_parser.parse_extract_lines(lines)
    return IngestRun(appended_rows=claims.count(), quarantined_lines=quarantine.count())


def claims_extract_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add every raw extract to a new claims table below the session's work
    folder, quarantining bad lines, and return the rows of that table."""
    target = runtime.fresh_dir(spark, "ingested")
    append_extracts(tables.extract_text(spark, tables_dir), f"{target}/claims", f"{target}/quarantine")
    return extract_tables.read_ingested(spark, f"{target}/claims")


_FIELDS = []
for _i, (_name, _type) in enumerate(CLAIM_COLUMNS, start=1):
    _raw = f"f[{_i}]"
    _type_name = _type.simpleString()
    if _type_name == "string":
        _expr = f"NULLIF({_raw}, '')"
    elif _type_name == "date":
        _expr = f"CASE WHEN regexp_full_match({_raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_raw} AS DATE) END"
    elif _type_name in ("tinyint", "int", "bigint"):
        _sql_type = {"tinyint": "TINYINT", "int": "INTEGER", "bigint": "BIGINT"}[_type_name]
        _expr = f"CASE WHEN regexp_full_match({_raw}, '[+-]?[0-9]+') THEN TRY_CAST({_raw} AS {_sql_type}) END"
    else:
        _sql_type = _type_name.upper()
        _expr = (
            f"CASE WHEN regexp_full_match({_raw}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({_raw} AS {_sql_type}) END"
        )
    _FIELDS.append(f"{_expr} AS {_name}")

# Reference SQL (DuckDB) stating the parsed rows of the extract files.
CLAIMS_EXTRACT_INGEST_SQL = f"""WITH lines AS (
    SELECT extract_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
    FROM claim_extract_text WHERE line_no <> 1
)
SELECT extract_name, line_no,
       {(','+chr(10)+'       ').join(_FIELDS)}
FROM lines"""
