"""The prepared inputs as tables, and the headline counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators import drugs as drug_ops
from rxledger.operators import members as member_ops
from rxledger.plans import inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF
from rxledger.sources import tables


def prepare_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All claim rows cleaned: denials dropped, reversals netted per claim key,
    positive supply kept, 9-digit product code derived."""
    return inputs.prepared_claims(spark, tables_dir)


def prepare_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment spans with card ids normalised to claims card numbers."""
    return inputs.enrollment(spark, tables_dir)


def prepare_drug_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dictionary key: (lookup_key, ndc_9, generic_name)."""
    return inputs.drug_lookup_table(spark, tables_dir)


def drug_lookup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary view: each outer key with its generic name; the inner id is
    not used."""
    return drug_ops.lookup_by_key(inputs.drug_lookup_table(spark, tables_dir))


def raw_claim_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw claims, before any cleaning."""
    return tables.claim_rows(spark, tables_dir).agg(F.count(F.lit(1)).alias("raw_rows"))


def prepared_claim_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared claims over all claim rows (no enrollment, period or dictionary filter)."""
    return inputs.prepared_claims(spark, tables_dir).agg(F.count(F.lit(1)).alias("prepared_claims"))


def enrolled_patient_count(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Span rows active on as_of (repeats included) and distinct members among them."""
    active = member_ops.enrolled_as_of(inputs.enrollment(spark, tables_dir), as_of)
    return active.agg(
        F.count(F.lit(1)).alias("enrolled_rows"),
        F.countDistinct("card_id").alias("enrolled_members"),
    )


# Reference SQL (DuckDB) stating the result of each query above.
PREPARE_CLAIMS_SQL = f"WITH {sql.PREPARED_CTE} SELECT * FROM prepared"

PREPARE_ENROLLMENT_SQL = f"WITH {sql.ENROLLMENT_CTE} SELECT * FROM enrollment"

PREPARE_DRUG_LOOKUP_SQL = f"WITH {sql.LOOKUP_CTE} SELECT * FROM lookup"

DRUG_LOOKUP_BY_KEY_SQL = f"WITH {sql.LOOKUP_CTE} SELECT lookup_key, generic_name FROM lookup"

RAW_CLAIM_COUNT_SQL = "SELECT count(*) AS raw_rows FROM rx_claim_rows"

PREPARED_CLAIM_COUNT_SQL = f"WITH {sql.PREPARED_CTE} SELECT count(*) AS prepared_claims FROM prepared"

ENROLLED_PATIENT_COUNT_SQL = f"""WITH {sql.ENROLLMENT_CTE}
SELECT count(*) AS enrolled_rows, count(DISTINCT card_id) AS enrolled_members
FROM enrollment
WHERE enrollment_start_date < DATE '2020-07-01' AND enrollment_end_date >= DATE '2020-07-01'"""
