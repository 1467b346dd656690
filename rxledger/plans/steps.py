"""Each step of the summary job as a table of its own.

The summary composes these steps; exposing them over the whole tables lets a
data team inspect and test any stage: the cleaned and netted claims, the
active spans, the joined rows before and after naming, the per-patient lists
and documents, and the scalar normalisations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.functions import columns as C
from rxledger.operators import claims as claim_ops
from rxledger.operators import drugs as drug_ops
from rxledger.operators import members as member_ops
from rxledger.operators import summary as summary_ops
from rxledger.operators.skew import salted_join
from rxledger.plans import inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.plans.summary import patient_document_export, patient_medication_summary
from rxledger.schemas import CLAIM_COLUMNS, PATIENT
from rxledger.sinks import patient_files
from rxledger.sources import tables

_KEY_COLUMNS = ["card_id", "claim_number", "fill_date", "ndc_11"]


def drop_denied_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim rows that count in netting, status upper-cased: NULL and exactly
    'DENIED' statuses are gone, 'DENIED ' with a space and unknown ones stay."""
    return claim_ops.live_rows(tables.claim_rows(spark, tables_dir))


def net_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim key of the live rows with its smallest status and signed
    sums of supply and money, before the positive-supply filter."""
    netted = claim_ops.net_reversals(claim_ops.drop_denied(tables.claim_rows(spark, tables_dir)))
    return netted.select(*_KEY_COLUMNS, "claim_status", "days_supply", "allowed_amount")


def positive_supply_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netted claim keys whose supply is above zero (full and orphan reversals
    removed)."""
    netted = claim_ops.net_reversals(claim_ops.drop_denied(tables.claim_rows(spark, tables_dir)))
    return claim_ops.positive_supply(netted)


def enrolled_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Enrollment spans (card ids normalised) active on as_of, repeats kept."""
    return member_ops.enrolled_as_of(inputs.enrollment(spark, tables_dir), as_of)


def claims_in_period(
    spark: SparkSession, tables_dir: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Prepared claims filled in the period, both ends inclusive."""
    return inputs.period_claims(spark, tables_dir, start, end)


def enrolled_member_claims(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """The summary's inner join: each active span row with each period claim
    of its card id. A member with k active spans has each claim k times. The
    join is on card_id; the claims of a card id holding a large share of all
    rows are salted over several tasks (see ``operators.skew``)."""
    spans = enrolled_as_of(spark, tables_dir, as_of).select(*PATIENT)
    claims = inputs.period_claims(spark, tables_dir, start, end)
    joined = salted_join(
        claims, spans, "card_id", spread_by=["claim_number", "fill_date", "ndc_11"], count_in=tables.claim_rows(spark, tables_dir)
    )
    return joined.select(
        *PATIENT, "claim_number", "fill_date", "ndc_11", "claim_status", "days_supply", "allowed_amount", "ndc_9"
    )


def attach_generic_names(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """The joined rows left-joined to the dictionary on ndc_9: unknown codes
    get a NULL generic_name, codes with two keys appear twice."""
    joined = enrolled_member_claims(spark, tables_dir, as_of, start, end)
    return drug_ops.attach_generic_names(joined, inputs.drug_lookup_table(spark, tables_dir), how="left")


def unmatched_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows whose product code has no generic name."""
    return drug_ops.unmatched(attach_generic_names(spark, tables_dir))


def matched_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows with a generic name; only these are summarised."""
    return drug_ops.matched(attach_generic_names(spark, tables_dir))


def drug_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ndc_9, generic_name) of every dictionary key, the table claims join to."""
    return drug_ops.lookup_table(inputs.drug_lookup_table(spark, tables_dir))


def patient_drug_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, the generic names and their (allowed_amount, days_supply)
    totals as two parallel arrays in ascending name order."""
    summary = patient_medication_summary(spark, tables_dir)
    return summary.select(
        *PATIENT,
        F.map_keys("med_summary").alias("generic_names"),
        F.map_values("med_summary").alias("totals"),
    )


def medication_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient, the map generic_name -> (allowed_amount, days_supply)."""
    return patient_medication_summary(spark, tables_dir)


def patient_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card id with one summary row, its JSON document (no card id inside)."""
    summary = patient_medication_summary(spark, tables_dir)
    return summary_ops.patient_documents(summary).select("card_id", "document")


def patient_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card id with one summary row, the name of its document file."""
    summary = patient_medication_summary(spark, tables_dir)
    return summary_ops.patient_documents(summary).select("card_id", "file_name")


def patient_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every patient document into a fresh folder below the session's
    work folder and return what was written: (file_name, bytes)."""
    documents = runtime.materialize(patient_document_export(spark, tables_dir))  # counted, then written
    folder = runtime.fresh_dir(spark, "patient-files")
    return runtime.materialize(patient_files.write_patient_files(documents, folder))


def normalize_claim_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status text found in the claims with its normalised form."""
    rows = tables.claim_rows(spark, tables_dir).select("claim_status").distinct()
    return rows.select("claim_status", C.normalize_status("claim_status").alias("normalized_status"))


def normalize_card_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrollment card id text with the claims card number it maps to."""
    rows = tables.member_spans(spark, tables_dir).select("card_id").distinct()
    return rows.select("card_id", C.normalize_card_id("card_id").alias("normalized_card_id"))


def ndc11_to_ndc9(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each package code found in the claims with its product code."""
    rows = tables.claim_rows(spark, tables_dir).select("ndc_11").distinct()
    return rows.select("ndc_11", C.product_code("ndc_11").alias("ndc_9"))


# Reference SQL (DuckDB) stating the result of the table-shaped steps above.
_NDC9 = "CASE WHEN ndc_11 IS NULL THEN NULL ELSE substr(ndc_11, 1, greatest(length(ndc_11) - 2, 0)) END"
_ALL_BUT_STATUS = ", ".join(n if n != "claim_status" else "upper(claim_status) AS claim_status" for n, _ in CLAIM_COLUMNS)

DROP_DENIED_CLAIMS_SQL = f"""SELECT {_ALL_BUT_STATUS}
FROM rx_claim_rows WHERE upper(claim_status) <> 'DENIED'"""

NET_REVERSALS_SQL = """SELECT card_id, claim_number, fill_date, ndc_11, min(upper(claim_status)) AS claim_status,
       CAST(sum(days_supply) AS BIGINT) AS days_supply,
       CAST(sum(allowed_amount) AS DECIMAL(28,4)) AS allowed_amount
FROM rx_claim_rows WHERE upper(claim_status) <> 'DENIED'
GROUP BY card_id, claim_number, fill_date, ndc_11"""

POSITIVE_SUPPLY_CLAIMS_SQL = f"SELECT * FROM ({NET_REVERSALS_SQL}) WHERE days_supply > 0"

ENROLLED_AS_OF_SQL = f"""WITH {sql.ENROLLMENT_CTE}
SELECT * FROM enrollment
WHERE enrollment_start_date < DATE '2020-07-01' AND enrollment_end_date >= DATE '2020-07-01'"""

CLAIMS_IN_PERIOD_SQL = f"""WITH {sql.PREPARED_CTE}
SELECT * FROM prepared WHERE fill_date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'"""


ENROLLED_MEMBER_CLAIMS_SQL = f"""WITH {sql.summary_ctes()}
SELECT a.card_id, a.first_name, a.last_name, p.claim_number, p.fill_date, p.ndc_11, p.claim_status,
       p.days_supply, p.allowed_amount, p.ndc_9
FROM active a JOIN period p ON a.card_id = p.card_id"""

ATTACH_GENERIC_NAMES_SQL = f"""WITH {sql.summary_ctes()},
joined_rows AS (
    SELECT a.card_id, a.first_name, a.last_name, p.claim_number, p.fill_date, p.ndc_11, p.claim_status,
           p.days_supply, p.allowed_amount, p.ndc_9
    FROM active a JOIN period p ON a.card_id = p.card_id
)
SELECT j.ndc_9, j.card_id, j.first_name, j.last_name, j.claim_number, j.fill_date, j.ndc_11, j.claim_status,
       j.days_supply, j.allowed_amount, l.generic_name
FROM joined_rows j LEFT JOIN lookup l ON j.ndc_9 = l.ndc_9"""

UNMATCHED_CLAIMS_SQL = f"SELECT * FROM ({ATTACH_GENERIC_NAMES_SQL}) WHERE generic_name IS NULL"

MATCHED_CLAIMS_SQL = f"SELECT * FROM ({ATTACH_GENERIC_NAMES_SQL}) WHERE generic_name IS NOT NULL"

DRUG_LOOKUP_TABLE_SQL = f"WITH {sql.LOOKUP_CTE} SELECT ndc_9, generic_name FROM lookup"

NORMALIZE_CLAIM_STATUS_SQL = """SELECT DISTINCT claim_status, upper(claim_status) AS normalized_status
FROM rx_claim_rows"""

NORMALIZE_CARD_ID_SQL = """SELECT DISTINCT card_id, replace(upper(card_id), 'ID', '') AS normalized_card_id
FROM member_spans"""

NDC11_TO_NDC9_SQL = f"SELECT DISTINCT ndc_11, {_NDC9} AS ndc_9 FROM rx_claim_rows"
