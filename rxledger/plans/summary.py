"""The patient medication summary and the reports that share its rows.

Every function here takes ``(spark, tables_dir)`` plus optional parameters and
returns a lazy DataFrame; ``run_summary_job`` is the complete job that also
writes the patient documents.

Plan shape, for any data volume:

1. claims are netted per claim key (one shuffle, evenly spread), with the
   fill-period filter pushed down to the scan;
2. the dictionary is broadcast after a size check, so naming claims costs no
   shuffle;
3. claims are aggregated per (card_id, generic_name) with map-side partial
   aggregation, so a very hot card id is a handful of rows afterwards;
4. only then are they joined to the active-span counts per patient, and the
   totals multiplied by that count, which equals joining every span row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.operators import claims as claim_ops
from rxledger.operators import drugs as drug_ops
from rxledger.operators import members as member_ops
from rxledger.operators import summary as summary_ops
from rxledger.plans import inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.schemas import LEGACY_TOTAL_AMOUNT, PATIENT, TOTAL_AMOUNT
from rxledger.sinks import patient_files
from rxledger.sources import drug_lookup


def card_drug_totals(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    legacy_types: bool = False,
) -> DataFrame:
    named = inputs.named_period_claims(spark, tables_dir, start, end, how="inner", legacy_types=legacy_types)
    return summary_ops.card_drug_totals(named)


def span_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return member_ops.active_span_counts(inputs.enrollment(spark, tables_dir), as_of)


def patient_drug_totals(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Each enrolled patient's summed allowed amount and days of supply per
    generic drug over the fill period.

    One row per (card_id, first_name, last_name, generic_name), all verbatim.
    Nothing is de-duplicated: two active spans of a member, or two dictionary
    keys with one product code, count a claim twice. Claims without a generic
    name are left out.
    """
    totals = card_drug_totals(spark, tables_dir, start, end)
    return summary_ops.patient_drug_totals(totals, span_counts(spark, tables_dir, as_of))


def legacy_patient_medication_summary(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Patient-drug totals with the original narrow money column: each raw
    amount of 10 or more in absolute value is unknown before netting, so
    totals may be partial or NULL. Days of supply are unaffected."""
    totals = card_drug_totals(spark, tables_dir, start, end, legacy_types=True)
    rows = summary_ops.patient_drug_totals(totals, span_counts(spark, tables_dir, as_of))
    return rows.withColumn("allowed_amount", F.col("allowed_amount").cast(LEGACY_TOTAL_AMOUNT))


def patient_medication_summary(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    legacy_types: bool = False,
) -> DataFrame:
    """Per enrolled patient (card_id, first_name, last_name) with at least one
    matched drug, ``med_summary``: generic_name -> (allowed_amount, days_supply)."""
    totals = card_drug_totals(spark, tables_dir, start, end, legacy_types)
    return summary_ops.medication_summary(totals, span_counts(spark, tables_dir, as_of))


def patient_document_export(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    legacy_double_encode: bool = False,
) -> DataFrame:
    """(file_name, document) per card id with exactly one summary row: the JSON
    text the summary job writes to patient_ID<card_id>.json."""
    summary = patient_medication_summary(spark, tables_dir, as_of, start, end)
    return summary_ops.patient_documents(summary, legacy_double_encode).select("file_name", "document")


def unmatched_claim_count(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Data-quality check of the summary: joined rows (active spans x period
    claims, left-joined to the dictionary) without a generic name, the distinct
    product codes among them ('' counts, NULL does not), and matched rows."""
    named = inputs.named_period_claims(spark, tables_dir, start, end, how="left")
    cards = member_ops.active_card_spans(inputs.enrollment(spark, tables_dir), as_of)
    return summary_ops.unmatched_counts(summary_ops.claim_groups(named), cards)


def unmatched_ndc_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Each product code that enrolled claims use but the dictionary lacks,
    with its joined rows, patients, supply and money ('' and NULL included)."""
    named = inputs.named_period_claims(spark, tables_dir, start, end, how="left")
    per_card = (
        named.where(F.col("generic_name").isNull())
        .groupBy("ndc_9", "card_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("days_supply").alias("d"),
            F.sum("allowed_amount").alias("a"),
        )
    )
    cards = member_ops.active_card_spans(inputs.enrollment(spark, tables_dir), as_of)
    return (
        per_card.join(cards, "card_id")
        .groupBy("ndc_9")
        .agg(
            F.sum(F.col("n") * F.col("spans")).cast("bigint").alias("claim_rows"),
            F.countDistinct("card_id").alias("patients"),
            F.sum(F.col("d") * F.col("spans")).cast("bigint").alias("days_supply"),
            F.sum(F.col("a") * F.col("spans")).cast(TOTAL_AMOUNT).alias("allowed_amount"),
        )
    )


def top_patient_drug_amount(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Every patient-drug total whose allowed amount equals the greatest one;
    ties all appear, NULL never wins."""
    totals = patient_drug_totals(spark, tables_dir, as_of, start, end)
    top = totals.agg(F.max("allowed_amount").alias("top"))
    return totals.join(top, totals["allowed_amount"] == top["top"]).select(
        *PATIENT, "generic_name", "allowed_amount"
    )


def patient_generic_count(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Distinct generic names per patient; namesakes with different card ids
    stay apart, and names differing in case or spelling count twice."""
    totals = patient_drug_totals(spark, tables_dir, as_of, start, end)
    return totals.groupBy(*PATIENT).agg(F.countDistinct("generic_name").alias("generic_names"))


@dataclass
class SummaryRun:
    """Outcome of one run of the summary job."""

    output_dir: str
    summary: DataFrame
    conflicts: DataFrame
    documents_written: int
    unmatched_rows: int
    unmatched_codes: int
    matched_rows: int


def run_summary_job(
    spark: SparkSession,
    source: str | inputs.RawInputs,
    output_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    legacy_types: bool = False,
    legacy_double_encode: bool = False,
) -> SummaryRun:
    """The summary job end to end: build the per-patient summary, record the
    unmatched counts, list card ids with conflicting names, and write one
    document per remaining card id into ``output_dir``. ``source`` is a folder of
    tables, or what ``inputs.from_files`` reads from CSV and JSON files.

    Claims are netted and named once: their per (card, drug, unknown code)
    aggregate is checkpointed to the session's checkpoint folder and gives
    both the summary and the unmatched counts. The summary is checkpointed
    too, so the documents, the conflicts and the returned rows come from one
    computation and survive the loss of executors.
    """
    runtime.work_dir(spark)
    raw = inputs.from_tables(spark, source) if isinstance(source, str) else source
    rows = claim_ops.legacy_amounts(raw.claim_rows) if legacy_types else raw.claim_rows
    claims = claim_ops.in_period(claim_ops.prepare_claims(rows), start, end)
    named = drug_ops.attach_generic_names(claims, drug_lookup.prepare_drug_lookup(raw.lookup_files), how="left")
    groups = runtime.materialize(summary_ops.claim_groups(named))
    enrollment = member_ops.prepare_enrollment(raw.member_spans)
    summary = runtime.materialize(
        summary_ops.medication_summary(
            summary_ops.matched_totals(groups), member_ops.active_span_counts(enrollment, as_of)
        )
    )
    conflicts = summary_ops.summary_conflicts(summary)
    documents = summary_ops.patient_documents(summary_ops.checked_card_ids(summary), legacy_double_encode)
    written = patient_files.write_patient_files(documents.select("file_name", "document"), output_dir)
    n_written = written.count()
    counts = summary_ops.unmatched_counts(groups, member_ops.active_card_spans(enrollment, as_of)).first()
    return SummaryRun(
        output_dir=output_dir,
        summary=summary,
        conflicts=conflicts,
        documents_written=n_written,
        unmatched_rows=counts["unmatched_rows"],
        unmatched_codes=counts["unmatched_codes"],
        matched_rows=counts["matched_rows"],
    )


def patient_medication_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole summary job with its default parameters, writing the
    documents into a fresh folder below the session's work folder, and return
    the summary rows."""
    run = run_summary_job(spark, tables_dir, runtime.fresh_dir(spark, "patient-documents"))
    return run.summary


def patient_document_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every patient document to its file in a fresh folder below the
    session's work folder, and return (file_name, document)."""
    documents = runtime.materialize(patient_document_export(spark, tables_dir))
    patient_files.write_patient_files(documents, runtime.fresh_dir(spark, "patient-documents")).count()
    return documents


# Reference SQL (DuckDB) stating the result of the table-shaped queries above.
PATIENT_DRUG_TOTALS_SQL = f"WITH {sql.summary_ctes()} SELECT * FROM totals"

LEGACY_PATIENT_MEDICATION_SUMMARY_SQL = f"""WITH {sql.summary_ctes(prepared=sql.LEGACY_PREPARED_CTE)}
SELECT card_id, first_name, last_name, generic_name,
       CAST(allowed_amount AS DECIMAL(25,4)) AS allowed_amount, days_supply
FROM totals"""

UNMATCHED_CLAIM_COUNT_SQL = f"""WITH {sql.summary_ctes()}
SELECT count(*) FILTER (WHERE generic_name IS NULL) AS unmatched_rows,
       count(DISTINCT ndc_9) FILTER (WHERE generic_name IS NULL) AS unmatched_codes,
       count(*) FILTER (WHERE generic_name IS NOT NULL) AS matched_rows
FROM joined"""

UNMATCHED_NDC_REPORT_SQL = f"""WITH {sql.summary_ctes()}
SELECT ndc_9, count(*) AS claim_rows, count(DISTINCT card_id) AS patients,
       CAST(sum(days_supply) AS BIGINT) AS days_supply,
       CAST(sum(allowed_amount) AS DECIMAL(38,4)) AS allowed_amount
FROM joined WHERE generic_name IS NULL
GROUP BY ndc_9"""

TOP_PATIENT_DRUG_AMOUNT_SQL = f"""WITH {sql.summary_ctes()}
SELECT card_id, first_name, last_name, generic_name, allowed_amount
FROM totals WHERE allowed_amount = (SELECT max(allowed_amount) FROM totals)"""

PATIENT_GENERIC_COUNT_SQL = f"""WITH {sql.summary_ctes()}
SELECT card_id, first_name, last_name, count(DISTINCT generic_name) AS generic_names
FROM totals GROUP BY card_id, first_name, last_name"""
