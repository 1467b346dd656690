"""Per-patient drug totals, medication maps and patient documents.

The summary joins active enrollment spans to period claims on card_id and
then groups by patient and generic drug. A member with k active spans sees
each of its claims k times. Instead of materialising that join, the claims
are first aggregated per (card_id, generic_name) and the totals are then
multiplied by the span count of each patient. The sums are identical, but a
card id that carries a large share of all claims has shrunk to one row per
drug before it meets the card-keyed join, so no task receives its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions import columns as C
from rxledger.schemas import PATIENT, TOTAL_AMOUNT

TOTALS_COLUMNS = [*PATIENT, "generic_name", "allowed_amount", "days_supply"]


def _times(amount: Column, spans: Column) -> Column:
    return (amount * spans).cast(TOTAL_AMOUNT)


def card_drug_totals(named_claims: DataFrame) -> DataFrame:
    """Per (card_id, generic_name) of matched claims: ``claims`` rows, summed
    ``allowed_amount`` (NULL when all NULL) and ``days_supply``."""
    return (
        named_claims.where(F.col("generic_name").isNotNull())
        .groupBy("card_id", "generic_name")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("allowed_amount").cast(TOTAL_AMOUNT).alias("allowed_amount"),
            F.sum("days_supply").alias("days_supply"),
        )
    )


def claim_groups(named_claims: DataFrame) -> DataFrame:
    """Per (card_id, generic_name, unknown, code) of claims left-joined to the
    dictionary: ``n`` rows, summed ``allowed_amount`` and ``days_supply``.
    Matched claims have ``unknown`` false and a NULL code; unmatched claims
    have a NULL generic_name, ``unknown`` true and their ndc_9 as code. One
    aggregate serves both the drug totals and the unmatched-code counts."""
    unknown = F.col("generic_name").isNull()
    return named_claims.groupBy(
        "card_id", "generic_name", unknown.alias("unknown"), F.when(unknown, F.col("ndc_9")).alias("code")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("allowed_amount").cast(TOTAL_AMOUNT).alias("allowed_amount"),
        F.sum("days_supply").alias("days_supply"),
    )


def matched_totals(groups: DataFrame, *by: str) -> DataFrame:
    """The per (card_id, generic_name) drug totals within ``claim_groups``, with the columns ``by``."""
    return groups.where(~F.col("unknown")).select(
        "card_id", *by, "generic_name", F.col("n").alias("claims"), "allowed_amount", "days_supply"
    )


def unmatched_counts(groups: DataFrame, card_spans: DataFrame) -> DataFrame:
    """One row: joined rows without a generic name, the distinct codes among
    them ('' counts, NULL does not) and joined rows with one. Each card's rows
    count once per active span of the card (``card_spans``: card_id, spans)."""
    rows = F.col("n") * F.col("spans")
    return groups.join(card_spans, "card_id").agg(
        F.coalesce(F.sum(F.when(F.col("unknown"), rows)), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.countDistinct(F.when(F.col("unknown"), F.col("code"))).cast("bigint").alias("unmatched_codes"),
        F.coalesce(F.sum(F.when(~F.col("unknown"), rows)), F.lit(0)).cast("bigint").alias("matched_rows"),
    )


def patient_drug_totals(card_totals: DataFrame, span_counts: DataFrame) -> DataFrame:
    """One row per (card_id, first_name, last_name, generic_name): the card's
    drug totals times the patient's number of active spans."""
    joined = card_totals.join(span_counts, on="card_id", how="inner")
    return joined.select(
        *PATIENT,
        "generic_name",
        _times(F.col("allowed_amount"), F.col("spans")).alias("allowed_amount"),
        (F.col("days_supply") * F.col("spans")).alias("days_supply"),
    )


def card_medication_maps(card_totals: DataFrame, *by: str) -> DataFrame:
    """Per card_id, and value of the columns ``by``, a map generic_name -> (allowed_amount, days_supply), keys in
    ascending code-point order. Its size is bounded by the number of distinct
    generic names, not by the number of claims."""
    entry = F.struct(
        F.col("generic_name"),
        F.struct(F.col("allowed_amount"), F.col("days_supply")),
    )
    return card_totals.groupBy("card_id", *by).agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("med_summary")
    )


def medication_summary(card_totals: DataFrame, span_counts: DataFrame, *by: str) -> DataFrame:
    """One row per patient (card_id, first_name, last_name), and value of the columns
    ``by``, with at least one matched drug: ``med_summary`` maps generic_name to (allowed_amount,
    days_supply), each multiplied by the patient's active span count."""
    maps = card_medication_maps(card_totals, *by)
    joined = maps.join(span_counts, on="card_id", how="inner")
    scaled = F.transform_values(
        "med_summary",
        lambda _k, v: F.struct(
            _times(v["allowed_amount"], F.col("spans")).alias("allowed_amount"),
            (v["days_supply"] * F.col("spans")).alias("days_supply"),
        ),
    )
    return joined.select(*PATIENT, *by, scaled.alias("med_summary"))


def summary_conflicts(summary: DataFrame) -> DataFrame:
    """Card ids with more than one summary row (names differing in case,
    spacing or spelling): ``names`` = number of rows. Such ids get no file."""
    return summary.groupBy("card_id").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)


def checked_card_ids(summary: DataFrame) -> DataFrame:
    """``summary``; a card id that holds a path separator fails the job, whether
    or not it gets a file."""
    bad = F.col("card_id").contains("/") | F.col("card_id").contains("\\")
    message = F.concat(F.lit("card id holds a path separator: "), F.col("card_id"))
    return summary.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def document_text(first_name: Column, last_name: Column, med_summary: Column) -> Column:
    """The JSON document of a patient: first_name, last_name and med_summary.
    NULL fields are left out; amounts keep four decimals."""
    return F.to_json(
        F.struct(first_name.alias("first_name"), last_name.alias("last_name"), med_summary.alias("med_summary")),
        {"ignoreNullFields": "true"},
    )


def double_encoded(document: Column) -> Column:
    """A document encoded once more as a JSON string, as the original writer did."""
    arr = F.to_json(F.array(document))
    return arr.substr(F.lit(2), F.length(arr) - F.lit(2))


def patient_documents(summary: DataFrame, legacy_double_encode: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """(card_id, file_name, document) for every card id, and value of the columns ``by``, with
    exactly one summary row; card ids with more rows are left out (see ``summary_conflicts``)."""
    per_card = summary.groupBy("card_id", *by).agg(
        F.collect_list(F.struct("first_name", "last_name", "med_summary")).alias("rows")
    )
    one = F.col("rows")[0]
    doc = document_text(one["first_name"], one["last_name"], one["med_summary"])
    if legacy_double_encode:
        doc = double_encoded(doc)
    return per_card.where(F.size("rows") == 1).select(
        "card_id",
        *by,
        C.patient_file_name("card_id").alias("file_name"),
        doc.alias("document"),
    )
