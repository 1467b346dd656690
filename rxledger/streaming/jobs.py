"""Runnable jobs over extracts landing in a folder.

Each job keeps its tables below ``state_dir``, takes the extracts announced in
``landing_dir`` by date (see ``extracts``), and returns its current output.
Started again later, it continues with the extracts that arrived in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.operators import drugs as drug_ops
from rxledger.operators import members as member_ops
from rxledger.operators import summary as summary_ops
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.schemas import NET_AMOUNT
from rxledger.streaming import ingest, netting, reports
from rxledger.streaming.extracts import AT_ONCE, apply_new_extracts


def stream_claims_netting(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Prepared claims kept current from the extracts."""
    state = apply_new_extracts(
        spark, landing_dir, state_dir, {"balances": netting.BALANCES},
        lambda state, rows, _extracts: netting.add_extracts(state, rows), AT_ONCE,
    )
    return netting.prepared_claims(state)


def stream_patient_drug_totals(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    enrollment: DataFrame,
    lookup: DataFrame,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Patient-drug totals kept current against static enrollment and
    dictionary."""
    names = drug_ops.sized_lookup_table(runtime.materialize(drug_ops.lookup_table(lookup)))
    tables = {"balances": netting.BALANCES, "sums": reports.SUMS}
    state = apply_new_extracts(spark, landing_dir, state_dir, tables, reports.sums_step(names, start, end), AT_ONCE)
    totals = summary_ops.matched_totals(reports.current_sums(state))
    return summary_ops.patient_drug_totals(totals, member_ops.active_span_counts(enrollment, as_of))


def stream_unmatched_count(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    enrollment: DataFrame,
    lookup: DataFrame,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Counts of enrolled claims without a generic name, one row for each
    extract; the row of the last one covers all claims."""
    cards = runtime.materialize(member_ops.active_card_spans(enrollment, as_of))
    names = drug_ops.sized_lookup_table(runtime.materialize(drug_ops.lookup_table(lookup)))
    tables = {"balances": netting.BALANCES, "sums": reports.SUMS, "unmatched": reports.UNMATCHED}
    state = apply_new_extracts(spark, landing_dir, state_dir, tables, reports.unmatched_step(cards, names, start, end), AT_ONCE)
    return state.changes("unmatched").drop("number")


def stream_fill_day_counts(
    spark: SparkSession, landing_dir: str, state_dir: str, allowance_days: int = 30
) -> tuple[DataFrame, DataFrame]:
    """(daily counts, late rows per extract)."""
    state = apply_new_extracts(
        spark, landing_dir, state_dir, {"fill_days": reports.FILL_DAYS}, reports.fill_days_step(allowance_days)
    )
    counted = state.changes("fill_days")
    days = counted.where("not late").groupBy("fill_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("days_supply").alias("days_supply"),
        F.sum("allowed_amount").cast(NET_AMOUNT).alias("allowed_amount"),
    )
    late = counted.groupBy(F.col("extract").try_cast("date").alias("uploadDate")).agg(
        F.sum(F.when(F.col("late"), F.col("row_count")).otherwise(0)).alias("late_rows")
    )
    return days, late


def stream_reversal_alerts(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Alerts so far, each claim key at most once."""
    tables = {"supply": reports.SUPPLY, "alerts": reports.ALERTS}
    return apply_new_extracts(spark, landing_dir, state_dir, tables, reports.alerts_step).changes("alerts").drop("number")


def stream_extract_ingest(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """(parsed claim rows, quarantined lines) of the extract files landed so far."""
    claims, quarantine = f"{state_dir}/claims", f"{state_dir}/quarantine"
    ingest.start_extract_ingest(
        spark, landing_dir, claims, quarantine, f"{state_dir}/checkpoint", files_per_batch=files_per_batch
    ).awaitTermination()
    return ingest.read_ingested(spark, claims), spark.read.parquet(quarantine)
