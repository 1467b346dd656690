"""Spend, supply and volume reports for cost-trend and dispensing dashboards.

All groupings here are on low-cardinality report keys (drug, month, type,
pharmacy), so map-side partial aggregation shrinks the data before the
shuffle whatever the skew of card ids. Rankings keep only the top rows per
month with a window over the already aggregated rows; the global top-100 is
a take-ordered, which keeps a bounded heap per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions import columns as C
from rxledger.operators import claims as claim_ops
from rxledger.operators import drugs as drug_ops
from rxledger.plans import inputs, summary
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.schemas import NET_AMOUNT, PATIENT, TOTAL_AMOUNT
from rxledger.sources import tables


def monthly_generic_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, patients, supply and money per generic drug and fill month over
    all prepared claims; unmatched claims form the NULL-drug group."""
    prepared = inputs.prepared_claims(spark, tables_dir).where(F.col("fill_date").isNotNull())
    named = drug_ops.attach_generic_names(prepared, inputs.drug_lookup_table(spark, tables_dir), how="left")
    return named.groupBy("generic_name", C.month_start("fill_date").alias("fill_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.countDistinct("card_id").alias("patients"),
        F.sum("days_supply").alias("days_supply"),
        F.sum("allowed_amount").cast(TOTAL_AMOUNT).alias("allowed_amount"),
    )


def top_generics_by_spend(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The generic drugs with the highest allowed amount in each fill month,
    ranked 1..top (ties by name)."""
    monthly = monthly_generic_spend(spark, tables_dir).where(
        F.col("generic_name").isNotNull() & F.col("allowed_amount").isNotNull()
    )
    w = Window.partitionBy("fill_month").orderBy(F.desc("allowed_amount"), F.asc("generic_name"))
    return (
        monthly.withColumn("spend_rank", F.row_number().over(w))
        .where(F.col("spend_rank") <= top)
        .select("fill_month", "spend_rank", "generic_name", "allowed_amount")
    )


def top_patients_by_spend(
    spark: SparkSession,
    tables_dir: str,
    top: int = 100,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """The enrolled patients with the highest total allowed amount in the
    summary period, ranked 1..top."""
    totals = summary.patient_drug_totals(spark, tables_dir, as_of, start, end)
    per_patient = (
        totals.groupBy(*PATIENT)
        .agg(
            F.sum("allowed_amount").cast(TOTAL_AMOUNT).alias("allowed_amount"),
            F.sum("days_supply").alias("days_supply"),
        )
        .where(F.col("allowed_amount").isNotNull())
    )
    order = [
        F.desc("allowed_amount"),
        F.asc_nulls_first("card_id"),
        F.asc_nulls_first("first_name"),
        F.asc_nulls_first("last_name"),
    ]
    best = per_patient.orderBy(*order).limit(top)
    ranked = best.withColumn("spend_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("spend_rank", *PATIENT, "allowed_amount", "days_supply")


def generic_patient_counts(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Per generic drug of the summary: distinct patients' card ids, supply and money."""
    totals = summary.patient_drug_totals(spark, tables_dir, as_of, start, end)
    return totals.groupBy("generic_name").agg(
        F.countDistinct("card_id").alias("patients"),
        F.sum("days_supply").alias("days_supply"),
        F.sum("allowed_amount").cast(TOTAL_AMOUNT).alias("allowed_amount"),
    )


def patient_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared claims per card id and fill month, whatever the enrollment or dictionary."""
    prepared = inputs.prepared_claims(spark, tables_dir).where(F.col("fill_date").isNotNull())
    return prepared.groupBy("card_id", C.month_start("fill_date").alias("fill_month")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("days_supply").alias("days_supply"),
        F.sum("allowed_amount").cast(TOTAL_AMOUNT).alias("allowed_amount"),
    )


def _live_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = claim_ops.live_rows(tables.claim_rows(spark, tables_dir))
    return rows.where(F.col("fill_date").isNotNull())


def brand_generic_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net spend and supply per fill month and dispensing type (reversals
    counted negative), with each type's share of the month's net spend."""
    live = _live_filled(spark, tables_dir)
    per_type = live.groupBy(C.month_start("fill_date").alias("fill_month"), "rxtype").agg(
        F.sum("allowed_amount").cast(NET_AMOUNT).alias("net_amount"),
        F.sum(F.col("days_supply").cast("bigint")).alias("net_days"),
    )
    month_total = F.sum("net_amount").over(Window.partitionBy("fill_month"))
    share = F.when(month_total != 0, F.col("net_amount").cast("double") / month_total.cast("double"))
    return per_type.select("fill_month", "rxtype", "net_amount", "net_days", share.alias("share"))


def maintenance_supply_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net days of supply per fill month, and the share that goes to
    maintenance drugs (flag exactly 'Y')."""
    live = _live_filled(spark, tables_dir)
    days = F.col("days_supply").cast("bigint")
    per_month = live.groupBy(C.month_start("fill_date").alias("fill_month")).agg(
        F.coalesce(F.sum(F.when(F.col("maintenance_drug_flag") == "Y", days)), F.lit(0)).alias("maintenance_days"),
        F.sum(days).alias("all_days"),
    )
    share = F.when(
        F.col("all_days") != 0, F.col("maintenance_days").cast("double") / F.col("all_days").cast("double")
    )
    return per_month.select("fill_month", "maintenance_days", "all_days", share.alias("share"))


def pharmacy_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net live rows, distinct cards, supply and money per pharmacy name."""
    live = claim_ops.live_rows(tables.claim_rows(spark, tables_dir))
    return live.groupBy("pharmacy_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("card_id").alias("cards"),
        F.sum(F.col("days_supply").cast("bigint")).alias("net_days"),
        F.sum("allowed_amount").cast(NET_AMOUNT).alias("net_amount"),
    )


# Reference SQL (DuckDB) stating the result of each report above.
_NAMED_PREPARED = f"""{sql.PREPARED_CTE},
{sql.LOOKUP_CTE},
named AS (
    SELECT p.*, l.generic_name FROM prepared p LEFT JOIN lookup l ON p.ndc_9 = l.ndc_9
    WHERE p.fill_date IS NOT NULL
),
monthly AS (
    SELECT generic_name, CAST(date_trunc('month', fill_date) AS DATE) AS fill_month,
           count(*) AS claims, count(DISTINCT card_id) AS patients,
           CAST(sum(days_supply) AS BIGINT) AS days_supply,
           CAST(sum(allowed_amount) AS DECIMAL(38,4)) AS allowed_amount
    FROM named GROUP BY ALL
)"""

MONTHLY_GENERIC_SPEND_SQL = f"WITH {_NAMED_PREPARED} SELECT * FROM monthly"

TOP_GENERICS_BY_SPEND_SQL = f"""WITH {_NAMED_PREPARED}
SELECT fill_month, spend_rank, generic_name, allowed_amount FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY fill_month
               ORDER BY allowed_amount DESC, generic_name ASC) AS INTEGER) AS spend_rank
    FROM monthly WHERE generic_name IS NOT NULL AND allowed_amount IS NOT NULL
) WHERE spend_rank <= 10"""

TOP_PATIENTS_BY_SPEND_SQL = f"""WITH {sql.summary_ctes()},
per_patient AS (
    SELECT card_id, first_name, last_name,
           CAST(sum(allowed_amount) AS DECIMAL(38,4)) AS allowed_amount,
           CAST(sum(days_supply) AS BIGINT) AS days_supply
    FROM totals GROUP BY card_id, first_name, last_name
    HAVING sum(allowed_amount) IS NOT NULL
)
SELECT spend_rank, card_id, first_name, last_name, allowed_amount, days_supply FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY allowed_amount DESC, card_id ASC NULLS FIRST,
               first_name ASC NULLS FIRST, last_name ASC NULLS FIRST) AS INTEGER) AS spend_rank
    FROM per_patient
) WHERE spend_rank <= 100"""

GENERIC_PATIENT_COUNTS_SQL = f"""WITH {sql.summary_ctes()}
SELECT generic_name, count(DISTINCT card_id) AS patients,
       CAST(sum(days_supply) AS BIGINT) AS days_supply,
       CAST(sum(allowed_amount) AS DECIMAL(38,4)) AS allowed_amount
FROM totals GROUP BY generic_name"""

PATIENT_MONTHLY_TOTALS_SQL = f"""WITH {sql.PREPARED_CTE}
SELECT card_id, CAST(date_trunc('month', fill_date) AS DATE) AS fill_month, count(*) AS claims,
       CAST(sum(days_supply) AS BIGINT) AS days_supply,
       CAST(sum(allowed_amount) AS DECIMAL(38,4)) AS allowed_amount
FROM prepared WHERE fill_date IS NOT NULL GROUP BY ALL"""

_LIVE = """live AS (
    SELECT * FROM rx_claim_rows WHERE upper(claim_status) <> 'DENIED'
)"""

BRAND_GENERIC_SPEND_SHARE_SQL = f"""WITH {_LIVE},
per_type AS (
    SELECT CAST(date_trunc('month', fill_date) AS DATE) AS fill_month, rxtype,
           CAST(sum(allowed_amount) AS DECIMAL(28,4)) AS net_amount,
           CAST(sum(days_supply) AS BIGINT) AS net_days
    FROM live WHERE fill_date IS NOT NULL GROUP BY ALL
)
SELECT fill_month, rxtype, net_amount, net_days,
       CASE WHEN sum(net_amount) OVER (PARTITION BY fill_month) <> 0
            THEN CAST(net_amount AS DOUBLE) / CAST(sum(net_amount) OVER (PARTITION BY fill_month) AS DOUBLE)
       END AS share
FROM per_type"""

MAINTENANCE_SUPPLY_SHARE_SQL = f"""WITH {_LIVE},
per_month AS (
    SELECT CAST(date_trunc('month', fill_date) AS DATE) AS fill_month,
           CAST(coalesce(sum(days_supply) FILTER (WHERE maintenance_drug_flag = 'Y'), 0) AS BIGINT)
               AS maintenance_days,
           CAST(sum(days_supply) AS BIGINT) AS all_days
    FROM live WHERE fill_date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN all_days <> 0 THEN maintenance_days / all_days END AS share FROM per_month"""

PHARMACY_SPEND_SUMMARY_SQL = f"""WITH {_LIVE}
SELECT pharmacy_name, count(*) AS row_count, count(DISTINCT card_id) AS cards,
       CAST(sum(days_supply) AS BIGINT) AS net_days,
       CAST(sum(allowed_amount) AS DECIMAL(28,4)) AS net_amount
FROM live GROUP BY pharmacy_name"""
