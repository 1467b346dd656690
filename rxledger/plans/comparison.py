"""Comparisons across periods, drugs and products: summary changes,
co-medication pairs and unit-cost outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger import runtime
from rxledger.operators.sizing import broadcast_if_small
from rxledger.plans import inputs, summary
from rxledger.plans import sql_common as sql
from rxledger.schemas import PATIENT

KEY = [*PATIENT, "generic_name"]

# Second half of 2020, as of the first day after it.
SECOND_AS_OF = dt.date(2021, 1, 1)
SECOND_START = dt.date(2020, 7, 1)
SECOND_END = dt.date(2020, 12, 31)


def patient_summary_changes(
    spark: SparkSession,
    tables_dir: str,
    first: tuple[dt.date, dt.date, dt.date] = (inputs.AS_OF, inputs.PERIOD_START, inputs.PERIOD_END),
    second: tuple[dt.date, dt.date, dt.date] = (SECOND_AS_OF, SECOND_START, SECOND_END),
) -> DataFrame:
    """Patient-drug totals of two runs (as_of, start, end) side by side, with
    'added', 'dropped', 'same' or 'changed' per key. A NULL first name is a
    key value, so the keys are matched NULL-safely."""
    a = summary.patient_drug_totals(spark, tables_dir, *first).select(
        *[F.col(k).alias(f"{k}_a") for k in KEY], F.col("allowed_amount").alias("amount_a"),
        F.col("days_supply").alias("days_a"),
    )
    b = summary.patient_drug_totals(spark, tables_dir, *second).select(
        *[F.col(k).alias(f"{k}_b") for k in KEY], F.col("allowed_amount").alias("amount_b"),
        F.col("days_supply").alias("days_b"),
    )
    cond = [F.col(f"{k}_a").eqNullSafe(F.col(f"{k}_b")) for k in KEY]
    joined = a.join(b, cond, "full_outer")
    in_a = F.col("card_id_a").isNotNull()
    in_b = F.col("card_id_b").isNotNull()
    change = (
        F.when(~in_a, "added")
        .when(~in_b, "dropped")
        .when(F.col("amount_a").eqNullSafe(F.col("amount_b")) & (F.col("days_a") == F.col("days_b")), "same")
        .otherwise("changed")
    )
    keys = [F.when(in_a, F.col(f"{k}_a")).otherwise(F.col(f"{k}_b")).alias(k) for k in KEY]
    return joined.select(*keys, "amount_a", "days_a", "amount_b", "days_b", change.alias("change"))


def generic_pair_counts(
    spark: SparkSession,
    tables_dir: str,
    min_patients: int = 5,
    block: int = 64,
    partitions: int | None = None,
) -> DataFrame:
    """Pairs of generic drugs held by the same patients, for pairs shared by at
    least ``min_patients`` patients.

    Drugs held by fewer patients than the threshold cannot be in a reported
    pair and are dropped first. Each patient's remaining drugs are sorted and
    cut into blocks of ``block`` names; one row is emitted per pair of blocks
    (i <= j), so a patient with k drugs produces about k^2 / (2 * block) names
    before the shuffle instead of k^2. Those rows are spread over all tasks,
    and only then expanded into drug pairs (a < b), whose counts are summed
    with map-side partial aggregation.
    """
    totals = summary.patient_drug_totals(spark, tables_dir).select(*PATIENT, "generic_name").distinct()
    frequent = (
        totals.groupBy("generic_name")
        .agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") >= min_patients)
        .select("generic_name")
    )
    held = totals.join(frequent, "generic_name", "left_semi")
    lists = (
        held.groupBy(*PATIENT)
        .agg(F.array_sort(F.collect_list("generic_name")).alias("drugs"))
        .where(F.size("drugs") >= 2)
        .withColumn("blocks", F.floor((F.size("drugs") - 1) / F.lit(block)).cast("int"))
    )
    block_pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.col("blocks")),
            lambda i: F.transform(F.sequence(i, F.col("blocks")), lambda j: F.struct(i.alias("i"), j.alias("j"))),
        )
    )
    pieces = lists.select("drugs", F.explode(block_pairs).alias("p")).select(
        F.slice("drugs", F.col("p.i") * block + 1, block).alias("left"),
        F.slice("drugs", F.col("p.j") * block + 1, block).alias("right"),
    )
    n = partitions or spark.sparkContext.defaultParallelism
    spread = pieces.repartition(n)
    pairs = (
        spread.select(F.explode("left").alias("generic_a"), "right")
        .select("generic_a", F.explode("right").alias("generic_b"))
        .where(F.col("generic_a") < F.col("generic_b"))
    )
    return (
        pairs.groupBy("generic_a", "generic_b")
        .agg(F.count(F.lit(1)).alias("patients"))
        .where(F.col("patients") >= min_patients)
    )


def amount_outlier_claims(spark: SparkSession, tables_dir: str, factor: float = 10.0) -> DataFrame:
    """Prepared claims whose cost per day of supply exceeds ``factor`` times the
    lower median of their product's cost per day.

    The exact lower median per product is Spark's ``percentile_disc(0.5)``,
    a partially aggregated count per distinct value, so a dominant product
    is combined across tasks rather than sorted in one. The medians (one row
    per product) are checkpointed and broadcast after measuring their size,
    so the claims of a dominant product are never shuffled to one task.
    """
    prepared = inputs.prepared_claims(spark, tables_dir)
    priced = prepared.where(
        F.col("ndc_9").isNotNull() & F.col("allowed_amount").isNotNull() & (F.col("allowed_amount") > 0)
    ).withColumn("unit_amount", F.col("allowed_amount").cast("double") / F.col("days_supply").cast("double"))
    medians = broadcast_if_small(
        runtime.materialize(
            priced.groupBy("ndc_9").agg(
                F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unit_amount)").alias("median_unit")
            )
        )
    )
    return (
        priced.join(medians, "ndc_9")
        .where(F.col("unit_amount") > F.lit(factor) * F.col("median_unit"))
        .select(
            "card_id", "claim_number", "fill_date", "ndc_11", "ndc_9", "allowed_amount", "unit_amount", "median_unit"
        )
    )


# Reference SQL (DuckDB) stating the result of each report above.
PATIENT_SUMMARY_CHANGES_SQL = f"""WITH {sql.summary_ctes()},
{sql.period_ctes('2021-01-01', '2020-07-01', '2020-12-31', prefix='b_')}
SELECT coalesce(a.card_id, b.card_id) AS card_id,
       CASE WHEN a.card_id IS NOT NULL THEN a.first_name ELSE b.first_name END AS first_name,
       coalesce(a.last_name, b.last_name) AS last_name,
       coalesce(a.generic_name, b.generic_name) AS generic_name,
       a.allowed_amount AS amount_a, a.days_supply AS days_a,
       b.allowed_amount AS amount_b, b.days_supply AS days_b,
       CASE WHEN a.card_id IS NULL THEN 'added'
            WHEN b.card_id IS NULL THEN 'dropped'
            WHEN a.allowed_amount IS NOT DISTINCT FROM b.allowed_amount AND a.days_supply = b.days_supply
                THEN 'same'
            ELSE 'changed' END AS change
FROM totals a FULL OUTER JOIN b_totals b
  ON a.card_id = b.card_id AND a.first_name IS NOT DISTINCT FROM b.first_name
 AND a.last_name = b.last_name AND a.generic_name = b.generic_name"""

GENERIC_PAIR_COUNTS_SQL = f"""WITH {sql.summary_ctes()},
held AS (SELECT DISTINCT card_id, first_name, last_name, generic_name FROM totals)
SELECT x.generic_name AS generic_a, y.generic_name AS generic_b, count(*) AS patients
FROM held x JOIN held y
  ON x.card_id = y.card_id AND x.first_name IS NOT DISTINCT FROM y.first_name
 AND x.last_name = y.last_name AND x.generic_name < y.generic_name
GROUP BY 1, 2 HAVING count(*) >= 5"""

AMOUNT_OUTLIER_CLAIMS_SQL = f"""WITH {sql.PREPARED_CTE},
priced AS (
    SELECT *, CAST(allowed_amount AS DOUBLE) / days_supply AS unit_amount FROM prepared
    WHERE ndc_9 IS NOT NULL AND allowed_amount > 0
),
medians AS (SELECT ndc_9, quantile_disc(unit_amount, 0.5) AS median_unit FROM priced GROUP BY ndc_9)
SELECT p.card_id, p.claim_number, p.fill_date, p.ndc_11, p.ndc_9, p.allowed_amount, p.unit_amount, m.median_unit
FROM priced p JOIN medians m ON p.ndc_9 = m.ndc_9
WHERE p.unit_amount > 10 * m.median_unit"""
