"""Adherence and dispensing-pattern reports: coverage episodes, proportion of
days covered, late refills, fill spans and days-of-supply distributions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators import coverage
from rxledger.operators import members as member_ops
from rxledger.operators.sizing import broadcast_if_small
from rxledger.plans import inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.schemas import PATIENT

DRUG = ["card_id", "generic_name"]


def drug_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared claims with a fill date, once per distinct generic name of
    their product (two dictionary keys naming one drug do not double a fill)."""
    prepared = inputs.prepared_claims(spark, tables_dir).where(F.col("fill_date").isNotNull())
    names = broadcast_if_small(inputs.drug_lookup_table(spark, tables_dir).select("ndc_9", "generic_name").distinct())
    return prepared.join(names, "ndc_9")


def coverage_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous coverage episodes per card id and generic drug: fills whose
    covered days overlap or touch are merged."""
    daily = coverage.daily_fills(drug_claims(spark, tables_dir), DRUG)
    return coverage.episodes(daily, DRUG).select(
        *DRUG, "episode_start", "episode_end", "fills", "days_supply"
    )


def refill_gaps(spark: SparkSession, tables_dir: str, min_gap: int = 30) -> DataFrame:
    """Late refills: consecutive fill dates of a card id and drug with more than
    ``min_gap`` days between running out and the next fill."""
    daily = coverage.daily_fills(drug_claims(spark, tables_dir), DRUG)
    return coverage.refill_gaps(daily, DRUG, min_gap)


def _patients(spark, tables_dir, as_of) -> DataFrame:
    return member_ops.active_span_counts(inputs.enrollment(spark, tables_dir), as_of)


def proportion_of_days_covered(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Per enrolled patient and generic drug of the summary: the distinct days
    of the fill period covered by supply, and their share of the period."""
    named = inputs.named_period_claims(spark, tables_dir, start, end, how="inner")
    clipped = coverage.clip_to_period(named.select(*DRUG, "fill_date", "days_supply"), start, end)
    daily = coverage.daily_fills(clipped, DRUG)
    covered = (
        coverage.episodes(daily, DRUG)
        .groupBy(*DRUG)
        .agg(F.sum(F.datediff("episode_end", "episode_start") + F.lit(1)).cast("int").alias("covered_days"))
    )
    period_days = (end - start).days + 1
    return covered.join(_patients(spark, tables_dir, as_of), "card_id").select(
        *PATIENT,
        "generic_name",
        "covered_days",
        (F.col("covered_days").cast("double") / F.lit(float(period_days))).alias("pdc"),
    )


def patient_drug_fill_span(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """First and last fill date, joined fills and distinct fill dates per
    patient and generic drug of the summary."""
    named = inputs.named_period_claims(spark, tables_dir, start, end, how="inner")
    per_card = named.groupBy(*DRUG).agg(
        F.min("fill_date").alias("first_fill"),
        F.max("fill_date").alias("last_fill"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("fill_date").alias("distinct_fill_dates"),
    )
    return per_card.join(_patients(spark, tables_dir, as_of), "card_id").select(
        *PATIENT,
        "generic_name",
        "first_fill",
        "last_fill",
        (F.col("n") * F.col("spans")).alias("fills"),
        "distinct_fill_dates",
    )


def days_supply_distribution(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Joined summary claims and distinct card ids per generic drug and net
    days-of-supply value."""
    named = inputs.named_period_claims(spark, tables_dir, start, end, how="inner")
    per_card = named.groupBy("card_id", "generic_name", "days_supply").agg(F.count(F.lit(1)).alias("n"))
    cards = member_ops.active_card_spans(inputs.enrollment(spark, tables_dir), as_of)
    return (
        per_card.join(cards, "card_id")
        .groupBy("generic_name", "days_supply")
        .agg(
            F.sum(F.col("n") * F.col("spans")).cast("bigint").alias("claims"),
            F.countDistinct("card_id").alias("patients"),
        )
    )


# Reference SQL (DuckDB) stating the result of each report above.
DRUG_CLAIMS_CTE = f"""{sql.PREPARED_CTE},
{sql.LOOKUP_CTE},
drug_claims AS (
    SELECT p.card_id, n.generic_name, p.claim_number, p.ndc_11, p.fill_date, p.days_supply
    FROM prepared p JOIN (SELECT DISTINCT ndc_9, generic_name FROM lookup) n ON p.ndc_9 = n.ndc_9
    WHERE p.fill_date IS NOT NULL
)"""

COVERAGE_EPISODES_SQL = f"""WITH {DRUG_CLAIMS_CTE},
ordered AS (
    SELECT *, CAST(fill_date + CAST(days_supply AS INTEGER) - 1 AS DATE) AS last_day,
           max(CAST(fill_date + CAST(days_supply AS INTEGER) - 1 AS DATE)) OVER (
               PARTITION BY card_id, generic_name ORDER BY fill_date, claim_number, ndc_11
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM drug_claims
),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR fill_date > before + 1 THEN 1 ELSE 0 END) OVER (
               PARTITION BY card_id, generic_name ORDER BY fill_date, claim_number, ndc_11
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM ordered
)
SELECT card_id, generic_name, min(fill_date) AS episode_start, max(last_day) AS episode_end,
       count(*) AS fills, CAST(sum(days_supply) AS BIGINT) AS days_supply
FROM numbered GROUP BY card_id, generic_name, episode"""

REFILL_GAPS_SQL = f"""WITH {DRUG_CLAIMS_CTE},
dates AS (
    SELECT card_id, generic_name, fill_date, max(fill_date + CAST(days_supply AS INTEGER)) AS reach
    FROM drug_claims GROUP BY ALL
),
steps AS (
    SELECT card_id, generic_name, fill_date,
           lead(fill_date) OVER (PARTITION BY card_id, generic_name ORDER BY fill_date) AS next_fill_date,
           max(reach) OVER (PARTITION BY card_id, generic_name ORDER BY fill_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS covered_until
    FROM dates
)
SELECT card_id, generic_name, fill_date, next_fill_date,
       CAST(next_fill_date - covered_until AS INTEGER) AS gap_days
FROM steps WHERE next_fill_date IS NOT NULL AND next_fill_date - covered_until > 30"""

PROPORTION_OF_DAYS_COVERED_SQL = f"""WITH {sql.summary_ctes()},
matched AS (SELECT * FROM joined WHERE generic_name IS NOT NULL),
days AS (
    SELECT DISTINCT m.card_id, m.first_name, m.last_name, m.generic_name, CAST(d AS DATE) AS day
    FROM matched m,
         range(greatest(m.fill_date, DATE '2020-01-01'),
               least(CAST(m.fill_date + CAST(m.days_supply AS INTEGER) - 1 AS DATE), DATE '2020-06-30') + INTERVAL 1 DAY,
               INTERVAL 1 DAY) t(d)
),
counted AS (
    SELECT card_id, first_name, last_name, generic_name, CAST(count(*) AS INTEGER) AS covered_days
    FROM days GROUP BY ALL
)
SELECT t.card_id, t.first_name, t.last_name, t.generic_name,
       coalesce(c.covered_days, 0) AS covered_days, coalesce(c.covered_days, 0) / 182.0 AS pdc
FROM totals t LEFT JOIN counted c
  ON c.card_id = t.card_id AND c.first_name IS NOT DISTINCT FROM t.first_name
 AND c.last_name = t.last_name AND c.generic_name = t.generic_name"""

PATIENT_DRUG_FILL_SPAN_SQL = f"""WITH {sql.summary_ctes()}
SELECT card_id, first_name, last_name, generic_name, min(fill_date) AS first_fill,
       max(fill_date) AS last_fill, count(*) AS fills, count(DISTINCT fill_date) AS distinct_fill_dates
FROM joined WHERE generic_name IS NOT NULL
GROUP BY card_id, first_name, last_name, generic_name"""

DAYS_SUPPLY_DISTRIBUTION_SQL = f"""WITH {sql.summary_ctes()}
SELECT generic_name, days_supply, count(*) AS claims, count(DISTINCT card_id) AS patients
FROM joined WHERE generic_name IS NOT NULL
GROUP BY generic_name, days_supply"""
