"""How therapies go: how long patients stay on a drug, how many drugs they take at a
time, and what becomes of claims that were denied.

Fills are summed per card, drug and day first. Windows then see at most one row for
each calendar day, however many claims a card has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions import columns as C
from rxledger.operators import claims as claim_ops
from rxledger.operators import coverage
from rxledger.operators import members as member_ops
from rxledger.operators.sizing import broadcast_if_small
from rxledger.plans import adherence, inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.schemas import CLAIM_KEY, PATIENT
from rxledger.sources import tables

DRUG = ["card_id", "generic_name"]


def therapy_persistence_curve(spark: SparkSession, tables_dir: str, max_gap: int = 30) -> DataFrame:
    """Share of the patients of each generic drug who are still on it after so many days.

    A therapy (card id and drug) stops on the first day on which its supply has run out
    and more than ``max_gap`` days pass without a fill; later fills are ignored. Therapies
    that haven't stopped by the last fill date in the data leave the patients at risk after
    the days seen, without counting as stopped (the product-limit estimate). One row for
    each day after which a therapy of the drug stopped."""
    daily = coverage.daily_fills(adherence.drug_claims(spark, tables_dir), DRUG)
    order = Window.partitionBy(*DRUG).orderBy("fill_date")
    fills = daily.select(
        *DRUG,
        "fill_date",
        F.lead("fill_date").over(order).alias("next_fill"),
        F.max(F.date_add("covered_to", 1)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("covered_until"),
    )
    late = F.datediff("next_fill", "covered_until") > max_gap
    therapies = fills.groupBy(*DRUG).agg(
        F.min("fill_date").alias("start"),
        F.max("fill_date").alias("last_fill"),
        F.max("covered_until").alias("runs_out"),
        F.min(F.when(late, F.col("covered_until"))).alias("gap"),
    )
    last_day = therapies.agg(F.max("last_fill")).scalar()
    ended = therapies.withColumn("last_day", last_day)
    stop = F.coalesce("gap", F.when(F.datediff("last_day", "runs_out") > max_gap, F.col("runs_out")))
    lengths = (
        ended.withColumn("stop", stop)
        .withColumn("day", F.datediff(F.coalesce("stop", F.least("runs_out", "last_day")), "start"))
        .groupBy("generic_name", "day")
        .agg(F.count("*").alias("therapies"), F.count("stop").alias("stopped"))
    )
    drug = Window.partitionBy("generic_name").orderBy("day")
    at_risk = F.sum("therapies").over(drug.rowsBetween(0, Window.unboundedFollowing))
    stays = F.product(1 - F.col("stopped") / F.col("at_risk")).over(drug.rowsBetween(Window.unboundedPreceding, 0))
    curve = lengths.withColumn("at_risk", at_risk).withColumn("persistent_share", stays)
    return curve.where("stopped > 0").select("generic_name", "day", "at_risk", "stopped", "persistent_share")


def concurrent_medications(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    many: int = 5,
) -> DataFrame:
    """The greatest number of drugs that each patient of the summary has in supply on one
    day of the fill period, the first such day, and the number of days with ``many`` drugs
    or more. Overlapping fills of a drug count once."""
    named = inputs.named_period_claims(spark, tables_dir, start, end, how="inner")
    clipped = coverage.clip_to_period(named.where("generic_name is not null").select(*DRUG, "fill_date", "days_supply"), start, end)
    spells = coverage.episodes(coverage.daily_fills(clipped, DRUG), DRUG)
    change = F.explode(
        F.array(
            F.struct(F.col("episode_start").alias("day"), F.lit(1).alias("change")),
            F.struct(F.date_add("episode_end", 1).alias("day"), F.lit(-1).alias("change")),
        )
    )
    days = spells.select("card_id", change.alias("c")).groupBy("card_id", "c.day").agg(F.sum("c.change").alias("change"))
    card = Window.partitionBy("card_id").orderBy("day")
    levels = days.select(
        "card_id",
        "day",
        F.sum("change").over(card.rowsBetween(Window.unboundedPreceding, 0)).alias("drugs"),
        F.datediff(F.lead("day").over(card), "day").alias("days"),
    )
    peaks = levels.groupBy("card_id").agg(
        F.max(F.struct("drugs", (-F.unix_date("day")).alias("early"))).alias("peak"),
        F.coalesce(F.sum(F.when(F.col("drugs") >= many, F.col("days"))), F.lit(0)).cast("int").alias("many_drug_days"),
    )
    patients = member_ops.active_span_counts(inputs.enrollment(spark, tables_dir), as_of)
    return peaks.join(patients, "card_id").select(
        *PATIENT, F.col("peak.drugs").alias("most_drugs"), F.date_from_unix_date(-F.col("peak.early")).alias("first_day"), "many_drug_days"
    )


def denied_claim_followups(spark: SparkSession, tables_dir: str, wait_days: int = 14) -> DataFrame:
    """What followed each denied claim within ``wait_days``: a fill of the same product, of
    another product of the same drug, or none, with the days until then.

    A denied claim is a complete claim key that has a denied row and no live one. Each one is
    looked up once for every day of the wait, so fills are found by equality of card,
    product or drug, and date, not by comparing all claims of a card."""
    rows = tables.therapy_rows(spark, tables_dir)
    status = C.normalize_status("claim_status")
    keys = rows.where(status.isNotNull()).dropna(subset=CLAIM_KEY).groupBy(*CLAIM_KEY)
    denied = keys.agg(F.min(status).alias("least"), F.max(status).alias("most")).where(f"least = '{C.DENIED}' and most = '{C.DENIED}'")
    denied = claim_ops.with_product_code(denied).select(*CLAIM_KEY, "ndc_9")
    waits = denied.withColumn("days_waited", F.explode(F.sequence(F.lit(0), F.lit(wait_days))))
    waits = waits.withColumn("day", F.expr("date_add(fill_date, days_waited)"))

    names = inputs.drug_lookup_table(spark, tables_dir).dropna(subset=["ndc_9", "generic_name"])
    names = broadcast_if_small(names.select("ndc_9", "generic_name").distinct())
    fills = claim_ops.prepare_claims(rows).select("card_id", F.col("fill_date").alias("day"), "ndc_9").distinct()
    same_product = waits.join(fills, ["card_id", "day", "ndc_9"])
    same_drug = waits.join(names, "ndc_9").join(fills.join(names, "ndc_9").drop("ndc_9").distinct(), ["card_id", "day", "generic_name"])
    found = same_product.select(*CLAIM_KEY, "days_waited", F.lit(0).alias("other")).unionByName(
        same_drug.select(*CLAIM_KEY, "days_waited", F.lit(1).alias("other"))
    )
    first = found.groupBy(*CLAIM_KEY).agg(F.min(F.struct("other", "days_waited")).alias("first"))
    outcome = F.when(F.col("first").isNull(), "not_filled").when(F.col("first.other") == 0, "same_product").otherwise("same_drug")
    return denied.join(first, CLAIM_KEY, "left").select(*CLAIM_KEY, outcome.alias("outcome"), F.col("first.days_waited").alias("days_waited"))


# Reference SQL (DuckDB) stating the result of each report above.
THERAPY_PERSISTENCE_CURVE_SQL = f"""WITH {adherence.DRUG_CLAIMS_CTE},
dates AS (
    SELECT card_id, generic_name, fill_date, max(fill_date + CAST(days_supply AS INTEGER)) AS reach
    FROM drug_claims GROUP BY ALL
),
steps AS (
    SELECT card_id, generic_name, fill_date,
           coalesce(lead(fill_date) OVER w, (SELECT max(fill_date) FROM dates)) AS seen_until,
           max(reach) OVER (w ROWS UNBOUNDED PRECEDING) AS covered_until
    FROM dates WINDOW w AS (PARTITION BY card_id, generic_name ORDER BY fill_date)
),
therapies AS (
    SELECT generic_name, min(fill_date) AS start, min(covered_until) FILTER (seen_until - covered_until > 30) AS stop,
           least(max(covered_until), (SELECT max(fill_date) FROM dates)) AS still
    FROM steps GROUP BY card_id, generic_name
),
lengths AS (SELECT generic_name, stop IS NOT NULL AS stopped, coalesce(stop, still) - start AS length FROM therapies),
days AS (
    SELECT d.generic_name, d.day, d.stopped,
           (SELECT count(*) FROM lengths l WHERE l.generic_name = d.generic_name AND l.length >= d.day) AS at_risk
    FROM (SELECT generic_name, length AS day, count(*) AS stopped FROM lengths WHERE stopped GROUP BY ALL) d
)
SELECT generic_name, CAST(day AS INTEGER) AS day, at_risk, stopped,
       product(1 - stopped / at_risk) OVER (PARTITION BY generic_name ORDER BY day) AS persistent_share
FROM days"""

CONCURRENT_MEDICATIONS_SQL = f"""WITH {sql.summary_ctes()},
days AS (
    SELECT j.card_id, j.first_name, j.last_name, CAST(d AS DATE) AS day, count(DISTINCT j.generic_name) AS drugs
    FROM joined j, range(j.fill_date, least(j.fill_date + CAST(j.days_supply AS INTEGER), DATE '2020-07-01'), INTERVAL 1 DAY) t(d)
    WHERE j.generic_name IS NOT NULL GROUP BY ALL
),
most AS (SELECT *, max(drugs) OVER (PARTITION BY card_id, first_name, last_name) AS most_drugs FROM days)
SELECT card_id, first_name, last_name, most_drugs, min(day) FILTER (drugs = most_drugs) AS first_day,
       CAST(count(*) FILTER (drugs >= 5) AS INTEGER) AS many_drug_days
FROM most GROUP BY ALL"""

DENIED_CLAIM_FOLLOWUPS_SQL = f"""WITH {sql.PREPARED_CTE.replace("rx_claim_rows", "refill_claim_rows")},
{sql.LOOKUP_CTE},
denied AS (
    SELECT card_id, claim_number, fill_date, ndc_11, substr(ndc_11, 1, greatest(length(ndc_11) - 2, 0)) AS ndc_9
    FROM refill_claim_rows
    WHERE card_id IS NOT NULL AND claim_number IS NOT NULL AND fill_date IS NOT NULL AND ndc_11 IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(upper(claim_status) = 'DENIED') AND NOT coalesce(bool_or(upper(claim_status) <> 'DENIED'), false)
),
later AS (
    SELECT d.*, p.fill_date - d.fill_date AS wait, p.ndc_9 = d.ndc_9 AS same_product,
           EXISTS (SELECT 1 FROM lookup a JOIN lookup b ON a.generic_name = b.generic_name
                   WHERE a.ndc_9 = d.ndc_9 AND b.ndc_9 = p.ndc_9) AS same_drug
    FROM denied d JOIN prepared p ON p.card_id = d.card_id AND p.fill_date BETWEEN d.fill_date AND d.fill_date + 14
),
found AS (
    SELECT card_id, claim_number, fill_date, ndc_11, min(wait) FILTER (same_product) AS product_wait,
           min(wait) FILTER (same_drug) AS drug_wait
    FROM later GROUP BY ALL
)
SELECT d.card_id, d.claim_number, d.fill_date, d.ndc_11,
       CASE WHEN product_wait IS NOT NULL THEN 'same_product' WHEN drug_wait IS NOT NULL THEN 'same_drug' ELSE 'not_filled' END AS outcome,
       CAST(coalesce(product_wait, drug_wait) AS INTEGER) AS days_waited
FROM denied d LEFT JOIN found USING (card_id, claim_number, fill_date, ndc_11)"""
