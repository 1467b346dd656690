"""Claims one by one: those paid without cover, what the summary made of each, and an
export of claims that names nobody.

Here single claims meet what is known of their card. Claims of a card that holds a large
share of all rows are spread over several tasks (``operators.skew``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import columns as C
from rxledger.operators import members as member_ops
from rxledger.operators.sizing import broadcast_if_small
from rxledger.operators.skew import salted_join
from rxledger.plans import inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.schemas import CLAIM_KEY, NET_AMOUNT
from rxledger.sources import tables


def _with_card(spark: SparkSession, tables_dir: str, claims: DataFrame, cards: DataFrame) -> DataFrame:
    """Each claim with the row of its card, if there is one."""
    rows = tables.claim_rows(spark, tables_dir)
    return salted_join(claims, cards, "card_id", spread_by=["claim_number", "fill_date", "ndc_11"], how="left", count_in=rows)


def claims_outside_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared claims filled on a day that no enrollment span of their card covers.

    A span covers the days after its start up to its end. ``reason`` tells cards without any
    span and claims that a span without an end may cover from the rest; ``days_off`` is how
    far the nearest covered day is."""
    spans = inputs.enrollment(spark, tables_dir)
    span = F.struct(F.col("enrollment_start_date").alias("start"), F.col("enrollment_end_date").alias("end"))
    cards = spans.groupBy("card_id").agg(F.collect_set(span).alias("spans"))
    claims = inputs.prepared_claims(spark, tables_dir).where("fill_date is not null")
    day = F.col("fill_date")

    def days_off(s: Column) -> Column:
        away = F.greatest(F.datediff(s["start"], day) + 1, F.datediff(day, s["end"]), F.lit(0))
        return F.when(s["start"] < s["end"], away)

    off = F.array_min(F.transform("spans", days_off))
    is_open = F.exists("spans", lambda s: s["end"].isNull() & F.coalesce(s["start"] < day, F.lit(False)))
    reason = F.when(F.col("spans").isNull(), "unknown_card").when(is_open, "open_span").otherwise("not_covered")
    found = _with_card(spark, tables_dir, claims, cards).withColumn("days_off", off)
    return found.where("days_off is null or days_off > 0").select(*CLAIM_KEY, reason.alias("reason"), "days_off", "days_supply", "allowed_amount")


def summary_claim_trace(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Every claim key with the step at which the patient summary drops it, or how often it
    counts there: once for each active span of its card and each dictionary entry of its
    product. ``days_supply`` times ``times_counted`` adds up to the summary's totals."""
    live = C.is_live("claim_status")
    keys = tables.claim_rows(spark, tables_dir).groupBy(*CLAIM_KEY).agg(
        F.max(live).alias("live"),
        F.sum(F.when(live, F.col("days_supply").cast("bigint"))).alias("days_supply"),
        F.sum(F.when(live, F.col("allowed_amount"))).cast(NET_AMOUNT).alias("allowed_amount"),
    )
    cards = member_ops.active_card_spans(inputs.enrollment(spark, tables_dir), as_of)
    products = inputs.drug_lookup_table(spark, tables_dir).where("generic_name is not null").groupBy("ndc_9").agg(F.count("*").alias("entries"))
    traced = _with_card(spark, tables_dir, keys, cards).withColumn("ndc_9", C.product_code("ndc_11")).join(broadcast_if_small(products), "ndc_9", "left")
    in_period = F.coalesce(F.col("fill_date").between(F.lit(start), F.lit(end)), F.lit(False))
    step = (
        F.when(~F.col("live"), "denied")
        .when(F.coalesce(F.col("days_supply"), F.lit(0)) <= 0, "no_supply")
        .when(~in_period, "out_of_period")
        .when(F.col("spans").isNull(), "not_enrolled")
        .when(F.col("entries").isNull(), "unmatched")
        .otherwise("counted")
    )
    times = F.when(F.col("step") == "counted", F.col("spans") * F.col("entries")).otherwise(F.lit(0).cast("bigint"))
    return traced.withColumn("step", step).select(*CLAIM_KEY, "step", times.alias("times_counted"), "days_supply", "allowed_amount")


def _keyed(secret: str) -> Callable[[Column | str], Column]:
    """A column function that turns card ids into keys. The secret travels inside the
    function, never as a value of the plan, which Spark prints and logs."""
    key = secret.encode()

    @F.pandas_udf("string")
    def patient_key(card_ids: pd.Series) -> pd.Series:
        return card_ids.map(lambda card: hmac.new(key, card.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return patient_key


def deidentified_claims_export(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Prepared claims without card ids, claim numbers and dates.

    ``patient_key`` is a keyed hash of the card id: the same in every export with the same
    ``secret``, and nobody without it can find a card's key by trying card numbers. Without
    a secret a random one is used, which nobody knows: keys then fit no other export.
    ``fill_day`` counts from the first fill of the card. A claim without a card id has
    neither. The secret isn't kept: pass it each time, from where you keep secrets."""
    claims = inputs.prepared_claims(spark, tables_dir)
    first = claims.groupBy("card_id").agg(F.min("fill_date").alias("first_fill"))
    patient_key = _keyed(secrets.token_hex(32) if secret is None else secret)
    return _with_card(spark, tables_dir, claims, first).select(
        patient_key("card_id").alias("patient_key"),
        F.datediff("fill_date", "first_fill").alias("fill_day"),
        "ndc_9",
        "days_supply",
        "allowed_amount",
    )


# Reference SQL (DuckDB) stating the result of the reports above.
CLAIMS_OUTSIDE_COVERAGE_SQL = f"""WITH {sql.PREPARED_CTE},
{sql.ENROLLMENT_CTE},
days AS (
    SELECT p.card_id, p.claim_number, p.fill_date, p.ndc_11, p.days_supply, p.allowed_amount,
           count(e.last_name) AS spans,
           coalesce(bool_or(e.enrollment_end_date IS NULL AND e.enrollment_start_date < p.fill_date), false) AS is_open,
           min(greatest(e.enrollment_start_date + 1 - p.fill_date, p.fill_date - e.enrollment_end_date, 0))
               FILTER (e.enrollment_start_date < e.enrollment_end_date) AS days_off
    FROM prepared p LEFT JOIN enrollment e ON e.card_id = p.card_id
    WHERE p.fill_date IS NOT NULL GROUP BY ALL
)
SELECT card_id, claim_number, fill_date, ndc_11,
       CASE WHEN spans = 0 THEN 'unknown_card' WHEN is_open THEN 'open_span' ELSE 'not_covered' END AS reason,
       CAST(days_off AS INTEGER) AS days_off, days_supply, allowed_amount
FROM days WHERE days_off IS NULL OR days_off > 0"""

SUMMARY_CLAIM_TRACE_SQL = f"""WITH {sql.ENROLLMENT_CTE},
{sql.LOOKUP_CTE},
keys AS (
    SELECT card_id, claim_number, fill_date, ndc_11,
           coalesce(bool_or(upper(claim_status) <> 'DENIED'), false) AS live,
           sum(days_supply) FILTER (upper(claim_status) <> 'DENIED') AS days_supply,
           sum(allowed_amount) FILTER (upper(claim_status) <> 'DENIED') AS allowed_amount
    FROM rx_claim_rows GROUP BY ALL
),
counted AS (
    SELECT k.*,
           (SELECT count(*) FROM enrollment e WHERE e.card_id = k.card_id AND e.enrollment_start_date < DATE '2020-07-01'
               AND e.enrollment_end_date >= DATE '2020-07-01') AS spans,
           (SELECT count(*) FROM lookup l WHERE l.generic_name IS NOT NULL
               AND l.ndc_9 = substr(k.ndc_11, 1, greatest(length(k.ndc_11) - 2, 0))) AS entries
    FROM keys k
),
steps AS (
    SELECT *, CASE WHEN NOT live THEN 'denied' WHEN coalesce(days_supply, 0) <= 0 THEN 'no_supply'
                   WHEN fill_date IS NULL OR fill_date NOT BETWEEN DATE '2020-01-01' AND DATE '2020-06-30' THEN 'out_of_period'
                   WHEN spans = 0 THEN 'not_enrolled' WHEN entries = 0 THEN 'unmatched' ELSE 'counted' END AS step
    FROM counted
)
SELECT card_id, claim_number, fill_date, ndc_11, step, CASE WHEN step = 'counted' THEN spans * entries ELSE 0 END AS times_counted,
       CAST(days_supply AS BIGINT) AS days_supply, CAST(allowed_amount AS DECIMAL(28,4)) AS allowed_amount
FROM steps"""
