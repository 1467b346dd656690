"""Reports that follow claims, codes and members over extracts and months.

Claim rows are summed per claim key, card or code before anything is ordered or
joined, so windows see at most one row for each extract.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions import columns as C
from rxledger.operators import claims as claim_ops
from rxledger.operators import drugs as drug_ops
from rxledger.operators import summary as summary_ops
from rxledger.operators.sizing import broadcast_if_small
from rxledger.plans import inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import PERIOD_END, PERIOD_START
from rxledger.schemas import CLAIM_KEY, NET_AMOUNT, PATIENT, TOTAL_AMOUNT
from rxledger.sources import tables

QUARTER_STARTS = tuple(dt.date(y, m, 1) for y, m in [(2019, 10), (2020, 1), (2020, 4), (2020, 7), (2020, 10), (2021, 1)])


def prepared_claims_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that a prepared claim had, with the extracts it was valid from
    and to (NULL: still valid). The rows valid on a date are the prepared claims
    as a report of that date saw them."""
    live = claim_ops.live_rows(tables.claim_rows(spark, tables_dir))
    per_extract = live.groupBy(*CLAIM_KEY, "uploadDate").agg(
        F.min("claim_status").alias("claim_status"),
        F.sum(F.col("days_supply").cast("bigint")).alias("days_supply"),
        F.sum("allowed_amount").alias("allowed_amount"),
    )
    by_extract = Window.partitionBy(*CLAIM_KEY).orderBy("uploadDate")
    so_far = by_extract.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = F.sum("days_supply").over(so_far)
    state = F.struct(
        F.min("claim_status").over(so_far).alias("claim_status"),
        days.alias("days_supply"),
        F.sum("allowed_amount").over(so_far).cast(NET_AMOUNT).alias("allowed_amount"),
    )
    # No state while the supply is zero or less: the claim isn't there then.
    states = per_extract.select(*CLAIM_KEY, "uploadDate", F.when(days > 0, state).alias("state"))
    changes = states.withColumn("before", F.lag("state").over(by_extract)).where("not state <=> before")
    return (
        changes.withColumn("valid_to", F.lead("uploadDate").over(by_extract))
        .where("state is not null")
        .select(*CLAIM_KEY, F.col("uploadDate").alias("valid_from"), "valid_to", "state.*", C.product_code("ndc_11").alias("ndc_9"))
    )


def patient_summary_as_of_sweep(
    spark: SparkSession,
    tables_dir: str,
    as_of_dates: Iterable[dt.date] = QUARTER_STARTS,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Patient-drug totals of one fill period for several enrollment dates. The
    claims are summed once for all dates."""
    dates = F.array(*[F.lit(d) for d in sorted(set(as_of_dates))])
    active = F.filter(dates, lambda d: (F.col("enrollment_start_date") < d) & (F.col("enrollment_end_date") >= d))
    spans = (
        inputs.enrollment(spark, tables_dir)
        .select(*PATIENT, F.explode(active).alias("as_of"))
        .groupBy("as_of", *PATIENT)
        .agg(F.count("*").alias("spans"))
    )
    totals = summary_ops.card_drug_totals(inputs.named_period_claims(spark, tables_dir, start, end, how="inner"))
    return spans.join(totals, "card_id").select(
        "as_of",
        *PATIENT,
        "generic_name",
        (F.col("allowed_amount") * F.col("spans")).cast(TOTAL_AMOUNT).alias("allowed_amount"),
        (F.col("days_supply") * F.col("spans")).alias("days_supply"),
    )


def unmatched_code_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume of each product code that the dictionary lacks, by extract, with the
    first extract that had it."""
    live = claim_ops.with_product_code(claim_ops.drop_denied(tables.claim_rows(spark, tables_dir)))
    volumes = live.where("ndc_9 is not null").groupBy("ndc_9", "uploadDate").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col("days_supply").cast("bigint")).alias("days_supply"),
        F.sum("allowed_amount").cast(NET_AMOUNT).alias("allowed_amount"),
    )
    known = broadcast_if_small(drug_ops.lookup_table(inputs.drug_lookup_table(spark, tables_dir)).select("ndc_9"))
    first = F.min("uploadDate").over(Window.partitionBy("ndc_9"))
    return volumes.join(known, "ndc_9", "left_anti").select(
        "ndc_9", "uploadDate", first.alias("first_upload"), "row_count", "days_supply", "allowed_amount"
    )


def member_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug cost per enrolled member and fill month. Members are those enrolled on
    the first of the month; a claim counts once, whatever spans its member has."""
    rows = tables.claim_rows(spark, tables_dir)
    first, last = rows.agg(F.trunc(F.min("fill_date"), "month"), F.trunc(F.max("fill_date"), "month")).first()
    claims = (
        claim_ops.prepare_claims(rows)
        .where("fill_date is not null")
        .groupBy(C.month_start("fill_date").alias("fill_month"), "card_id")
        .agg(F.sum("days_supply").alias("days_supply"), F.sum("allowed_amount").alias("allowed_amount"))
        .withColumn("has_claims", F.lit(True))
    )
    # The firsts of a month that a span covers, within the months of the claims.
    covered_from = F.greatest(F.add_months(F.trunc("enrollment_start_date", "month"), 1), F.lit(first).cast("date"))
    covered_to = F.least(F.trunc("enrollment_end_date", "month"), F.lit(last).cast("date"))
    enrolled = (
        inputs.enrollment(spark, tables_dir)
        .where("enrollment_start_date is not null and enrollment_end_date is not null")
        .select("card_id", covered_from.alias("covered_from"), covered_to.alias("covered_to"))
        .where("covered_from <= covered_to")
        .select("card_id", F.explode(F.expr("sequence(covered_from, covered_to, interval 1 month)")).alias("fill_month"))
        .distinct()
        .withColumn("enrolled", F.lit(True))
    )
    months = claims.join(enrolled, ["fill_month", "card_id"], "full").groupBy("fill_month").agg(
        F.count("has_claims").alias("cards_with_claims"),
        F.count("enrolled").alias("enrolled_members"),
        F.count(F.when(F.col("enrolled"), F.col("has_claims"))).alias("claiming_members"),
        F.coalesce(F.sum(F.when(F.col("enrolled"), F.col("days_supply"))), F.lit(0)).alias("days_supply"),
        F.coalesce(F.sum(F.when(F.col("enrolled"), F.col("allowed_amount"))), F.lit(0)).cast(TOTAL_AMOUNT).alias("allowed_amount"),
    )
    per_member = F.try_divide(F.col("allowed_amount").cast("double"), F.col("enrolled_members"))
    return months.where("cards_with_claims > 0").drop("cards_with_claims").withColumn("amount_per_member", per_member)


def pharmacy_reversal_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each pharmacy's paid claims that were later reversed, in full or in
    part, beside the share of all paid claims of the month. A claim belongs to the
    pharmacy that was paid, whatever its reversals name."""
    live = claim_ops.live_rows(tables.claim_rows(spark, tables_dir))
    is_reversal = F.col("claim_status") == "REVERSAL"
    claims = live.groupBy(*CLAIM_KEY).agg(
        F.max(is_reversal.cast("int")).alias("reversed"),
        F.collect_set(F.when(~is_reversal, F.struct("pharmacy_npi"))).alias("paid"),
    )
    # "once" marks one row of a claim that several pharmacies were paid for.
    rows = claims.select(C.month_start("fill_date").alias("fill_month"), "reversed", F.posexplode("paid").alias("pos", "paid"))
    once = (F.col("pos") == 0).cast("int")
    counts = rows.groupBy("paid.pharmacy_npi", "fill_month").agg(
        F.count("*").alias("paid_claims"),
        F.sum("reversed").alias("reversed_claims"),
        F.sum(once).alias("once"),
        F.sum(once * F.col("reversed")).alias("once_reversed"),
    )
    month = Window.partitionBy("fill_month")
    return counts.select(
        "pharmacy_npi",
        "fill_month",
        "paid_claims",
        "reversed_claims",
        (F.col("reversed_claims") / F.col("paid_claims")).alias("reversal_rate"),
        (F.sum("once_reversed").over(month) / F.sum("once").over(month)).alias("month_rate"),
    )


# Reference SQL (DuckDB) stating the result of each report above.
_KEY = ", ".join(CLAIM_KEY)

# The prepared claims as of every extract, then their unbroken runs.
PREPARED_CLAIMS_HISTORY_SQL = f"""WITH uploads AS (
    SELECT uploadDate AS e, row_number() OVER (ORDER BY uploadDate) AS n
    FROM (SELECT DISTINCT uploadDate FROM rx_claim_rows)
),
states AS (
    SELECT {_KEY}, e, n, min(upper(claim_status)) AS claim_status, CAST(sum(days_supply) AS BIGINT) AS days_supply,
           CAST(sum(allowed_amount) AS DECIMAL(28,4)) AS allowed_amount
    FROM uploads JOIN rx_claim_rows ON uploadDate <= e
    WHERE upper(claim_status) <> 'DENIED' GROUP BY {_KEY}, e, n HAVING sum(days_supply) > 0
),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY {_KEY}, claim_status, days_supply, allowed_amount ORDER BY n) AS run
    FROM states
)
SELECT {_KEY}, min(e) AS valid_from, (SELECT u.e FROM uploads u WHERE u.n = max(runs.n) + 1) AS valid_to,
       claim_status, days_supply, allowed_amount, substr(ndc_11, 1, greatest(length(ndc_11) - 2, 0)) AS ndc_9
FROM runs GROUP BY {_KEY}, claim_status, days_supply, allowed_amount, run"""

PATIENT_SUMMARY_AS_OF_SWEEP_SQL = (
    f"WITH {sql.PREPARED_CTE}, {sql.ENROLLMENT_CTE}, {sql.LOOKUP_CTE}, "
    + ", ".join(sql.period_ctes(str(d), str(PERIOD_START), str(PERIOD_END), f"d{i}_") for i, d in enumerate(QUARTER_STARTS))
    + " UNION ALL ".join(f" SELECT DATE '{d}' AS as_of, * FROM d{i}_totals" for i, d in enumerate(QUARTER_STARTS))
)

UNMATCHED_CODE_FIRST_SEEN_SQL = f"""WITH {sql.LOOKUP_CTE},
live AS (
    SELECT *, substr(ndc_11, 1, greatest(length(ndc_11) - 2, 0)) AS ndc_9
    FROM rx_claim_rows WHERE upper(claim_status) <> 'DENIED' AND ndc_11 IS NOT NULL
)
SELECT ndc_9, uploadDate, min(min(uploadDate)) OVER (PARTITION BY ndc_9) AS first_upload, count(*) AS row_count,
       CAST(sum(days_supply) AS BIGINT) AS days_supply, CAST(sum(allowed_amount) AS DECIMAL(28,4)) AS allowed_amount
FROM live WHERE ndc_9 NOT IN (SELECT ndc_9 FROM lookup) GROUP BY ndc_9, uploadDate"""

MEMBER_MONTH_SPEND_SQL = f"""WITH {sql.PREPARED_CTE}, {sql.ENROLLMENT_CTE},
months AS (SELECT DISTINCT CAST(date_trunc('month', fill_date) AS DATE) AS fill_month FROM prepared WHERE fill_date IS NOT NULL),
enrolled AS (
    SELECT DISTINCT fill_month, card_id FROM months JOIN enrollment
    ON enrollment_start_date < fill_month AND enrollment_end_date >= fill_month
),
spent AS (
    SELECT fill_month, count(DISTINCT card_id) AS claiming, sum(days_supply) AS days, sum(allowed_amount) AS amount
    FROM prepared JOIN enrolled USING (card_id) WHERE date_trunc('month', fill_date) = fill_month GROUP BY fill_month
),
members AS (SELECT fill_month, count(*) AS n FROM enrolled GROUP BY fill_month)
SELECT fill_month, coalesce(n, 0) AS enrolled_members,
       coalesce(claiming, 0) AS claiming_members, CAST(coalesce(days, 0) AS BIGINT) AS days_supply,
       CAST(coalesce(amount, 0) AS DECIMAL(38,4)) AS allowed_amount,
       CAST(coalesce(amount, 0) AS DOUBLE) / n AS amount_per_member
FROM months LEFT JOIN members USING (fill_month) LEFT JOIN spent USING (fill_month)"""

PHARMACY_REVERSAL_RATES_SQL = f"""WITH flagged AS (
    SELECT {_KEY}, pharmacy_npi, upper(claim_status) NOT IN ('DENIED', 'REVERSAL') AS payment,
           max(CASE WHEN upper(claim_status) = 'REVERSAL' THEN 1 ELSE 0 END) OVER (PARTITION BY {_KEY}) AS reversed,
           CAST(date_trunc('month', fill_date) AS DATE) AS fill_month
    FROM rx_claim_rows
),
claims AS (SELECT DISTINCT {_KEY}, fill_month, reversed FROM flagged WHERE payment),
month_rates AS (SELECT fill_month, avg(reversed) AS month_rate FROM claims GROUP BY fill_month),
paid AS (SELECT DISTINCT {_KEY}, fill_month, reversed, pharmacy_npi FROM flagged WHERE payment)
SELECT pharmacy_npi, paid.fill_month, count(*) AS paid_claims, CAST(sum(reversed) AS BIGINT) AS reversed_claims,
       avg(reversed) AS reversal_rate, any_value(month_rate) AS month_rate
FROM paid JOIN month_rates ON paid.fill_month IS NOT DISTINCT FROM month_rates.fill_month
GROUP BY pharmacy_npi, paid.fill_month"""
