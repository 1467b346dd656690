"""Claim preparation: drop denials, net reversals per claim key, keep positive supply.

The netting groups on the whole claim key (card id, claim number, fill date,
product package). That key is close to unique, so the shuffle spreads evenly
even when one card id carries a large share of all rows, and map-side partial
aggregation collapses repeats and reversals before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import columns as C
from rxledger.schemas import CLAIM_KEY, NET_AMOUNT

PREPARED_COLUMNS = [
    "card_id",
    "claim_number",
    "fill_date",
    "ndc_11",
    "claim_status",
    "days_supply",
    "allowed_amount",
    "ndc_9",
]


def normalize_claims(claims: DataFrame) -> DataFrame:
    """Upper-case the status (no trimming)."""
    return claims.withColumn("claim_status", C.normalize_status("claim_status"))


def drop_denied(claims: DataFrame) -> DataFrame:
    """Keep live rows: status not NULL and not exactly 'DENIED' after upper-casing.
    'DENIED ' with a trailing space, PENDING and unknown statuses stay."""
    return claims.where(C.is_live("claim_status"))


def live_statuses(claims: DataFrame, most: int = 100) -> list[str] | None:
    """The upper-cased statuses that occur in ``claims``, in order; None if there are more than
    ``most``. Reads the status column alone."""
    statuses = claims.select(C.normalize_status("claim_status").alias("status")).where("status is not null")
    found = statuses.distinct().limit(most + 1).collect()
    return sorted(row["status"] for row in found) if len(found) <= most else None


def net_reversals(claims: DataFrame, *by: str, statuses: list[str] | None = None) -> DataFrame:
    """One row per claim key, and value of the columns ``by``, with the signed sums of supply
    and money.

    claim_status is the smallest upper-cased status of the key, so a key with
    a payment and its reversal reads PAID. NULL key values form their own
    groups; repeated rows all count.

    ``statuses`` are those of ``claims``, as ``live_statuses`` returns them. The least one is
    then found by its place among them: numbers are aggregated by hash, while text makes Spark
    sort all claims, once before the shuffle and once after it.
    """
    status = C.normalize_status("claim_status")
    if statuses:
        known = F.array(*map(F.lit, statuses))
        least = F.get(known, (F.min(F.array_position(known, status)) - 1).cast("int"))
    else:
        least = F.min(status)
    return claims.groupBy(*CLAIM_KEY, *by).agg(
        least.alias("claim_status"),
        F.sum(F.col("days_supply").cast("bigint")).alias("days_supply"),
        F.sum("allowed_amount").cast(NET_AMOUNT).alias("allowed_amount"),
    )


def positive_supply(netted: DataFrame) -> DataFrame:
    """Drop keys whose net supply is zero or less: full and orphan reversals."""
    return netted.where(F.col("days_supply") > 0)


def with_product_code(claims: DataFrame) -> DataFrame:
    return claims.withColumn("ndc_9", C.product_code("ndc_11"))


def legacy_amounts(claims: DataFrame) -> DataFrame:
    """Narrow-money behaviour of the original layout: an amount of 10.0000 or
    more in absolute value becomes unknown before any sum."""
    amount = F.col("allowed_amount")
    return claims.withColumn("allowed_amount", F.when(F.abs(amount) < F.lit(10), amount))


def prepare_claims(claims: DataFrame) -> DataFrame:
    """Raw claim rows to prepared claims: live rows, netted per claim key,
    positive net supply, with the 9-digit product code.

    Columns: card_id, claim_number, fill_date, ndc_11, claim_status,
    days_supply bigint, allowed_amount decimal(28,4), ndc_9.
    """
    netted = net_reversals(drop_denied(claims))
    return with_product_code(positive_supply(netted)).select(PREPARED_COLUMNS)


def in_period(claims: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Claims filled from start to end, both inclusive. A NULL fill date is out.
    fill_date is part of the claim key, so Catalyst pushes this filter below
    the netting down to the scan."""
    return claims.where(F.col("fill_date").between(F.lit(start), F.lit(end)))


def live_rows(claims: DataFrame) -> DataFrame:
    """Rows that count in netting, with the status upper-cased."""
    return normalize_claims(drop_denied(claims))
