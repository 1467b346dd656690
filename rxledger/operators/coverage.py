"""Days-of-supply coverage: merging fills into continuous episodes.

A fill covers the days ``fill_date .. fill_date + days_supply - 1``. Fills of
one (card id, drug) that overlap or touch form one episode.

Claims are first aggregated per (card, drug, fill date), with map-side partial
aggregation, so a card and drug with millions of claims has at most one row
per calendar day before the per-group window sort: the window's groups are
bounded by the length of the calendar, not by the claim volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _last_day(fill: Column, days: Column) -> Column:
    return F.date_add(fill, (days - F.lit(1)).cast("int"))


def daily_fills(claims: DataFrame, group: list[str]) -> DataFrame:
    """Per group and fill date: ``fills`` (rows), ``days_supply`` (sum) and
    ``covered_to`` (last covered day of the longest fill that day)."""
    return claims.groupBy(*group, "fill_date").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("days_supply").alias("days_supply"),
        F.max(_last_day(F.col("fill_date"), F.col("days_supply"))).alias("covered_to"),
    )


def episodes(daily: DataFrame, group: list[str]) -> DataFrame:
    """Merge per-day coverage rows into episodes: a day starts a new episode
    when it begins more than one day after everything before it has ended.
    Returns group columns, episode_start, episode_end, fills, days_supply."""
    order = Window.partitionBy(*group).orderBy("fill_date")
    before = F.max("covered_to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = daily.withColumn(
        "new_episode",
        F.when(before.isNull() | (F.col("fill_date") > F.date_add(before, 1)), 1).otherwise(0),
    )
    numbered = starts.withColumn(
        "episode", F.sum("new_episode").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*group, "episode").agg(
        F.min("fill_date").alias("episode_start"),
        F.max("covered_to").alias("episode_end"),
        F.sum("fills").alias("fills"),
        F.sum("days_supply").alias("days_supply"),
    )


def clip_to_period(claims: DataFrame, start, end) -> DataFrame:
    """Restrict each fill's covered days to the period: the fill date moves up
    to the period start and the supply shrinks to what lies inside."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    first = F.greatest(F.col("fill_date"), s)
    last = F.least(_last_day(F.col("fill_date"), F.col("days_supply")), e)
    return claims.select(
        *[c for c in claims.columns if c not in ("fill_date", "days_supply")],
        first.alias("fill_date"),
        (F.datediff(last, first) + F.lit(1)).alias("days_supply"),
    ).where(F.col("days_supply") > 0)


def refill_gaps(daily: DataFrame, group: list[str], min_gap: int) -> DataFrame:
    """Consecutive fill dates a < b of a group with b - covered_until > min_gap,
    covered_until being the latest fill_date + days_supply of fills on or
    before a."""
    order = Window.partitionBy(*group).orderBy("fill_date")
    covered_until = F.max(F.date_add("covered_to", 1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    steps = daily.select(
        *group,
        "fill_date",
        F.lead("fill_date").over(order).alias("next_fill_date"),
        covered_until.alias("covered_until"),
    )
    return (
        steps.where(F.col("next_fill_date").isNotNull())
        .withColumn("gap_days", F.datediff("next_fill_date", "covered_until"))
        .where(F.col("gap_days") > min_gap)
        .select(*group, "fill_date", "next_fill_date", "gap_days")
    )
