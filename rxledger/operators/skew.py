"""Equi-joins that stay balanced when one key holds a large share of the rows.

Hot keys are found exactly: rows are counted per key (a partially aggregated
``groupBy``) and a key is hot when it holds more than ``1 / partitions`` of
all rows, or at least ``min_rows``. At most ``partitions`` keys can pass the
share test, so the list of hot keys brought to the driver is bounded. Rows of
hot keys on the large side get a salt from a hash of other columns, spread
over ``salts`` values; the matching rows on the other side are repeated once
per salt. Every other key joins unsalted. The result is the same join, but a
hot key's rows are spread over ``salts`` tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def hot_keys(df: DataFrame, key: str, partitions: int, min_rows: int | None = None) -> list:
    """Key values that hold more than 1/partitions of the rows of ``df`` (or at
    least ``min_rows`` rows). NULL keys never join and are not returned."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        total = counts.agg(F.sum("n")).first()[0] or 0
        if total == 0:
            return []
        limit = total / max(partitions, 1)
        if min_rows is not None:
            limit = min(limit, min_rows)
        return [r[key] for r in counts.where(F.col("n") > limit).select(key).collect()]
    finally:
        counts.unpersist()


def _shuffle_partitions(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(setting) if setting.isdigit() else df.sparkSession.sparkContext.defaultParallelism


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    spread_by: list[str],
    salts: int = 32,
    how: str = "inner",
    partitions: int | None = None,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """``large.join(small, key, how)`` with the hot keys of ``large`` salted.

    ``spread_by`` are columns of ``large`` whose hash spreads a hot key's rows
    over the salts. ``how`` is an inner or left-outer join of ``large`` to
    ``small`` (both keep every row of ``large`` once per match). ``count_in`` are
    rows to find the hot keys in, if ``large`` is costly to compute and they
    have its keys in about the same shares."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    n = partitions or _shuffle_partitions(large)
    hot = hot_keys(large if count_in is None else count_in, key, n)
    if not hot:
        return large.join(small, key, how)
    is_hot: Column = F.col(key).isin(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int")
    salted_large = large.withColumn(_SALT, F.when(is_hot, spread).otherwise(F.lit(0)))
    salt_values = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = small.withColumn(_SALT, F.explode(salt_values))
    return salted_large.join(salted_small, [key, _SALT], how).drop(_SALT)
