"""Joining claims to the drug dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.sizing import DEFAULT_BROADCAST_BYTES, broadcast_if_small


def lookup_table(lookup: DataFrame) -> DataFrame:
    """(ndc_9, generic_name) of each kept dictionary key. Two keys with one id
    give two rows, so a claim of that product is counted twice, as the
    summary has always done."""
    return lookup.select("ndc_9", "generic_name")


def lookup_by_key(lookup: DataFrame) -> DataFrame:
    """Dictionary view: each outer key with its generic name."""
    return lookup.select("lookup_key", "generic_name")


def sized_lookup_table(lookup: DataFrame, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The (ndc_9, generic_name) table, marked for broadcast when its measured
    size is under the bound. Measure once and reuse it for repeated joins."""
    return broadcast_if_small(lookup_table(lookup), max_broadcast_bytes)


def attach_generic_names(
    claims: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join claims to the (ndc_9, generic_name) table on ndc_9. With ``left``
    an unknown code gets a NULL generic_name. The dictionary is broadcast when
    its measured size is under the bound, so the claims are not shuffled."""
    table = broadcast_if_small(lookup_table(lookup), max_broadcast_bytes)
    return claims.join(table, on="ndc_9", how=how)


def matched(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("generic_name").isNotNull())


def unmatched(joined: DataFrame) -> DataFrame:
    return joined.where(F.col("generic_name").isNull())
