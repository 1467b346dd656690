"""Enrollment: normalised card ids and the spans active on a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions import columns as C

ENROLLMENT_COLUMNS = [
    "birth_date",
    "card_id",
    "enrollment_end_date",
    "enrollment_start_date",
    "first_name",
    "gender",
    "last_name",
]


def prepare_enrollment(spans: DataFrame) -> DataFrame:
    """Every span row with its card id normalised to the claims' card number.
    Nothing is filtered, de-duplicated or trimmed."""
    return spans.withColumn("card_id", C.normalize_card_id("card_id")).select(ENROLLMENT_COLUMNS)


def enrolled_as_of(enrollment: DataFrame, as_of: dt.date) -> DataFrame:
    """Spans active on as_of: start strictly before it, end on or after it.
    A NULL bound is inactive."""
    return enrollment.where(C.active_on(as_of))


def active_span_counts(enrollment: DataFrame, as_of: dt.date) -> DataFrame:
    """Active span rows per patient (card_id, first_name, last_name), repeats
    counted: column ``spans``. NULL names are group values.

    Joining claims to enrollment repeats each claim once per active span of its
    member; multiplying pre-aggregated claim totals by this count gives the
    same sums without materialising the repeated rows.
    """
    return (
        enrolled_as_of(enrollment, as_of)
        .groupBy("card_id", "first_name", "last_name")
        .agg(F.count(F.lit(1)).alias("spans"))
    )


def active_card_spans(enrollment: DataFrame, as_of: dt.date) -> DataFrame:
    """Active span rows per normalised card id, whatever the names: ``spans``."""
    return enrolled_as_of(enrollment, as_of).groupBy("card_id").agg(F.count(F.lit(1)).alias("spans"))
