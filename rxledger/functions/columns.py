"""Column expressions shared by the claims, enrollment and dictionary jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DENIED = "DENIED"
REVERSAL = "REVERSAL"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_status(c: Column | str = "claim_status") -> Column:
    """Upper-cased status, not trimmed: 'Paid' is 'PAID', 'DENIED ' stays padded."""
    return F.upper(_col(c))


def is_live(c: Column | str = "claim_status") -> Column:
    """True for rows that count in netting: a status that is not NULL and not
    exactly 'DENIED' after upper-casing. NULL status gives false, not NULL."""
    s = normalize_status(c)
    return F.coalesce(s != F.lit(DENIED), F.lit(False))


def is_reversal(c: Column | str = "claim_status") -> Column:
    return F.coalesce(normalize_status(c) == F.lit(REVERSAL), F.lit(False))


def is_payment(c: Column | str = "claim_status") -> Column:
    """A live row that is not a reversal (PAID, PENDING, 'DENIED ', ...)."""
    return is_live(c) & ~is_reversal(c)


def normalize_card_id(c: Column | str = "card_id") -> Column:
    """Enrollment card id as a claims card number: upper-case, then remove every
    'ID' in one left-to-right pass ('id007' -> '007', 'IIDD' -> 'ID')."""
    return F.replace(F.upper(_col(c)), F.lit("ID"), F.lit(""))


def product_code(c: Column | str = "ndc_11") -> Column:
    """The 9-digit product code of an 11-digit package code: the code without its
    last two characters, whatever its length ('' for two characters or fewer)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        c.substr(F.lit(1), F.greatest(F.length(c) - F.lit(2), F.lit(0)))
    )


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def is_ascii_digits(c: Column | str, n: int) -> Column:
    """True when the text is exactly n ASCII digits; NULL text gives false."""
    return F.coalesce(_col(c).rlike(f"^[0-9]{{{n}}}$"), F.lit(False))


def patient_file_name(c: Column | str = "card_id") -> Column:
    """File name of a patient document: patient_ID<card_id>.json."""
    return F.concat(F.lit("patient_ID"), _col(c), F.lit(".json"))


def active_on(day, start: str = "enrollment_start_date", end: str = "enrollment_end_date") -> Column:
    """Coverage rule of the summary: the span started strictly before the day and
    ends on or after it. A NULL bound is not active."""
    d = F.lit(day).cast("date")
    return F.coalesce((F.col(start) < d) & (F.col(end) >= d), F.lit(False))


def sum_or_null(c: Column | str) -> Column:
    """Sum of the non-NULL values, NULL when all are NULL (Spark's sum)."""
    return F.sum(_col(c))
