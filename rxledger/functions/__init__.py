"""Scalar column helpers."""

from rxledger.functions.columns import (
    active_on,
    is_ascii_digits,
    is_live,
    is_payment,
    is_reversal,
    month_start,
    normalize_card_id,
    normalize_status,
    patient_file_name,
    product_code,
)

__all__ = [
    "active_on",
    "is_ascii_digits",
    "is_live",
    "is_payment",
    "is_reversal",
    "month_start",
    "normalize_card_id",
    "normalize_status",
    "patient_file_name",
    "product_code",
]
