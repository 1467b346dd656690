"""Fixed schemas of the inputs and of the prepared tables.

Claims and enrollment are always read with these schemas, never inferred: card
ids, product codes and claim numbers carry leading zeros and must stay strings,
and the 20-digit claim numbers do not fit in a long.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 columns of a claims extract, in the order of the extract layout.
# Files bind to these columns by position; header names are ignored.
CLAIM_COLUMNS = [
    ("allowed_amount", T.DecimalType(18, 4)),
    ("card_id", T.StringType()),
    ("claim_line_number", T.ByteType()),
    ("claim_status", T.StringType()),
    ("days_supply", T.IntegerType()),
    ("fill_date", T.DateType()),
    ("maintenance_drug_flag", T.StringType()),
    ("medication_name", T.StringType()),
    ("ndc_11", T.StringType()),
    ("paid_date", T.DateType()),
    ("pharmacy_id", T.StringType()),
    ("pharmacy_name", T.StringType()),
    ("pharmacy_npi", T.StringType()),
    ("pharmacy_tax_id", T.StringType()),
    ("prescriber_id", T.StringType()),
    ("prescriber_npi", T.StringType()),
    ("quantity_dispensed", T.DecimalType(18, 3)),
    ("refill_number", T.IntegerType()),
    ("retail_mail_flag", T.StringType()),
    ("run_date", T.DateType()),
    ("rxtype", T.StringType()),
    ("specialty_drug_flag", T.StringType()),
    ("strength_units", T.StringType()),
    ("strength_value", T.DecimalType(18, 3)),
    ("uploadDate", T.DateType()),
    ("claim_number", T.StringType()),
]

CLAIMS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLAIM_COLUMNS])

# The narrow types of the original extract layout. The money column holds at
# most 9.9999, prescriber ids are numeric, and quantity and strength have no
# fractional digits; values that do not fit read as NULL or are rounded.
LEGACY_TYPES = {
    "allowed_amount": T.DecimalType(5, 4),
    "prescriber_id": T.LongType(),
    "quantity_dispensed": T.DecimalType(10, 0),
    "strength_value": T.DecimalType(10, 0),
}

LEGACY_CLAIMS_SCHEMA = T.StructType(
    [T.StructField(n, LEGACY_TYPES.get(n, t), True) for n, t in CLAIM_COLUMNS]
)

# A claim is identified by these four values; payments, reversals and
# repeats of one claim share them.
CLAIM_KEY = ["card_id", "claim_number", "fill_date", "ndc_11"]

ENROLLMENT_SCHEMA = T.StructType(
    [
        T.StructField("birth_date", T.DateType(), True),
        T.StructField("card_id", T.StringType(), True),
        T.StructField("enrollment_end_date", T.DateType(), True),
        T.StructField("enrollment_start_date", T.DateType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
    ]
)

LOOKUP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

EXTRACT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("extract_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Money after netting and after the per-patient sums.
NET_AMOUNT = T.DecimalType(28, 4)
TOTAL_AMOUNT = T.DecimalType(38, 4)
LEGACY_TOTAL_AMOUNT = T.DecimalType(25, 4)

PATIENT = ["card_id", "first_name", "last_name"]
