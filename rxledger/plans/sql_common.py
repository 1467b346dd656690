"""Shared building blocks of the reference SQL that states each report's result.

The reference SQL is plain DuckDB SQL over the input tables registered as views
under their own names (rx_claim_rows, member_spans, ndc_lookup_files,
claim_extract_text). It is the straightforward row-by-row statement of a
report and serves as an independent check of the Spark plans. Each constant is
a list of common table expressions to put after ``WITH``.
"""

from __future__ import annotations

# Prepared claims: live rows netted per claim key, positive supply, product code.
PREPARED_CTE = """
prepared AS (
    SELECT card_id, claim_number, fill_date, ndc_11,
           min(upper(claim_status)) AS claim_status,
           CAST(sum(days_supply) AS BIGINT) AS days_supply,
           CAST(sum(allowed_amount) AS DECIMAL(28,4)) AS allowed_amount,
           CASE WHEN ndc_11 IS NULL THEN NULL
                ELSE substr(ndc_11, 1, greatest(length(ndc_11) - 2, 0)) END AS ndc_9
    FROM rx_claim_rows
    WHERE upper(claim_status) <> 'DENIED'
    GROUP BY card_id, claim_number, fill_date, ndc_11
    HAVING sum(days_supply) > 0
)"""

LEGACY_PREPARED_CTE = PREPARED_CTE.replace(
    "CAST(sum(allowed_amount) AS DECIMAL(28,4))",
    "CAST(sum(CASE WHEN abs(allowed_amount) < 10 THEN allowed_amount END) AS DECIMAL(28,4))",
)

# Enrollment spans with normalised card ids.
ENROLLMENT_CTE = """
enrollment AS (
    SELECT birth_date, replace(upper(card_id), 'ID', '') AS card_id,
           enrollment_end_date, enrollment_start_date, first_name, gender, last_name
    FROM member_spans
)"""

# Every dictionary entry with its position in its file, then the kept entry per key.
LOOKUP_CTE = """
lookup_entries AS (
    SELECT file_name, k AS lookup_key, i AS pos,
           json_extract_string(v, '$.id') AS ndc_9,
           json_extract_string(v, '$.genericName') AS generic_name
    FROM (
        SELECT file_name,
               unnest(json_keys(body)) AS k,
               unnest(json_extract(body, '$.*')) AS v,
               unnest(generate_series(1, len(json_keys(body)))) AS i
        FROM ndc_lookup_files
    )
),
lookup_kept AS (
    SELECT file_name, lookup_key, ndc_9, generic_name
    FROM lookup_entries
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY file_name DESC, pos DESC) = 1
),
lookup AS (SELECT lookup_key, ndc_9, generic_name FROM lookup_kept)"""


def period_ctes(as_of: str, start: str, end: str, prefix: str = "") -> str:
    """``{prefix}active``, ``{prefix}period``, ``{prefix}joined`` (active spans x
    period claims, left-joined to the dictionary) and ``{prefix}totals``, over
    the ``prepared``, ``enrollment`` and ``lookup`` expressions."""
    return f"""{prefix}active AS (
    SELECT * FROM enrollment
    WHERE enrollment_start_date < DATE '{as_of}' AND enrollment_end_date >= DATE '{as_of}'
),
{prefix}period AS (
    SELECT * FROM prepared WHERE fill_date BETWEEN DATE '{start}' AND DATE '{end}'
),
{prefix}joined AS (
    SELECT a.card_id, a.first_name, a.last_name, p.claim_number, p.fill_date, p.ndc_11,
           p.days_supply, p.allowed_amount, p.ndc_9, l.generic_name
    FROM {prefix}active a
    JOIN {prefix}period p ON a.card_id = p.card_id
    LEFT JOIN lookup l ON p.ndc_9 = l.ndc_9
),
{prefix}totals AS (
    SELECT card_id, first_name, last_name, generic_name,
           CAST(sum(allowed_amount) AS DECIMAL(38,4)) AS allowed_amount,
           CAST(sum(days_supply) AS BIGINT) AS days_supply
    FROM {prefix}joined WHERE generic_name IS NOT NULL
    GROUP BY card_id, first_name, last_name, generic_name
)"""


def summary_ctes(
    as_of: str = "2020-07-01",
    start: str = "2020-01-01",
    end: str = "2020-06-30",
    prepared: str = PREPARED_CTE,
) -> str:
    """Prepared claims, enrollment, dictionary, and the summary's ``joined``
    rows and ``totals`` for one as-of date and fill period."""
    return f"""{prepared},
{ENROLLMENT_CTE},
{LOOKUP_CTE},
{period_ctes(as_of, start, end)}"""
