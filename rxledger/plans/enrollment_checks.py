"""Enrollment reports: coverage over time, span anomalies, identity conflicts,
and how claims and enrollment fail to meet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions import columns as C
from rxledger.operators import members as member_ops
from rxledger.operators.graph import min_label_components
from rxledger.operators.members import ENROLLMENT_COLUMNS
from rxledger.plans import inputs
from rxledger.plans import sql_common as sql
from rxledger.plans.inputs import AS_OF, PERIOD_END, PERIOD_START
from rxledger.schemas import TOTAL_AMOUNT

# The month starts swept by the coverage report: the claims' fill period.
SWEEP_FIRST = dt.date(2019, 10, 1)
SWEEP_LAST = dt.date(2020, 12, 1)


def enrollment_by_month(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = SWEEP_FIRST,
    last: dt.date = SWEEP_LAST,
) -> DataFrame:
    """Active span rows and members on the first day of each month from first
    to last, with the summary's as-of rule (start < day <= end).

    Each span is expanded to the month starts it covers, clipped to the
    sweep, so the work is linear in the spans; no span-by-date product is
    formed. Months without any active span appear with zero counts.
    """
    spans = inputs.enrollment(spark, tables_dir)
    lo = F.greatest(F.add_months(F.trunc("enrollment_start_date", "month"), 1), F.lit(first))
    hi = F.least(F.trunc("enrollment_end_date", "month"), F.lit(last))
    bounded = F.col("enrollment_start_date").isNotNull() & F.col("enrollment_end_date").isNotNull()
    covered = spans.where(bounded & (lo <= hi)).select(
        "card_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    )
    counts = covered.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("enrolled_rows"), F.countDistinct("card_id").alias("enrolled_members")
    )
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    )
    return months.join(counts, "as_of", "left").select(
        "as_of",
        F.coalesce("enrolled_rows", F.lit(0)).alias("enrolled_rows"),
        F.coalesce("enrolled_members", F.lit(0)).alias("enrolled_members"),
    )


def enrollment_span_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans that are open-ended, inverted, repeated, or overlapping another
    span of the same member.

    Identical rows are first counted per distinct row (a partially aggregated
    ``groupBy``, so a row repeated very many times costs one row afterwards),
    and every flag is taken from those groups. Overlaps are found with a
    sweep over each member's distinct valid spans ordered by (start, end): a
    span overlaps another when an earlier one ends on or after its start, or
    the next one starts on or before its end. This is linear per member
    instead of comparing all pairs of spans.
    """
    spans = inputs.enrollment(spark, tables_dir)
    start, end = F.col("enrollment_start_date"), F.col("enrollment_end_date")
    key = ["card_id", "enrollment_start_date", "enrollment_end_date"]

    rows = spans.groupBy(*ENROLLMENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    repeats = F.col("copies")
    simple = rows.select(
        *key,
        F.array_compact(
            F.array(
                F.when(end.isNull(), F.lit("open_end")),
                F.when(end < start, F.lit("end_before_start")),
                F.when(repeats > 1, F.lit("repeated_row")),
            )
        ).alias("found"),
    ).select(*key, F.explode("found").alias("anomaly"))

    valid = rows.where(start.isNotNull() & end.isNotNull() & (end >= start)).select(*key).distinct()
    by_start = Window.partitionBy("card_id").orderBy("enrollment_start_date", "enrollment_end_date")
    earlier_end = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(start).over(by_start)
    overlaps = (
        valid.select(*key, earlier_end.alias("earlier_end"), next_start.alias("next_start"))
        .where((F.col("earlier_end") >= start) | (F.col("next_start") <= end))
        .select(*key, F.lit("overlap").alias("anomaly"))
    )
    return simple.unionByName(overlaps).distinct()


def card_name_conflicts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Card ids carried under two or more (first_name, last_name) pairs, with
    the number of pairs among spans active on as_of."""
    spans = inputs.enrollment(spark, tables_dir)
    name = F.struct("first_name", "last_name")
    return (
        spans.groupBy("card_id")
        .agg(
            F.countDistinct(name).alias("names"),
            F.countDistinct(F.when(C.active_on(as_of), name)).alias("active_names"),
        )
        .where(F.col("names") >= 2)
    )


def _period_cards(spark, tables_dir, start, end) -> DataFrame:
    """Prepared period claims per card id: claims, supply and money."""
    return (
        inputs.period_claims(spark, tables_dir, start, end)
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("days_supply").alias("days_supply"),
            F.sum("allowed_amount").cast(TOTAL_AMOUNT).alias("allowed_amount"),
        )
    )


def inflated_member_claims(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Members whose claims the summary counts several times because they hold
    two or more active span rows: spans, claims and the joined rows."""
    cards = member_ops.active_card_spans(inputs.enrollment(spark, tables_dir), as_of).where(F.col("spans") >= 2)
    claims = _period_cards(spark, tables_dir, start, end).select("card_id", "claims")
    return cards.join(claims, "card_id").select(
        "card_id",
        F.col("spans").alias("active_spans"),
        "claims",
        (F.col("spans") * F.col("claims")).alias("joined_rows"),
    )


def enrolled_members_without_claims(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Card ids active on as_of with no prepared claim in the fill period."""
    cards = member_ops.active_card_spans(inputs.enrollment(spark, tables_dir), as_of).select("card_id")
    claimed = _period_cards(spark, tables_dir, start, end).select("card_id")
    return cards.join(claimed, "card_id", "left_anti")


def unenrolled_claim_cards(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = AS_OF,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Card ids with prepared claims in the period but no span active on as_of,
    with their claims, supply and money. Claims are aggregated per card before
    the anti join, so a hot card id is one row by then."""
    cards = member_ops.active_card_spans(inputs.enrollment(spark, tables_dir), as_of).select("card_id")
    return _period_cards(spark, tables_dir, start, end).join(cards, "card_id", "left_anti")


def _clean_name(c: str):
    return F.regexp_replace(F.lower(F.col(c)), r"^\s+|\s+$", "")


def member_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card ids that likely belong to one person: ids linked by a span with the
    same person key (first and last name lower-cased and trimmed, plus birth
    date), transitively. One row per card id in a cluster of two or more:
    cluster_id is the smallest card id of the cluster.

    The components are found by min-label propagation over (card id, person
    key) links, so no pairs of card ids are ever formed."""
    spans = inputs.enrollment(spark, tables_dir)
    person = F.struct(
        _clean_name("first_name").alias("f"), _clean_name("last_name").alias("l"), F.col("birth_date").alias("b")
    )
    edges = spans.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("birth_date").isNotNull()
    ).select("card_id", person.alias("person"))
    components = min_label_components(edges, "card_id", "person")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        components.join(sizes.where(F.col("cluster_size") >= 2), "component")
        .select("card_id", F.col("component").alias("cluster_id"), "cluster_size")
    )


# Reference SQL (DuckDB) stating the result of each report above.
ENROLLMENT_BY_MONTH_SQL = f"""WITH {sql.ENROLLMENT_CTE},
months AS (
    SELECT CAST(d AS DATE) AS as_of
    FROM range(DATE '2019-10-01', DATE '2020-12-02', INTERVAL 1 MONTH) t(d)
)
SELECT m.as_of, count(e.card_id) AS enrolled_rows, count(DISTINCT e.card_id) AS enrolled_members
FROM months m LEFT JOIN enrollment e
  ON e.enrollment_start_date < m.as_of AND e.enrollment_end_date >= m.as_of
GROUP BY m.as_of"""

ENROLLMENT_SPAN_ANOMALIES_SQL = f"""WITH {sql.ENROLLMENT_CTE},
flagged AS (
    SELECT card_id, enrollment_start_date, enrollment_end_date, 'open_end' AS anomaly
    FROM enrollment WHERE enrollment_end_date IS NULL
    UNION ALL
    SELECT card_id, enrollment_start_date, enrollment_end_date, 'end_before_start'
    FROM enrollment WHERE enrollment_end_date < enrollment_start_date
    UNION ALL
    SELECT card_id, enrollment_start_date, enrollment_end_date, 'repeated_row' FROM (
        SELECT *, count(*) OVER (PARTITION BY birth_date, card_id, enrollment_end_date,
               enrollment_start_date, first_name, gender, last_name) AS n FROM enrollment
    ) WHERE n > 1
    UNION ALL
    SELECT a.card_id, a.enrollment_start_date, a.enrollment_end_date, 'overlap'
    FROM enrollment a JOIN enrollment b
      ON a.card_id = b.card_id
     AND NOT (a.enrollment_start_date = b.enrollment_start_date
              AND a.enrollment_end_date = b.enrollment_end_date)
     AND a.enrollment_start_date <= b.enrollment_end_date
     AND b.enrollment_start_date <= a.enrollment_end_date
    WHERE a.enrollment_end_date >= a.enrollment_start_date
      AND b.enrollment_end_date >= b.enrollment_start_date
)
SELECT DISTINCT * FROM flagged"""

CARD_NAME_CONFLICTS_SQL = f"""WITH {sql.ENROLLMENT_CTE}
SELECT card_id, count(DISTINCT (first_name, last_name)) AS names,
       count(DISTINCT (first_name, last_name)) FILTER (
           WHERE enrollment_start_date < DATE '2020-07-01' AND enrollment_end_date >= DATE '2020-07-01'
       ) AS active_names
FROM enrollment GROUP BY card_id
HAVING count(DISTINCT (first_name, last_name)) >= 2"""

_ACTIVE_AND_PERIOD = f"""{sql.PREPARED_CTE},
{sql.ENROLLMENT_CTE},
active AS (
    SELECT card_id, count(*) AS spans FROM enrollment
    WHERE enrollment_start_date < DATE '2020-07-01' AND enrollment_end_date >= DATE '2020-07-01'
    GROUP BY card_id
),
period AS (
    SELECT card_id, count(*) AS claims, CAST(sum(days_supply) AS BIGINT) AS days_supply,
           CAST(sum(allowed_amount) AS DECIMAL(38,4)) AS allowed_amount
    FROM prepared WHERE fill_date BETWEEN DATE '2020-01-01' AND DATE '2020-06-30'
    GROUP BY card_id
)"""

INFLATED_MEMBER_CLAIMS_SQL = f"""WITH {_ACTIVE_AND_PERIOD}
SELECT a.card_id, a.spans AS active_spans, p.claims, a.spans * p.claims AS joined_rows
FROM active a JOIN period p ON a.card_id = p.card_id WHERE a.spans >= 2"""

ENROLLED_MEMBERS_WITHOUT_CLAIMS_SQL = f"""WITH {_ACTIVE_AND_PERIOD}
SELECT card_id FROM active WHERE card_id NOT IN (SELECT card_id FROM period)"""

UNENROLLED_CLAIM_CARDS_SQL = f"""WITH {_ACTIVE_AND_PERIOD}
SELECT * FROM period WHERE card_id NOT IN (SELECT card_id FROM active)"""

MEMBER_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE {sql.ENROLLMENT_CTE},
edges AS (
    SELECT DISTINCT card_id,
           regexp_replace(lower(first_name), '^\\s+|\\s+$', '', 'g') AS f,
           regexp_replace(lower(last_name), '^\\s+|\\s+$', '', 'g') AS l,
           birth_date AS b
    FROM enrollment
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
),
links AS (SELECT DISTINCT x.card_id AS c1, y.card_id AS c2 FROM edges x JOIN edges y USING (f, l, b)),
reach(c, r) AS (
    SELECT c1, c2 FROM links
    UNION
    SELECT reach.c, links.c2 FROM reach JOIN links ON reach.r = links.c1
)
SELECT c AS card_id, min(r) AS cluster_id, count(DISTINCT r) AS cluster_size
FROM reach GROUP BY c HAVING count(DISTINCT r) >= 2"""
