"""Properties of the claim preparation and the summary, on generated rows and
on the sf0.01 tables. Generated rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxledger.operators import claims as claim_ops
from rxledger.plans import steps, summary
from tests.compare import assert_same_rows, spark_rows

CLAIM = "card_id string, claim_number string, fill_date date, ndc_11 string, claim_status string, days_supply int, allowed_amount decimal(18,4)"

statuses = st.sampled_from(["PAID", "paid", "REVERSAL", "DENIED", "denied", "DENIED ", "PENDING", None])
rows = st.lists(
    st.tuples(
        st.sampled_from(["001", "002", "003 "]),
        st.sampled_from(["c1", "c2", "c3"]),
        st.sampled_from([dt.date(2020, 1, 1), dt.date(2020, 2, 1), None]),
        st.sampled_from(["11111111101", "11111111102", " ", None]),
        statuses,
        st.integers(-40, 90),
        st.one_of(st.none(), st.decimals(min_value=-50, max_value=500, places=2).map(lambda d: Decimal(d))),
    ),
    max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=rows, extra_days=st.integers(1, 60))
def test_denials_and_full_reversals_change_nothing(spark, rows, extra_days):
    base = spark_rows(claim_ops.prepare_claims(spark.createDataFrame(rows, CLAIM)))
    more = rows + [
        ("009", "new", dt.date(2020, 3, 1), "99999999901", "DENIED", extra_days, Decimal("1.00")),
        ("009", "pair", dt.date(2020, 3, 1), "99999999901", "PAID", extra_days, Decimal("3.00")),
        ("009", "pair", dt.date(2020, 3, 1), "99999999901", "REVERSAL", -extra_days, Decimal("-3.00")),
    ]
    assert_same_rows(spark_rows(claim_ops.prepare_claims(spark.createDataFrame(more, CLAIM))), base)
    shuffled = list(reversed(rows))
    assert_same_rows(spark_rows(claim_ops.prepare_claims(spark.createDataFrame(shuffled, CLAIM).repartition(3))), base)


def test_matched_and_unmatched_rows_make_up_the_joined_rows(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    joined = steps.attach_generic_names(spark, tables_dir)
    both = steps.matched_claims(spark, tables_dir).unionByName(steps.unmatched_claims(spark, tables_dir))
    assert_same_rows(spark_rows(both), spark_rows(joined))


def test_summary_days_equal_matched_days(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    matched = steps.matched_claims(spark, tables_dir).agg(F.sum("days_supply")).first()[0]
    totals = summary.patient_drug_totals(spark, tables_dir).agg(F.sum("days_supply")).first()[0]
    in_maps = (
        summary.patient_medication_summary(spark, tables_dir)
        .select(F.explode(F.map_values("med_summary")).alias("v"))
        .agg(F.sum("v.days_supply"))
        .first()[0]
    )
    assert matched == totals == in_maps
