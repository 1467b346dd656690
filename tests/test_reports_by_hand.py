"""Reports on one small set of tables, with expected rows worked out by hand.

All members, claims, pharmacies and drug names are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from rxledger import schemas
from rxledger.plans import claim_review, comparison, summary, therapies

D = dt.date
U1, U2, U3 = D(2020, 3, 2), D(2020, 3, 9), D(2020, 3, 16)
ALPHA, BETA, UNKNOWN = "11111111101", "22222222201", "99999999901"

CLAIMS = [
    (U1, "001", "c1", D(2020, 1, 1), ALPHA, "PAID", 30, "30", "P1"),
    (U1, "001", "c2", D(2020, 1, 31), ALPHA, "Paid", 10, "10", "P1"),  # starts as the first runs out
    (U3, "001", "c3", D(2020, 4, 1), ALPHA, "PAID", 30, "30", "P1"),
    (U1, "002", "c4", D(2020, 1, 10), BETA, "PAID", 20, "8", "P2"),
    (U2, "002", "c4", D(2020, 1, 10), BETA, "REVERSAL", -20, "-8", "P9"),  # in full, another pharmacy named
    (U1, "002", "c5", D(2020, 1, 12), BETA, "PAID", 20, "8", "P2"),
    (U3, "002", "c5", D(2020, 1, 12), BETA, "reversal", -5, "-2", "P2"),  # in part
    (U2, "003", "c6", D(2020, 2, 1), BETA, "REVERSAL", -7, "-1", "P2"),  # reverses nothing
    (U2, "003", "c7", D(2020, 2, 2), UNKNOWN, "PAID", 5, "5", "P2"),
    (U2, "003", "c8", D(2020, 2, 3), None, "denied", 5, "1", "P2"),
]
SPANS = [
    (D(1970, 1, 1), "ID001", D(2020, 12, 31), D(2019, 6, 1), "Ana", "F", "Reed"),
    (D(1980, 1, 1), "002", D(2020, 6, 30), D(2019, 6, 1), "Bo", "M", "Ng"),
    (D(1970, 1, 1), "id003", D(2020, 12, 31), D(2020, 2, 1), "ana ", "F", "REED"),  # the person of 001
    (D(1981, 1, 1), "004", None, D(2020, 1, 1), "Cy", "U", "Oh"),
    (D(1982, 1, 1), "005", D(2020, 2, 1), D(2020, 3, 1), "Di", "F", "Lu"),
    (D(1982, 1, 1), "005", D(2020, 2, 1), D(2020, 3, 1), "Di", "F", "Lu"),
    (D(1983, 1, 1), "006", D(2019, 6, 30), D(2019, 1, 1), "Ed", "M", "Fox"),
    (D(1983, 1, 1), "006", D(2019, 12, 31), D(2019, 6, 30), "Ed", "M", "Fox"),
]
DICTIONARY = {
    "111111111": {"id": "111111111", "genericName": "alpha"},
    "222222222": {"id": "222222222", "genericName": "beta"},
    "333333333": {"id": "333333333", "genericName": "alpha"},
}


def write_tables(spark, claims, spans=SPANS):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ("uploadDate", "card_id", "claim_number", "fill_date", "ndc_11", "claim_status", "days_supply", "allowed_amount", "pharmacy_npi")
    rows = []
    for claim in claims:
        values = dict(zip(names, claim, strict=True))
        values["allowed_amount"] = Decimal(values["allowed_amount"])
        rows.append(tuple(values.get(n) for n, _ in schemas.CLAIM_COLUMNS))
    tables = {
        "rx_claim_rows": (rows, schemas.CLAIMS_SCHEMA),
        "refill_claim_rows": (rows, schemas.CLAIMS_SCHEMA),
        "member_spans": (spans, schemas.ENROLLMENT_SCHEMA),
        "ndc_lookup_files": ([("ndc9_lookup_001.json", json.dumps(DICTIONARY))], schemas.LOOKUP_FILES_SCHEMA),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def small_tables(spark):
    return write_tables(spark, CLAIMS)


def _claim(number):
    return next((c[1], c[2], c[3], c[4]) for c in CLAIMS if c[2] == number)


JAN, FEB, APR = D(2020, 1, 1), D(2020, 2, 1), D(2020, 4, 1)
DOCUMENT = '{"first_name":"Ana","last_name":"Reed","med_summary":{"alpha":{"allowed_amount":70.0000,"days_supply":70}}}'
AS_OF_001 = [D(2019, 10, 1), JAN, APR, D(2020, 7, 1), D(2020, 10, 1)]


def test_amount_outliers_exceed_ten_times_the_lower_median(spark):
    units = {"a": "10", "b": "20", "c": "201", "d": "200"}  # 10 days each: 1, 2, 20.1 and 20 a day, lower median 2
    tables = write_tables(spark, [(U1, "001", n, JAN, ALPHA, "PAID", 10, amount, "P1") for n, amount in units.items()])
    found = comparison.amount_outlier_claims(spark, tables).collect()
    assert [(r["claim_number"], r["unit_amount"], r["median_unit"]) for r in found] == [("c", 20.1, 2.0)]


def paid(card, number, day, days, amount="1", code=ALPHA, uploaded=U1):
    return uploaded, card, number, day, code, "PAID", days, amount, "P1"


def test_persistence_allows_for_therapies_that_go_on(spark):
    tables = write_tables(
        spark,
        [
            paid("1", "a", JAN, 10),  # stops after 10 days
            paid("2", "b", JAN, 20),  # stops after 20 days
            paid("3", "c", D(2020, 3, 1), 30),
            paid("3", "d", D(2020, 3, 10), 5),  # the last fill date: seen for 9 days
            paid("4", "e", JAN, 60),  # ran out on March 1, less than 30 days before: open after 60 days
        ],
    )
    got = [tuple(r) for r in therapies.therapy_persistence_curve(spark, tables).orderBy("day").collect()]
    assert got == [("alpha", 10, 3, 1, pytest.approx(2 / 3)), ("alpha", 20, 2, 1, pytest.approx(1 / 3))]


def test_medications_at_the_same_time(spark):
    spans = [(JAN, "001", D(2020, 12, 31), D(2019, 6, 1), "Ana", "F", "Reed")] * 2
    claims = [
        paid("001", "a", D(2019, 12, 30), 99),  # before the period
        paid("001", "b", D(2020, 2, 1), 10),
        paid("001", "c", D(2020, 2, 5), 10, code="33333333301"),  # alpha again
        paid("001", "d", D(2020, 2, 14), 3, code=BETA),
        paid("001", "e", D(2020, 6, 30), 90, code=BETA),
    ]
    got = therapies.concurrent_medications(spark, write_tables(spark, claims, spans), many=2).collect()
    assert [tuple(r) for r in got] == [("001", "Ana", "Reed", 2, D(2020, 2, 14), 1)]


def test_what_follows_a_denied_claim(spark):
    denied = [(U1, card, f"x{card}", D(2020, 1, 10), ALPHA, "Denied", 30, "1", "P1") for card in "12345"]
    later = [
        paid("1", "a", D(2020, 1, 12), 30, code="33333333301"),
        paid("1", "b", D(2020, 1, 14), 30),
        paid("2", "c", D(2020, 1, 24), 30, code="33333333301"),
        paid("3", "d", D(2020, 1, 25), 30),  # a day late
        paid("4", "e", D(2020, 1, 11), 30),
        (U2, "4", "e", D(2020, 1, 11), ALPHA, "REVERSAL", -30, "-1", "P1"),
        paid("5", "x5", D(2020, 1, 10), 30),  # the same claim, paid after all
    ]
    got = therapies.denied_claim_followups(spark, write_tables(spark, denied * 2 + later)).orderBy("card_id").collect()
    assert [(r.card_id, r.outcome, r.days_waited) for r in got] == [("1", "same_product", 4), ("2", "same_drug", 14), ("3", "not_filled", None), ("4", "not_filled", None)]


def test_claims_without_cover(spark):
    claims = [
        paid("003", "a", FEB, 1),  # the day on which cover starts isn't covered
        paid("004", "b", FEB, 1),
        paid("005", "c", FEB, 1),
        paid("006", "d", D(2020, 1, 10), 1),
        paid("006", "e", D(2019, 12, 31), 1),
        paid("009", "f", FEB, 1),
    ]
    got = claim_review.claims_outside_coverage(spark, write_tables(spark, claims)).collect()
    assert {(r.claim_number, r.reason, r.days_off) for r in got} == {
        ("a", "not_covered", 1),
        ("b", "open_span", None),
        ("c", "not_covered", None),
        ("d", "not_covered", 10),
        ("f", "unknown_card", None),
    }


def test_top_amounts_tie_and_namesakes_stay_apart(spark):
    spans = [(JAN, card, D(2020, 12, 31), D(2019, 6, 1), "Ana", "F", "Reed") for card in ("ID1", "2")]
    claims = [paid("1", "a", FEB, 5, "9"), paid("2", "b", FEB, 5, "9"), paid("2", "c", FEB, 5, "4", code=BETA)]
    tables = write_tables(spark, claims, spans)
    top = summary.top_patient_drug_amount(spark, tables).collect()
    assert {(r.card_id, r.generic_name, int(r.allowed_amount)) for r in top} == {("1", "alpha", 9), ("2", "alpha", 9)}
    assert {(r.card_id, r.generic_names) for r in summary.patient_generic_count(spark, tables).collect()} == {("1", 1), ("2", 2)}


def test_export_names_nobody(spark, small_tables):
    export = claim_review.deidentified_claims_export
    first, again, other = ([tuple(r) for r in export(spark, small_tables, s).orderBy("ndc_9", "fill_day").collect()] for s in ("one", "one", "two"))
    assert first == again and [r[1:] for r in first] == [r[1:] for r in other]
    assert not {r[0] for r in first} & {r[0] for r in other}
    assert [(r[1], r[2], r[3]) for r in first] == [(0, "111111111", 30), (30, "111111111", 10), (91, "111111111", 30), (0, "222222222", 15), (0, "999999999", 5)]
    assert len({r[0] for r in first}) == 3 and len({r[0] for r in first[:3]}) == 1
    plan = export(spark, small_tables, "a-secret-made-up-for-the-test")._jdf.queryExecution().toString()
    assert "a-secret" not in plan
