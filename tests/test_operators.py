"""Operator semantics on small rows built here, including odd rows.

All names, ids and amounts below are made up for the tests.
"""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rxledger.functions import columns as C
from rxledger.operators import claims as claim_ops
from rxledger.operators import drugs as drug_ops
from rxledger.operators import members as member_ops
from rxledger.operators import summary as summary_ops
from rxledger.sources import drug_lookup

D = dt.date
CLAIM = "card_id string, claim_number string, fill_date date, ndc_11 string, claim_status string, days_supply int, allowed_amount decimal(18,4)"


def claims(spark, rows):
    return spark.createDataFrame(rows, CLAIM)


def test_prepare_claims_nets_reversals_in_any_order(spark):
    a, b = D(2020, 3, 1), D(2020, 3, 2)
    rows = [
        ("001", "c1", a, "12345678901", "REVERSAL", -30, Decimal("-5.0000")),  # reversal first
        ("001", "c1", a, "12345678901", "paid", 30, Decimal("5.0000")),
        ("001", "c2", a, "12345678901", "REVERSAL", -10, Decimal("-2.0000")),  # orphan
        ("001", "c3", b, "11111111101", "PAID", 30, Decimal("9.0000")),  # partial reversal
        ("001", "c3", b, "11111111101", "REVERSAL", -1, Decimal("-12.0000")),
        ("002", "c4", b, "22222222201", "PAID", 7, Decimal("1.0000")),  # one claim, two NDCs
        ("002", "c4", b, "22222222202", "PAID", 7, Decimal("1.0000")),
        ("002", "c4", b, "22222222202", "REVERSAL", -7, Decimal("-1.0000")),
        ("003", "c5", b, "33333333301", "PAID", 5, Decimal("1.0000")),  # sent twice: counted twice
        ("003", "c5", b, "33333333301", "PAID", 5, Decimal("1.0000")),
        ("004", "c6", b, "44444444401", "denied", 5, Decimal("1.0000")),
        ("004", "c7", b, "44444444401", None, 5, Decimal("1.0000")),
        ("004", "c8", b, "44444444401", "DENIED ", 5, Decimal("1.0000")),  # padded: stays
        ("005", "c9", b, "555555555", "PAID", 3, None),  # 9 characters: 7-character code
    ]
    out = {r["claim_number"] + r["ndc_11"]: r for r in claim_ops.prepare_claims(claims(spark, rows)).collect()}
    assert set(out) == {"c311111111101", "c422222222201", "c533333333301", "c844444444401", "c9555555555"}
    assert out["c311111111101"]["days_supply"] == 29
    assert out["c311111111101"]["allowed_amount"] == Decimal("-3.0000")
    assert out["c311111111101"]["claim_status"] == "PAID"
    assert out["c533333333301"]["days_supply"] == 10
    assert out["c844444444401"]["claim_status"] == "DENIED "
    assert out["c9555555555"]["ndc_9"] == "5555555"
    assert out["c9555555555"]["allowed_amount"] is None


def test_netting_by_known_statuses_equals_netting_by_text(spark):
    texts = ["REVERSAL", "paid", "Paid", "pending", "DENIED ", "ÜBER", "", None]
    rows = [(f"{i % 3}", f"c{i % 5}", None, "1", texts[i * 3 % 8], i, Decimal(i)) for i in range(60)]
    rows.append(("9", "without a status", None, "1", None, 1, None))
    given = claims(spark, rows)
    statuses = claim_ops.live_statuses(given)
    assert statuses == sorted({text.upper() for *_, text, _, _ in rows if text is not None})
    assert claim_ops.live_statuses(given, most=len(statuses) - 1) is None
    by_text = claim_ops.net_reversals(given).collect()
    assert sorted(map(str, claim_ops.net_reversals(given, statuses=statuses).collect())) == sorted(map(str, by_text))


def test_product_code_drops_two_characters(spark):
    df = spark.createDataFrame([("12345678901",), (" ",), ("12",), ("123",), (None,)], "ndc_11 string")
    got = [r[0] for r in df.select(C.product_code("ndc_11")).collect()]
    assert got == ["123456789", "", "", "1", None]


def test_card_id_normalisation(spark):
    df = spark.createDataFrame([("id007",), ("1ID2id",), ("IIDD",), ("Id00000000001",)], "card_id string")
    assert [r[0] for r in df.select(C.normalize_card_id("card_id")).collect()] == ["007", "12", "ID", "00000000001"]


def test_enrollment_bounds(spark):
    day = D(2020, 7, 1)
    rows = [
        ("a", D(2020, 7, 1), D(2020, 12, 31)),  # starts on the day: out
        ("b", D(2019, 1, 1), D(2020, 7, 1)),  # ends on the day: in
        ("c", D(2019, 1, 1), None),  # open-ended: out
        ("d", D(2020, 6, 30), D(2020, 6, 30)),  # ended the day before: out
        ("e", None, D(2021, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "card_id string, enrollment_start_date date, enrollment_end_date date")
    assert [r[0] for r in member_ops.enrolled_as_of(df, day).collect()] == ["b"]


def test_fill_period_bounds(spark):
    rows = [("x", "1", d, "1", "PAID", 1, None) for d in (D(2019, 12, 31), D(2020, 1, 1), D(2020, 6, 30), D(2020, 7, 1), None)]
    got = claim_ops.in_period(claims(spark, rows), D(2020, 1, 1), D(2020, 6, 30)).select("fill_date").collect()
    assert sorted(r[0] for r in got) == [D(2020, 1, 1), D(2020, 6, 30)]


def _lookup_files(spark, bodies):
    return spark.createDataFrame(bodies, "file_name string, body string")


def test_lookup_last_key_wins_and_files_order(spark):
    files = _lookup_files(
        spark,
        [
            ("a.json", '{"K1": {"id": "111111111", "genericName": "old"}, "K1": {"id": "111111111", "genericName": "new"},'
             '\n "12345-6789": {"id": "123456789", "genericName": "Mixed Case  "}}'),
            ("b.json", '{"K2": {"id": "222222222", "genericName": "from b", "labelerName": "L"}}'),
            ("c.json", '{"K2": {"id": "222222223", "genericName": "from c"}}'),
        ],
    )
    got = {r["lookup_key"]: (r["ndc_9"], r["generic_name"]) for r in drug_lookup.prepare_drug_lookup(files).collect()}
    assert got == {
        "K1": ("111111111", "new"),
        "12345-6789": ("123456789", "Mixed Case  "),
        "K2": ("222222223", "from c"),
    }


@pytest.mark.parametrize(
    "body",
    [
        '{"K1": {"id": "111111111", "genericName": "x"',  # cut short
        '[{"id": "1"}]',  # not an object
        '{"K1": {"genericName": "x"}}',  # no id
        '{"K1": {"id": 111111111, "genericName": "x"}}',  # id not a string
        '{"K1": {"id": "111111111", "genericName": null}}',
    ],
)
def test_lookup_rejects_bad_files(spark, body):
    with pytest.raises(Exception):
        drug_lookup.prepare_drug_lookup(_lookup_files(spark, [("bad.json", body)])).collect()


def test_two_active_spans_double_the_totals(spark):
    named = spark.createDataFrame(
        [("001", "aspirin", Decimal("2.5000"), 10), ("001", "aspirin", None, 5), ("002", "zinc", None, 3)],
        "card_id string, generic_name string, allowed_amount decimal(28,4), days_supply bigint",
    )
    spans = spark.createDataFrame(
        [("001", None, "Reed", 2), ("002", "Ana", "Ng", 1)], "card_id string, first_name string, last_name string, spans bigint"
    )
    totals = summary_ops.patient_drug_totals(summary_ops.card_drug_totals(named), spans)
    got = {r["card_id"]: (r["allowed_amount"], r["days_supply"]) for r in totals.collect()}
    assert got == {"001": (Decimal("5.0000"), 30), "002": (None, 3)}


def test_left_join_keeps_unknown_codes(spark):
    rows = claims(spark, [("001", "c1", D(2020, 2, 1), " ", "PAID", 3, None)]).transform(claim_ops.with_product_code)
    lookup = spark.createDataFrame([("K", "123456789", "x")], "lookup_key string, ndc_9 string, generic_name string")
    joined = drug_ops.attach_generic_names(rows, lookup)
    r = joined.first()
    assert r["ndc_9"] == "" and r["generic_name"] is None


def test_legacy_amounts(spark):
    rows = claims(spark, [("1", "c", D(2020, 2, 1), "1", "PAID", 1, Decimal(a)) for a in ("9.9999", "10.0000", "-10.0000")])
    got = [r[0] for r in claim_ops.legacy_amounts(rows).select("allowed_amount").collect()]
    assert got == [Decimal("9.9999"), None, None]


def test_analysis_errors_surface(spark):
    with pytest.raises(AnalysisException):
        spark.createDataFrame([(1,)], "x int").select(F.col("missing")).collect()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    from rxledger.operators.skew import hot_keys, salted_join
    from tests.compare import assert_same_rows, spark_rows

    # Made-up rows: key "hot" holds most of the large side; NULL keys never match.
    large = spark.createDataFrame(
        [("hot", i, f"c{i}") for i in range(3000)] + [("k1", 1, "a"), ("k2", 2, "b"), (None, 3, "n"), ("none", 4, "x")],
        "card_id string, n int, claim string",
    )
    small = spark.createDataFrame(
        [("hot", "Ana"), ("hot", "ANA"), ("k1", "Bo"), ("k2", None), (None, "Nu")], "card_id string, first_name string"
    )
    assert hot_keys(large, "card_id", 8) == ["hot"]
    got = salted_join(large, small, "card_id", spread_by=["claim"], salts=7, how=how)
    assert_same_rows(spark_rows(got), spark_rows(large.join(small, "card_id", how)))


@pytest.mark.parametrize(
    "body",
    [
        '{"1": {"id": "a", "genericName": "b"}} {"2": {"id": "c", "genericName": "d"}}',
        '{"1": {"id": "a", "genericName": "b"}}}',
        '{"1": {"id": "a", "genericName": "b"}} end',
        "{'1': {'id': 'a', 'genericName': 'b'}}",
        '{"1": "{\\"id\\": \\"a\\", \\"genericName\\": \\"b\\"}"}',
        '{"1": {"genericName": "b"}}',
    ],
)
def test_bad_dictionary_files_fail_even_a_count(spark, body):
    with pytest.raises(Exception, match="drug dictionary"):
        drug_lookup.prepare_drug_lookup(_lookup_files(spark, [("bad.json", body)])).count()


def test_components_of_a_long_chain_a_star_and_a_ring(spark):
    from rxledger.operators.graph import connected_components

    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    ring = [(300, 305), (305, 301), (301, 304), (304, 300), (300, 300)]
    links = spark.createDataFrame(chain + star + ring, "a long, b long")
    got = {r["a"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    want = dict.fromkeys(range(100, 141), 100) | dict.fromkeys([7, *range(200, 230)], 7)
    assert got == want | dict.fromkeys((300, 301, 304, 305), 300)
    assert connected_components(links.where("a = b"), "a", "b").count() == 0
