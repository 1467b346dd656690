"""Streaming jobs on small extracts built here: results equal the batch jobs
or a brute-force computation, and rerunning adds nothing. All values are made
up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from rxledger import schemas
from rxledger.streaming import ingest, jobs

D = dt.date
KEY = ("card_id", "claim_number", "fill_date", "ndc_11")


def _row(upload, card, claim, fill, ndc, status, days, amount):
    values = {n: None for n, _ in schemas.CLAIM_COLUMNS}
    values.update(
        uploadDate=upload, card_id=card, claim_number=claim, fill_date=fill, ndc_11=ndc,
        claim_status=status, days_supply=days, allowed_amount=None if amount is None else Decimal(amount),
        claim_line_number=1, medication_name="X", paid_date=fill,
    )
    return tuple(values[n] for n, _ in schemas.CLAIM_COLUMNS)


E1, E2, E3 = D(2020, 3, 2), D(2020, 3, 9), D(2020, 3, 16)
ROWS = [
    _row(E1, "001", "c1", D(2020, 2, 20), "11111111101", "PAID", 30, "5.00"),
    _row(E1, "001", "c2", D(2020, 2, 21), "11111111101", "PAID", 10, "2.00"),
    _row(E1, "002", "c3", D(2020, 3, 1), "22222222201", "Paid", 7, None),
    _row(E1, "005", "c7", D(2020, 2, 1), "11111111102", "PAID", 14, "3.00"),  # never changes again
    _row(E2, "001", "c1", D(2020, 2, 20), "11111111101", "REVERSAL", -30, "-5.00"),  # late full reversal
    _row(E2, "002", "c3", D(2020, 3, 1), "22222222201", "REVERSAL", -2, "-1.00"),  # partial
    _row(E2, "003", "c4", D(2019, 12, 1), "33333333301", "PAID", 5, "1.00"),  # more than 30 days late
    _row(E2, "003", "c5", None, "33333333301", "PAID", 5, "1.00"),
    _row(E3, "001", "c1", D(2020, 2, 20), "11111111101", "PAID", 30, "5.00"),  # paid again
    _row(E3, "004", "c6", D(2020, 3, 10), None, "DENIED", 5, "1.00"),
    _row(E3, "002", "c3", D(2020, 3, 1), "22222222201", "REVERSAL", -5, "-1.00"),  # now at zero
]


def _claims(spark, *uploads):
    df = spark.createDataFrame(ROWS, schemas.CLAIMS_SCHEMA)
    return df.where(df.uploadDate.isin(*uploads)) if uploads else df


def _live(rows):
    idx = {n: i for i, (n, _) in enumerate(schemas.CLAIM_COLUMNS)}
    for r in rows:
        status = r[idx["claim_status"]]
        if status is not None and status.upper() != "DENIED":
            yield {n: r[i] for n, i in idx.items()}


def test_lines_are_numbered_across_the_parts_of_a_file(spark, scratch):
    # Made-up files: an empty last line, none, and one that Spark reads in several parts.
    texts = {"a": "h\na\n\n", "b": "h\na", "c": "".join(f"line {i}\n" for i in range(1, 3001))}
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name, text in texts.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as f:
            f.write(text)
    got = []
    part_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = ingest.extract_file_stream(spark, landing)
        lines.writeStream.foreachBatch(lambda batch, _: got.extend(ingest.numbered(batch).collect())).option(
            "checkpointLocation", os.path.join(scratch, "state")
        ).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_size)
    assert sorted(r for r in got if r[0] != "c") == [("a", 1, "h"), ("a", 2, "a"), ("a", 3, ""), ("b", 1, "h"), ("b", 2, "a")]
    assert sorted((n, line) for name, n, line in got if name == "c") == [(i, f"line {i}") for i in range(1, 3001)]


def _cards_and_names(spark):
    from rxledger.operators import members as member_ops

    spans = [(D(1970, 1, 1), card, D(2020, 12, 31), D(2019, 1, 1), "Ana", "F", "Reed") for card in ("001", "002", "002")]
    enrollment = member_ops.prepare_enrollment(spark.createDataFrame(spans, schemas.ENROLLMENT_SCHEMA))
    return enrollment, spark.createDataFrame([("k1", "111111111", "alpha")], "lookup_key string, ndc_9 string, generic_name string")


def test_small_extract_files_are_parsed_together(spark, scratch, monkeypatch):
    batches, whole = [], ingest.ingest_batch
    monkeypatch.setattr(ingest, "ingest_batch", lambda *args: batches.append(1) or whole(*args))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i in range(4):
        with open(os.path.join(landing, f"extract_{i}.csv"), "w", encoding="utf-8") as f:
            f.write("header\n1,2\n3,4\n")
    claims, quarantine = jobs.stream_extract_ingest(spark, landing, os.path.join(scratch, "state"))
    assert len(batches) == 1
    assert sorted((r["extract_name"], r["line_no"]) for r in claims.collect()) == [(f"extract_{i}.csv", n) for i in range(4) for n in (2, 3)]
    assert quarantine.count() == 8
