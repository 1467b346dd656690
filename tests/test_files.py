"""File round trips: claims and enrollment CSV in both type profiles, the
dictionary read from JSON files, and the whole summary job writing one
document per patient."""

import glob
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rxledger import schemas
from rxledger.operators import summary as summary_ops
from rxledger.plans import core, summary
from rxledger.sources import drug_lookup, tables
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_dictionary_json_files(spark, small, scratch):
    files = tables.lookup_files(spark, small).collect()
    folder = os.path.join(scratch, "lookup")
    os.makedirs(folder)
    for r in files:
        with open(os.path.join(folder, r["file_name"]), "w", encoding="utf-8") as f:
            f.write(r["body"])
    from_files = drug_lookup.prepare_drug_lookup(drug_lookup.read_drug_lookup_json(spark, folder))
    assert_same_rows(spark_rows(from_files), spark_rows(core.prepare_drug_lookup(spark, small)))


def test_summary_job_writes_the_export(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "patient_records")
    run = summary.run_summary_job(spark, tables_dir, out)
    export = {r["file_name"]: r["document"] for r in summary.patient_document_export(spark, tables_dir).collect()}
    written = {}
    for path in glob.glob(os.path.join(out, "patient_ID*.json")):
        with open(path, encoding="utf-8") as f:
            written[os.path.basename(path)] = json.loads(f.read())
    assert run.documents_written == len(export) == len(written)
    assert written == {k: json.loads(v) for k, v in export.items()}
    counts = summary.unmatched_claim_count(spark, tables_dir).first()
    assert (run.unmatched_rows, run.unmatched_codes, run.matched_rows) == tuple(counts)
    conflicts = {r["card_id"] for r in run.conflicts.collect()}
    per_card = run.summary.groupBy("card_id").count().where("count > 1")
    assert conflicts == {r["card_id"] for r in per_card.collect()}
    assert all(f"patient_ID{c}.json" not in written for c in conflicts)
    # Running again replaces the files instead of adding to them.
    again = summary.run_summary_job(spark, tables_dir, out)
    assert again.documents_written == run.documents_written
    assert len(glob.glob(os.path.join(out, "*"))) == len(written)


def test_summary_does_not_depend_on_partitioning(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    base = summary_ops.patient_documents(summary.patient_medication_summary(spark, tables_dir))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = summary_ops.patient_documents(summary.patient_medication_summary(spark, tables_dir))
        assert_same_rows(spark_rows(other), spark_rows(base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _claim(card, number, status, days, amount, ndc="11111111101", fill="2020-03-01"):
    values = dict.fromkeys((n for n, _ in schemas.CLAIM_COLUMNS), "")
    values |= {
        "card_id": card, "claim_number": number, "claim_status": status, "days_supply": str(days),
        "allowed_amount": amount, "ndc_11": ndc, "fill_date": fill, "uploadDate": "2020-04-01",
    }
    return ",".join(values.values())


def _extract(folder, name, *claims):
    header = ",".join(n for n, _ in schemas.CLAIM_COLUMNS)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join([header, *claims]) + "\n")


def test_separator_in_an_ambiguous_card_id_fails_the_job(spark):
    rows = [("0/1", "ANN", "LEE"), ("0/1", "Ann", "LEE")]
    summary_rows = spark.createDataFrame(rows, "card_id string, first_name string, last_name string")
    with pytest.raises(Exception, match="path separator"):
        summary_ops.checked_card_ids(summary_rows).count()


def test_patient_documents_are_built_once_for_their_files(spark, scratch, monkeypatch):
    from rxledger.plans import steps

    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def document(i):
        built.add(1)
        return "{}"

    documents = spark.range(5).where(document("id") == "{}").select(F.concat(F.lit("patient_"), "id").alias("file_name"), F.lit("{}").alias("document"))
    monkeypatch.setattr(steps, "patient_document_export", lambda *_: documents)
    assert steps.patient_json_files(spark, scratch).count() == 5
    assert built.value == 5
