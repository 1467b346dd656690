"""Approximate reports against exact values, plan shapes, and model checks."""

import math
import os

import pytest
from rxledger.operators import claims as claim_ops
from rxledger.plans import  summary
from rxledger.sources import tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_period_filter_reaches_the_scan_and_dictionary_is_broadcast(spark, tables_dir):
    plan = summary.patient_drug_totals(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(fill_date), GreaterThanOrEqual(fill_date,2020-01-01)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_netting_reads_only_the_columns_it_needs(spark, tables_dir):
    plan = claim_ops.prepare_claims(tables.claim_rows(spark, tables_dir))._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "medication_name" not in read and "pharmacy_name" not in read
