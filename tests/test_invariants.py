"""Laws that tie the medallion tables together."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.plans import medallion
from ledgerflow.plans.medallion import MedallionTables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_agrees_with_silver(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    tables = MedallionTables(str(tmp_path / folder))
    totals = {r.transaction_type: r for r in medallion.refresh(spark, jobs.bronze(spark, data_dir), tables).collect()}
    silver = medallion.read_silver(spark, tables)
    assert silver.count() == silver.select("transaction_id").distinct().count()
    assert sum(r.total_transactions for r in totals.values()) == silver.count()
    assert all(r.total_transactions > 0 for r in totals.values())
    rolled = (
        medallion.read_gold_hourly(spark, tables)
        .groupBy("transaction_type")
        .agg(F.sum("total_transactions").alias("n"), F.sum("total_amount").alias("amount"))
        .collect()
    )
    assert {r.transaction_type for r in rolled} == set(totals)
    for r in rolled:
        assert r.n == totals[r.transaction_type].total_transactions
        assert math.isclose(r.amount, totals[r.transaction_type].total_amount, rel_tol=1e-12)
    hours = medallion.read_gold_hourly(spark, tables).select(F.unix_micros("hour_window").alias("us")).collect()
    assert all(r.us % 3_600_000_000 == 0 for r in hours)
    # A rerun over unchanged Bronze writes the same tables.
    again = {r.transaction_type: r for r in medallion.refresh(spark, jobs.bronze(spark, data_dir), tables).collect()}
    assert again == totals
