"""Quality rules, profiles and the monitor on empty and hand-made inputs."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import quality


def ts(d, h, m=0):
    return dt.datetime(2024, 3, d, h, m, tzinfo=dt.timezone.utc)


def bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_reports_on_empty_bronze(spark):
    empty = bronze(spark, [])
    report = {r.rule: (r.checked_rows, r.failed_rows, r.failed_share) for r in quality.quality_report(empty).collect()}
    assert report == {r: (0, 0, None) for r in quality.RULES}
    profile = quality.column_null_profile(empty).collect()
    assert [r.column_name for r in profile] == list(schemas.BRONZE_COLUMNS)
    assert all(r.null_rows == 0 and r.null_share is None for r in profile)
    assert quality.volume_null_monitor(empty).count() == 0
    passed, held = quality.quarantine(empty)
    assert passed.count() == 0 and held.count() == 0


def test_rules_and_quarantine(spark):
    # Made-up rows: each breaks a different rule; the last passes all.
    rows = [
        (None, "ACC-1", 1.0, "DEPOSIT", ts(1, 1), None, 1, ts(1, 1)),
        ("b", "ACC-1", float("nan"), "DEPOSIT", ts(1, 1), None, 2, ts(1, 1)),
        ("c", None, -1.0, "DEPOSIT", None, None, 3, ts(1, 1)),
        ("d", "ACC-1", 2.0, "DEPOSIT", ts(1, 1), None, 4, ts(1, 1)),
    ]
    passed, held = quality.quarantine(bronze(spark, rows))
    assert [r.transaction_id for r in passed.collect()] == ["d"]
    got = {r.message_id: r.failed_rules for r in held.collect()}
    assert got == {1: ["id_not_null"], 2: ["amount_positive"], 3: ["amount_positive", "required_fields"]}


def test_monitor_fills_gaps_and_flags(spark):
    rows = []
    for h in range(30):
        n = 10 if h != 27 else 2
        for i in range(n):
            acc = None if (h == 29 and i < 5) else "ACC-1"
            rows.append((f"{h}-{i}", acc, 1.0, "DEPOSIT", ts(1, 0) + dt.timedelta(hours=h, minutes=i), None, h * 100 + i, ts(5, 0)))
    rows = [r for r in rows if not r[0].startswith("25-")]
    out = {r.hour_start.replace(tzinfo=dt.timezone.utc): r for r in quality.volume_null_monitor(bronze(spark, rows)).collect()}
    assert len(out) == 30
    gap = out[ts(1, 0) + dt.timedelta(hours=25)]
    assert gap.row_count == 0 and gap.null_rate is None and gap.volume_drop
    first = out[ts(1, 0)]
    assert first.baseline_count is None and not first.volume_drop and not first.null_spike
    dip = out[ts(1, 0) + dt.timedelta(hours=27)]
    assert dip.volume_drop and abs(dip.baseline_count - (23 * 10 + 0) / 24) < 1e-9
    spike = out[ts(1, 0) + dt.timedelta(hours=29)]
    assert spike.null_rows == 5 and spike.null_spike


def test_check_rules_accounts_for_every_row(spark, sf001):
    from ledgerflow import jobs

    rows = jobs.bronze(spark, sf001)
    passed, held, report = quality.check_rules(rows)
    assert passed.count() + held.count() == rows.count()
    failed = {r.rule: r.failed_rows for r in report.collect()}
    flat = held.selectExpr("explode(failed_rules) AS rule").groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in flat} == {k: v for k, v in failed.items() if v}


def test_monitor_and_totals_over_other_periods(spark, sf001):
    from ledgerflow import jobs
    from ledgerflow.operators.aggregates import hourly_totals
    from ledgerflow.plans.silver import to_silver

    rows = jobs.bronze(spark, sf001)
    daily = quality.volume_null_monitor(rows, lookback=7, period="1 day").collect()
    assert all(r.hour_start.hour == 0 and r.hour_start.minute == 0 for r in daily)
    assert sum(r.row_count for r in daily) == rows.where(F.col("timestamp").isNotNull()).count()
    quarter = hourly_totals(to_silver(rows), duration="15 minutes")
    assert quarter.agg(F.sum("total_transactions")).first()[0] == to_silver(rows).count()
    assert quarter.where(F.minute("hour_window") % 15 != 0).count() == 0


def test_declared_schema_marks_required_columns(spark):
    from ledgerflow.operators.contracts import enforce_schema

    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    df = bronze(spark, [("a", None, 1.0, "DEPOSIT", t, None, 1, t), ("b", "ACC-1", 1.0, "DEPOSIT", t, None, 2, t)])
    accepted, rejected = enforce_schema(df, schemas.DECLARED_BRONZE)
    assert [r.transaction_id for r in accepted.collect()] == ["b"]
    assert [r.violations for r in rejected.collect()] == [["account_id"]]


def test_columns_that_differ_from_the_declared_schema_are_named(spark):
    import pytest

    from ledgerflow.operators.contracts import enforce_schema

    df = bronze(spark, []).withColumn("amount", F.col("amount").cast("string")).drop("data").withColumn("more", F.lit(1))
    with pytest.raises(ValueError, match="amount is string, declared double; data is missing, declared string"):
        enforce_schema(df, schemas.DECLARED_BRONZE)
    assert enforce_schema(bronze(spark, []).withColumn("more", F.lit(1)), schemas.DECLARED_BRONZE)[0].count() == 0


def test_monitor_grid_over_more_than_one_block(spark):
    rows = [("a", "ACC-1", 1.0, "DEPOSIT", ts(1, 0) + dt.timedelta(hours=h), None, 1, ts(1, 0)) for h in (0, 2500)]
    out = quality.volume_null_monitor(bronze(spark, rows))
    assert out.count() == out.select("hour_start").distinct().count() == 2501
    assert out.where("row_count > 0").count() == 2
