"""Rule sets, declared columns, masked releases and generated runs on small made-up rows."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.operators import contracts, privacy, rule_sets
from ledgerflow.operators.rule_sets import Rule
from ledgerflow.sources import synthetic
from tests.test_incremental import HISTORY, frame, row, ts

NAN, INF = float("nan"), float("inf")


def test_rules_are_judged_on_their_own(spark):
    rows = HISTORY + [row("t99", "ACC-1001", INF, "DEPOSIT", ts(2024, 1, 1), 99)]
    rules = [
        Rule(1, "above", "amount", 10.0, blocking=True),
        Rule(2, "at_most", "amount", 50.0),
        Rule(3, "one_of", "transaction_type", allowed=["DEPOSIT", None, "DEPOSIT"], blocking=None),
        Rule(4, "one_of", "transaction_type", allowed=[]),
        Rule(5, "unique", "transaction_id", blocking=True),
        Rule(6, "unique", "account_id"),
        Rule(7, "not_null", "timestamp", blocking=True),
        Rule(8, "above", "amount", -INF),
        Rule(20, "above", "amount", NAN, blocking=True),
        Rule(21, "above", "message_id", 1.0),
        Rule(22, "unique", "timestamp"),
        Rule(23, "one_of", "account_id", blocking=True),
        Rule(24, "not_null", "Amount"),
        Rule(25, "Unique", "account_id"),
    ]
    messages = defaultdict(set)
    for r in rows:
        messages[r[0]].add(r[6])
        messages[r[1]].add(r[6])
    finite = lambda x: x is not None and abs(x) < INF
    breaks = {
        1: lambda r: not (finite(r[2]) and r[2] > 10),
        2: lambda r: not (finite(r[2]) and r[2] <= 50),
        3: lambda r: r[3] != "DEPOSIT",
        4: lambda r: True,
        5: lambda r: len(messages[r[0]]) > 1,
        6: lambda r: len(messages[r[1]]) > 1,
        7: lambda r: r[4] is None,
        8: lambda r: not finite(r[2]),
    }
    checked = rule_sets.check_rules(frame(spark, rows).repartition(3), rules)
    report = {r.rule_id: tuple(r)[1:] for r in checked.report().collect()}
    for number, broken in breaks.items():
        failing = [r[0] for r in rows if broken(r)]
        assert report.pop(number) == ("failed" if failing else "passed", len(failing), len(set(failing)))
    assert report == {n: ("invalid", None, None) for n in range(20, 26)}
    held = Counter((r.message_id, tuple(r.failed_rules)) for r in checked.quarantined().collect())
    blocked = [r for r in rows if any(breaks[n](r) for n in (1, 5, 7))]
    assert held == Counter((r[6], tuple(n for n in breaks if breaks[n](r))) for r in blocked)
    assert Counter(r.message_id for r in checked.passed().collect()) == Counter(r[6] for r in rows) - Counter(r[6] for r in blocked)


def test_a_rule_set_without_rules_holds_nothing_back(spark):
    checked = rule_sets.check_rules(frame(spark, HISTORY), [])
    assert checked.report().count() == 0 and checked.quarantined().count() == 0 and checked.passed().count() == len(HISTORY)
    empty = rule_sets.check_rules(frame(spark, []), [Rule(1, "unique", "account_id"), Rule(2, "not_null", "data")])
    assert [tuple(r) for r in empty.report().collect()] == [(1, "passed", 0, 0), (2, "passed", 0, 0)]


def _widest_grouping(plan):
    """The most columns that any grouping by key in an optimized plan puts out."""
    inputs = [plan.children().apply(i) for i in range(plan.children().size())]
    keyed = plan.nodeName() == "Aggregate" and plan.groupingExpressions().nonEmpty()
    return max([plan.output().size() if keyed else 0, *map(_widest_grouping, inputs)])


def test_rows_are_grouped_in_little_room_however_many_rules(spark):
    many = [Rule(i, "at_most", "amount", float(i)) for i in range(130)] + [Rule(200, "unique", "account_id")]
    few, all_rules = (rule_sets.check_rules(frame(spark, HISTORY), r).report() for r in (many[:2], many))
    widths = [_widest_grouping(r._jdf.queryExecution().optimizedPlan()) for r in (few, all_rules)]
    assert widths[1] <= widths[0] + 4
    failing = {i: [r[0] for r in HISTORY if r[2] is None or not r[2] <= i] for i in range(130)}
    got = {r.rule_id: (r.failed_rows, r.failed_ids) for r in all_rules.collect()}
    assert {i: got[i] for i in failing} == {i: (len(ids), len(set(ids))) for i, ids in failing.items()}


def test_audit_names_missing_extra_and_wrongly_typed_columns(spark):
    table = spark.createDataFrame([("a", 1, None, "x"), (None, 2, None, "y")], "transaction_type string, total_transactions int, `odd.name` double, Total_Amount string")
    found = {r.column_name: tuple(r)[2:] for r in contracts.audit_columns(table, schemas.DECLARED_TABLES["gold_hourly"], "t").collect()}
    assert found == {
        "transaction_type": ("STRING", "STRING", 1, "nulls"),
        "total_transactions": ("INTEGER", "OTHER", 0, "wrong_type"),
        "total_amount": ("FLOAT", None, None, "missing"),
        "hour_window": ("TIMESTAMP", None, None, "missing"),
        "odd.name": (None, "FLOAT", 2, "undeclared"),
        "Total_Amount": (None, "STRING", 0, "undeclared"),
    }


def test_a_table_without_declared_columns_is_refused(spark, tmp_path):
    bronze = frame(spark, HISTORY).drop("amount").withColumn("account_id", F.col("message_id"))
    bronze.write.parquet(str(tmp_path / "bronze_transactions.parquet"))
    with pytest.raises(ValueError, match="account_id is bigint, declared string; amount is missing"):
        jobs.enforce_schema(spark, str(tmp_path))


def test_account_ids_inside_texts(spark):
    texts = [
        None, "", "ACC-", "acc-12345", 'pacc-12345x{"a":"ACC-1', "ACC-1ACC-22 aCc-333", "ACCACC-9", "ACC-١", "日本 Acc-7\n\\u0041CC-8", "ACC-5 " * 50_000,
    ]
    rows = [(i, t, t) for i, t in enumerate(texts)]
    released = privacy.release_masked(spark.createDataFrame(rows, "n long, account_id string, data string")).collect()
    shape = str.maketrans("ACac0123456789", "XXxxnnnnnnnnnn")
    for r in released:
        text = texts[r.n]
        assert r.data == (text and re.sub("[Aa][Cc][Cc]-[0-9]+", lambda m: m[0].translate(shape), text))
        assert r.account_id is None or not re.search("[A-WYZa-wyz0-9]", r.account_id.replace("n", ""))


def test_generated_runs(spark, monkeypatch):
    monkeypatch.setattr(synthetic, "RUN_BLOCK", 1000)
    start = dt.datetime(2024, 3, 1)
    runs = [(1, 7, start, 20_000, 10), (2, 7, start, None, None), (3, 8, start, 100, 0), (4, None, None, 100, 5), (5, 7, start, 0, 1), (6, 7, start, -3, 1)]
    table = spark.createDataFrame(runs, "run_id long, seed long, started_at timestamp, num_messages long, delay_ms long")
    made = synthetic.generate_runs(table)
    rows = made.collect()
    # Blocks of a large run are spread over several tasks.
    assert made.where("run_id = 1").rdd.glom().filter(len).count() > 4
    by_run = defaultdict(dict)
    for r in rows:
        by_run[r.run_id][r.seq] = r
    assert {k: sorted(v) for k, v in by_run.items()} == {1: list(range(20_000)), 2: list(range(50)), 3: list(range(100)), 4: list(range(100))}
    assert len({r.transaction_id for r in rows}) == len(rows)
    assert all(re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r.transaction_id) for r in rows)
    assert all(re.fullmatch("ACC-[1-9][0-9]{3}", r.account_id) and 10 <= r.amount <= 5000 and round(r.amount, 2) == r.amount for r in rows)
    assert by_run[1][3].timestamp == start + dt.timedelta(milliseconds=30) and by_run[2][3].timestamp == start + dt.timedelta(seconds=1.5)
    assert by_run[4][3].timestamp is None
    types = Counter(r.transaction_type for r in by_run[1].values())
    assert set(types) == set(schemas.KNOWN_TRANSACTION_TYPES) and all(0.22 < n / 20_000 < 0.28 for n in types.values())
    assert abs(sum(r.amount for r in by_run[1].values()) / 20_000 - 2505) < 125
    values = lambda run: [(r.account_id, r.amount, r.transaction_type) for _, r in sorted(by_run[run].items())[:50]]
    assert values(1) == values(2) and values(1) != values(3) and values(3) != values(4)
    assert sorted(map(repr, made.collect())) == sorted(map(repr, rows))
