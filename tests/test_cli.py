"""The command-line runner."""

from ledgerflow.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("medallion_refresh", "message_decode", "stream_silver", "incremental_refresh"):
        assert name in out
    assert "bronze" not in available_jobs() and "messages" not in available_jobs()


def test_runs_a_job_and_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["quality_report", sf001, "--out", out]) == 0
    rows = {r.rule: r.checked_rows for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"id_not_null", "amount_positive", "required_fields"}
