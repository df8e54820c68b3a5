from __future__ import annotations

import json

import pytest

from leadspring.cli import WEBHOOK_ENV_VAR, main
from leadspring.jobs import JOBS
from tests.compare import assert_matches_sql, to_records, run_reference_sql

AS_OF = ("--as-of", "2026-05-18T11:00+02:00")


@pytest.fixture
def command(spark, awkward, capsys):
    """Provide a CLI runner that uses the edge-case tables and returns ``(exit_code, stdout)``."""

    def run(*args: object) -> tuple[int, str]:
        return main([*map(str, args), "--source", awkward]), capsys.readouterr().out

    return run


def test_run_reports_counts_and_exit_code(command, awkward, tmp_path):
    ledger_args = ("--ledger", tmp_path / "ledger")
    run_args = (
        "run",
        *ledger_args,
        *AS_OF,
        "--outbox",
        tmp_path / "outbox",
        "--retry-pause",
        0,
    )
    exit_code, stdout = command(*run_args)
    assert exit_code == 1 and "there is no ledger" in json.loads(stdout)["error"]

    assert command("open-ledger", *ledger_args) == (0, '{"created": true}\n')
    [counts] = to_records(run_reference_sql(awkward, "outreach_run_preview"))
    exit_code, stdout = command(*run_args)
    assert exit_code == 0 and json.loads(stdout).items() >= counts.items()

    _, preview_stdout = command("job", "outreach_run_preview", *ledger_args, *AS_OF)
    assert f"|0|{counts['total']}|{counts['total']}|" in preview_stdout.replace(" ", "")


def test_run_requires_destination(command, monkeypatch, output):
    monkeypatch.delenv(WEBHOOK_ENV_VAR, raising=False)
    exit_code, stdout = command("run", "--ledger", output)
    assert exit_code == 1 and "no destination" in json.loads(stdout)["error"]


def test_job_saves_result(spark, command, awkward, output):
    command("job", "seat_overage", *AS_OF, "--save", output)
    assert_matches_sql(spark.read.parquet(output), "seat_overage", awkward)


def test_job_accepts_only_supported_arguments(spark, command, output):
    command(
        "job", "capped_outreach_queue", *AS_OF, "--set", "capacity=2", "--save", output
    )
    assert spark.read.parquet(output).count() == 2
    with pytest.raises(SystemExit, match="takes no capacity"):
        command("job", "seat_overage", "--set", "capacity=2")


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_crm_lookup", "lookup"), ("sent_ledger_compaction", "sent_accounts")],
)
def test_show_reads_stored_table_without_rerunning_job(
    spark, command, awkward, tmp_path, name, table
):
    command("job", name, "--output", tmp_path)
    main(["show", f"{tmp_path}/{table}", "--save", f"{tmp_path}/export"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/export"), name, awkward)


def test_every_job_is_listed_with_description(capsys):
    main(["jobs"])
    lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in lines if len(words) > 3] == list(JOBS)
