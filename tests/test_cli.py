"""Tests for the command-line interface."""

import csv
import json

import pytest

from holdfast import cli
from tests.support import values


def test_every_job_supports_help(capsys):
    for arguments in [[], *[[name] for name in cli.discover_jobs()]]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*arguments, "--help"])
        assert exc_info.value.code == 0
    assert "Run the daily job" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    options = [
        "--medium",
        "0",
        "--high",
        "0",
        "--save",
        f"{tmp_path}/bands",
        "--format",
        "csv",
    ]
    assert cli.main(["risk_bands", awkward_dir, *options], spark) == 0
    rows = [
        row
        for path in tmp_path.glob("bands/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert {row["risk_level"] for row in rows} == {"High", "Low", ""}


@pytest.mark.parametrize(("severity", "status"), [("warning", 0), ("error", 1)])
def test_severity_in_rules_file_determines_exit_code(
    spark, awkward_dir, tmp_path, capsys, severity, status
):
    rule = {
        "entity": "support",
        "name": "odd_score",
        "check": "between",
        "column": "satisfaction_score",
        "high": 5,
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule | {"severity": severity}]))
    assert (
        cli.main(
            ["quality_rules", awkward_dir, "--rules", f"{tmp_path}/rules.json"], spark
        )
        == status
    )
    assert "odd_score" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["quality_rules", "input", "--rules", "rules.json"], "needs a bound"),
        (["quality_rules", "input", "--rules", "absent.json"], "No such file"),
    ],
)
def test_reports_invalid_arguments_before_spark_starts(
    tmp_path, monkeypatch, capsys, arguments, message
):
    monkeypatch.chdir(tmp_path)
    (tmp_path / "rules.json").write_text(
        '[{"entity": "customers", "name": "a", "check": "between", "column": "age"}]'
    )
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err
