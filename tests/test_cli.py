"""Tests for the CLI and settings loading."""

from __future__ import annotations

import json

import pytest

from tests import builders as make
from tests.support import assert_same_rows
from tossup import cli
from tossup.spec import ContestSpec, ReportRules, Side


def test_settings_file_configures_another_election(spark, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {
                "challenger": {"name": "De Roos"},
                "incumbent": {"name": "Okafor"},
                "poll_contest_rules": [["Ward ", "W"]],
            }
        )
    )
    rows = [
        make.make_poll_row(1, side, pct, state="Ward 7")
        for side, pct in [("De Roos", 51), ("Okafor", 44)]
    ]
    data_dir = make.write_tables(tmp_path, polls=rows)
    args = cli.parse_arguments(
        ["poll_margins", data_dir, data_dir, "--settings", str(settings_path)]
    )
    result = spark.read.parquet(cli.run_job(spark, args))
    assert_same_rows(
        result.select("contest", "de_roos_pct", "okafor_pct"), [("W7", 51.0, 44.0)]
    )


def test_options_become_keyword_arguments():
    argv = [
        "comparison_report",
        "in",
        "out",
        "--option",
        'rules={"coerce_quotes": true}',
    ]
    expected = {"output_dir": "out", "rules": ReportRules(coerce_quotes=True)}
    assert cli.parse_arguments(argv).job_arguments == expected


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        (["--option", "weeks=2"], "has no option 'weeks'"),
        (["--option", "days=two"], "Expecting value"),
        (["--settings", "absent.json"], "absent.json"),
    ],
)
def test_invalid_arguments_are_reported_at_parse_time(capsys, extra, complaint):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["rolling_poll_average", "in", "out", *extra])
    assert complaint in capsys.readouterr().err


def test_spec_rejects_identical_sides():
    with pytest.raises(ValueError, match="both sides"):
        ContestSpec(challenger=Side("Tarwick"))
