import json
from datetime import date, datetime
from unittest.mock import create_autospec

import pytest

from ringrank import Layer, Period, Weights, cli
from ringrank.models.weights import save_weights
from ringrank.plans import queues_sql
from ringrank.plans.catalog import JOBS
from ringrank.session import build_session
from ringrank.sources.outputs import read_stored_table
from tests.support import assert_same_rows, run_sql, spark_settings, values


def _parse_args(command: str):
    return cli.build_parser().parse_args(command.split())


@pytest.mark.parametrize("name", ["", *JOBS])
def test_help_prints_usage(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        _parse_args(f"{name} --help")
    assert "usage: ringrank" in capsys.readouterr().out


def test_parses_options_by_type():
    backfill_args = _parse_args(
        "score_snapshots --data-dir d --dates 2026-02-01 2026-03-01 --redo"
    )
    assert (
        backfill_args.dates == [date(2026, 2, 1), date(2026, 3, 1)]
        and backfill_args.redo
    )
    scorecard_args = _parse_args(
        "kpi_scorecard --data-dir d --period 2026-05-01/2026-06-01"
    )
    assert (
        scorecard_args.period == Period.month_of(datetime(2026, 5, 9))
        and scorecard_args.baseline is None
    )
    assert _parse_args(
        'capacity_queues --data-dir d --cutoffs {"night":85}'
    ).cutoffs == {"night": 85}


def test_as_of_defaults_to_now_and_options_override_settings_file(
    spark, tmp_path, output
):
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(json.dumps({"since": "2026-02-01", "window_days": 14}))
    weights = Weights(Layer(0.9), Layer(0.1))
    save_weights(spark, output, weights)
    command = f"score_layers --data-dir d --settings {settings_file} --since 2026-03-01 --weights {output}"
    start_time = datetime.now()
    settings = cli.resolve_settings(spark, _parse_args(command))
    assert start_time <= settings.as_of <= datetime.now()
    assert (settings.since.month, settings.window_days, settings.weights) == (
        3,
        14,
        weights,
    )


@pytest.mark.parametrize(
    ("job", "option", "expected"),
    [
        ("incremental_rescore", "refresh_at", datetime(2026, 7, 31, 8)),
        ("saved_model_scores", "day", date(2026, 7, 31)),
        ("kpi_scorecard", "period", Period.month_of(datetime(2026, 6, 1))),
    ],
)
def test_default_job_dates_do_not_exceed_as_of(
    spark, monkeypatch, job, option, expected
):
    args = _parse_args(f"{job} --data-dir d --as-of 2026-07-31T08:00")
    monkeypatch.setitem(JOBS, job, create_autospec(JOBS[job]))
    cli.run(spark, args)
    assert JOBS[job].call_args.kwargs[option] == expected


def test_build_session_preserves_cluster_config(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(conf_key) == "true"
    with spark_settings(spark, {conf_key: "false"}):
        assert build_session().conf.get(conf_key) == "false"


def test_missing_weights_directory_raises(spark, output):
    with pytest.raises(FileNotFoundError):
        cli.resolve_settings(
            spark, _parse_args(f"score_layers --data-dir d --weights {output}")
        )


def test_applies_job_specific_options(spark, small, output):
    options = "--as-of 2026-06-15T08:00 --top-n 1 --classes A B"
    cli.run(
        spark,
        _parse_args(
            f"daily_dialer_feed --data-dir {small} --output-dir {output} {options}"
        ),
    )
    feed = read_stored_table(spark, f"{output}/run_date=2026-06-15")
    actual = {
        (rank, score_class[0])
        for rank, score_class in values(feed, "phone_rank", "score_class")
    }
    assert actual == {(1, "A"), (1, "B")}


def test_writes_report_when_output_dir_is_set(spark, small, output):
    command = (
        f"phone_gap --data-dir {small} --output-dir {output} --as-of 2026-07-31T12:00"
    )
    cli.run(spark, _parse_args(command))
    assert_same_rows(
        read_stored_table(spark, output), run_sql(small, queues_sql.PHONE_GAP)
    )
