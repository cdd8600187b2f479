"""Tests for the command-line interface."""

from datetime import date

import pytest

from demandtide import cli
from demandtide.models.settings import FORECAST_SETTINGS


def test_runs_job_with_options_and_writes_result(spark, odd_dir, output_dir, capsys):
    cli.main(["series_head", odd_dir, output_dir, "--n", "2", "--show", "1"])
    assert "position" in capsys.readouterr().out
    result_df = spark.read.parquet(f"{output_dir}/series_head_result")
    assert {row.position for row in result_df.collect()} == {1, 2}


def test_option_types_are_inferred_from_defaults():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        [
            "seasonal_study_run",
            "in",
            "--cutoff",
            "2023-07-01",
            "--settings",
            '{"num_round": 5}',
        ]
    )
    assert args.cutoff == date(2023, 7, 1)
    assert (args.settings.num_round, args.settings.eta) == (5, FORECAST_SETTINGS.eta)
    assert parse_args(["series_autocorrelation", "in", "--lags", "2", "14"]).lags == [
        2,
        14,
    ]
    assert parse_args(["sales_history_rebuild", "in", "--refill"]).refill is True


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job", "in"], ["product_forecast", "in", "--settings", '{"x": 1}']],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage:" in capsys.readouterr().err
