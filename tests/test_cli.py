"""Tests for the command-line interface."""

from strayfinder import cli
from strayfinder.plans import traffic
from strayfinder.sources.versions import read_table
from tests.comparing import assert_rows


def test_parses_options_using_job_parameter_types():
    arguments = "grocery_dbscan_sweep --data-dir tables --features milk fresh --settings [0.1,5] [0.2,9]".split()
    options = cli.build_parser().parse_args(arguments)
    assert (options.features, options.settings) == (
        ["milk", "fresh"],
        [[0.1, 5], [0.2, 9]],
    )
    assert "user_traffic_spikes" in cli.build_parser().format_help()


def test_runs_job_and_saves_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "single_user_spikes",
            "--data-dir",
            awkward_dir,
            "--weight",
            "2.5",
            "--save-to",
            str(tmp_path),
        ]
    )
    assert_rows(
        read_table(spark, tmp_path),
        traffic.single_user_spikes(spark, awkward_dir, weight=2.5),
    )
