"""Tests for the command-line interface."""

import pytest

from shelfcast.catalog import JOBS
from shelfcast.cli import build_parser, run_job
from shelfcast.sources.stored import StoredTable


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    assert "data_dir" in capsys.readouterr().out


def test_options_filter_sample_panel(spark, awkward_data, output):
    args = ["--state", "CA", "--n-items", "2", "--result-dir", output]
    run_job(
        spark, build_parser().parse_args(["prepare_sample_panel", awkward_data, *args])
    )
    sample_df = StoredTable(spark, output).read()
    assert {row.id for row in sample_df.collect()} == {" a_CA_1", "_CA_1"}
    assert [name for name in sample_df.columns if name.startswith("snap")] == [
        "snap_ca",
        "snap_tx",
    ]
