"""Tests for the CLI and checkpoint directory resolution."""

from types import SimpleNamespace

import pytest

from shortfall.cli import build_parser, main
from shortfall.jobs import JOBS
from shortfall.runtime import get_checkpoint_dir
from tests.support import read_csv_rows, utc


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    options = build_parser().parse_args(
        "tune_model_penalty data --cutoff 2023-01-01 --inverse-penalties 1 2.5".split()
    )
    assert (options.data_dir, options.cutoff, options.inverse_penalties) == (
        "data",
        utc(2023, 1, 1),
        [1, 2.5],
    )


def test_result_is_printed_or_saved_without_overwriting(
    spark, small_dir, tmp_path, capsys
):
    arguments = ["explore_scores", small_dir, "--min-risk", "80", "--display-titles"]
    main(arguments)
    assert "Risk Score (%)" in capsys.readouterr().out
    main([*arguments, "--result", str(tmp_path / "top.csv")])
    assert (
        min(float(row["Risk Score (%)"]) for row in read_csv_rows(tmp_path / "top.csv"))
        >= 80
    )
    with pytest.raises(Exception, match="already exists"):
        main([*arguments, "--result", str(tmp_path / "top.csv")])


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="recurrence_rate: Neither .*reports.parquet"):
        main(["recurrence_rate", str(tmp_path)])


def fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_checkpoint_dir_fallback_requires_local_mode(spark):
    session, checkpoint_dirs = fake_session("local[2]", {})
    assert [get_checkpoint_dir(session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_session("yarn", {})[0])
