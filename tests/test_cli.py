"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hexcast import cli
from hexcast.jobs import JOBS
from hexcast.sources import Namespace


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_job_that_writes_tables_requires_output_option(odd, capsys):
    with pytest.raises(SystemExit):
        cli.main(["build_cell_features", "--source", str(odd)])
    assert "--output" in capsys.readouterr().err


def test_report_applies_options_and_saves_and_prints_results(odd, tmp_path, capsys):
    cli.main(
        [
            "rank_nearest_towers",
            "--source",
            str(odd),
            "--k",
            "2",
            "--save",
            str(tmp_path / "ranks"),
        ]
    )
    assert set(pq.read_table(tmp_path / "ranks")["tower_rank"].to_pylist()) == {1, 2}
    assert "tower_rank" in capsys.readouterr().out


def test_training_applies_hyperparameters_and_cleans_up_scratch_tables(
    spark, odd, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    cli.main(
        [
            "train_rsrp_model",
            "--source",
            str(odd),
            "--output",
            str(tmp_path),
            "--rounds=2",
            "--max-leaves=2",
        ]
    )
    params = (
        Namespace(spark, str(tmp_path)).journal("train_rsrp_model").read()["params"]
    )
    assert (params["rounds"], params["max_leaves"], params["learning_rate"]) == (
        2,
        2,
        0.05,
    )
    assert set(checkpoint_dir.iterdir()) == paths_before
