"""End-to-end CLI tests in which each job reads the output of an upstream job."""

from __future__ import annotations

import sys
from types import SimpleNamespace

import pytest

from panelwright.cli import main
from panelwright.plans.shared import HOME_COUNTRY
from panelwright.sources.versions import read_published


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_built_panel_can_be_labelled_profiled_and_loaded(
    spark, run, sample_dir, tmp_path
):
    panel_path = tmp_path / "panel"
    run(
        "build-panel",
        sample_dir,
        panel_path,
        "--parent",
        HOME_COUNTRY,
        "--first-year",
        2018,
    )
    assert "highercrime" in run("label", panel_path, tmp_path / "labels")
    assert "Population" in run(
        "profile", panel_path, tmp_path / "profile", "--show", 100
    )
    assert "v000001/part-" in run("watch", panel_path, tmp_path / "watched")
    run("load", panel_path, tmp_path / "loaded")
    labels = read_published(spark, str(tmp_path / "labels"), "labels")
    assert {row.year for row in labels.collect()} == {2018, 2019}
    assert (
        read_published(spark, str(tmp_path / "loaded"), "panel").count()
        == labels.count()
    )


def test_saved_model_supports_batch_and_streaming_scoring(run, sample_dir, tmp_path):
    model_path = tmp_path / "model"
    updates_path = f"{sample_dir}/state_year_updates.parquet"
    run("fit", f"{sample_dir}/state_years.parquet", model_path)
    assert "scored" in run("score", updates_path, model_path, tmp_path / "scores")
    output = run(
        "follow", "scores", sample_dir, tmp_path / "job", "--model", model_path
    )
    assert "mean_probability" in output


def test_tuned_model_supports_saving_scoring_and_review(run, sample_dir, tmp_path):
    panel_path, updates_path = (
        f"{sample_dir}/state_{name}.parquet" for name in ("years", "year_updates")
    )
    run("fit", panel_path, tmp_path / "model", "--tune")
    assert "reg_param" in run(
        "score", updates_path, tmp_path / "model", tmp_path / "scores"
    )
    assert "best_probability" in run("review", panel_path, tmp_path / "review")


def test_watch_sleeps_for_polling_interval(run, tmp_path, monkeypatch):
    monkeypatch.setattr("panelwright.cli.time", SimpleNamespace(sleep=sys.exit))
    with pytest.raises(SystemExit, match="300"):
        run("watch", tmp_path, tmp_path / "watched", "--every", "5 minutes")


def test_upsert_and_refresh_apply_batches(run, sample_dir, tmp_path):
    panel_path, updates_path = (
        f"{sample_dir}/state_{name}.parquet" for name in ("years", "year_updates")
    )
    assert "kept" in run(
        "upsert",
        updates_path,
        tmp_path / "panel",
        "--start-from",
        panel_path,
        "--compact",
    )
    observations_path = f"{sample_dir}/observations.parquet"
    assert "first_fetched_at" in run(
        "refresh", observations_path, tmp_path / "latest", "--compact"
    )


def test_query_writes_result_to_output_path(spark, run, sample_dir, tmp_path):
    assert (
        run("query", "baseline_trend", sample_dir, "--output", tmp_path, "--show", 0)
        == ""
    )
    assert read_published(spark, str(tmp_path), "baseline_trend").count() == 19


def test_invalid_input_exits_with_error_message(run, sample_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("label", f"{sample_dir}/places.parquet", tmp_path)
    assert "error: panel: column state is missing" in capsys.readouterr().err
