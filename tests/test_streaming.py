"""Streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import gzip
import os
from contextlib import contextmanager
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelwright.jobs.score_updates import save_model
from panelwright.model.logistic import LogisticModel
from panelwright.plans import streams
from panelwright.sources.tables import read_table, stream_table
from panelwright.sources.versions import VersionedFolder
from panelwright.streaming.objects import FileProfiler
from panelwright.streaming.observations import FetchMonitor, PanelAssembly
from panelwright.streaming.updates import UpdateLabeller, UpdateScorer, YearBaseline
from tests.comparison import assert_tables_equal, run_sql, sorted_rows
from tests.support import write_files


class MicroBatchFeeder:
    """Feeds a randomly ordered edge-case table to a file stream in three batches."""

    def __init__(self, spark, source_dir, stream_dir, name):
        self._rows = pq.read_table(f"{source_dir}/{name}.parquet")
        self._landing = stream_dir / f"{name}.parquet"
        self._landing.mkdir()
        self.stream = stream_table(spark, str(stream_dir), name)

    def deliver(self, batch_index):
        batch = self._rows.take(list(range(batch_index, len(self._rows), 3)))
        staging_path = self._landing / "_incoming"
        pq.write_table(batch, staging_path)
        # Backdate each file's mtime to a year before the previous one to simulate restored files.
        os.utime(staging_path, (0, 1.6e9 - batch_index * 3.2e7))
        staging_path.rename(self._landing / f"{batch_index}.parquet")


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a job three times, failing the second run between its first write and batch commit."""

    def run(table_name, job_factory):
        feeder = MicroBatchFeeder(spark, awkward_dir, tmp_path, table_name)
        job_dir = str(tmp_path / "job")
        original_new_version = VersionedFolder.new_version
        write_counter = count()

        @contextmanager
        def fail_after_first_write(output, **tags):
            if next(write_counter) == 0:
                with original_new_version(output, **tags) as version:
                    yield version
            raise RuntimeError("stopped")

        feeder.deliver(0)
        job_factory(job_dir).catch_up(feeder.stream)
        feeder.deliver(1)
        failing_job = job_factory(job_dir)
        with monkeypatch.context() as patch:
            patch.setattr(VersionedFolder, "new_version", fail_after_first_write)
            with pytest.raises(StreamingQueryException, match="stopped"):
                failing_job.catch_up(feeder.stream)
        feeder.deliver(2)
        job = job_factory(job_dir)
        job.catch_up(feeder.stream)
        return job

    return run


@pytest.fixture
def panel(spark, awkward_dir):
    return read_table(spark, awkward_dir, "state_years")


def test_panel_assembly(spark, awkward_dir, run_with_stops):
    job = run_with_stops("observations", lambda job_dir: PanelAssembly(spark, job_dir))
    assert_tables_equal(
        job.result(), run_sql(awkward_dir, streams.STREAM_PANEL_ASSEMBLY_SQL)
    )


def test_fetch_monitor(spark, awkward_dir, run_with_stops):
    job = run_with_stops("observations", lambda job_dir: FetchMonitor(spark, job_dir))
    assert_tables_equal(
        job.result(), run_sql(awkward_dir, streams.STREAM_FETCH_MONITOR_SQL)
    )


def test_file_profiler(spark, awkward_dir, run_with_stops):
    job = run_with_stops("bucket_objects", lambda job_dir: FileProfiler(spark, job_dir))
    assert_tables_equal(
        job.result(), run_sql(awkward_dir, streams.STREAM_PROFILE_FILES_SQL)
    )


def test_year_baseline(spark, awkward_dir, panel, run_with_stops):
    job = run_with_stops(
        "state_year_updates", lambda job_dir: YearBaseline(spark, job_dir, panel)
    )
    assert_tables_equal(
        job.result(), run_sql(awkward_dir, streams.STREAM_YEAR_BASELINE_SQL)
    )


def test_update_labeller_keeps_initial_averages_across_restarts(
    spark, awkward_dir, panel, run_with_stops
):
    panels = iter([panel, panel.limit(1), panel.limit(1)])
    job = run_with_stops(
        "state_year_updates",
        lambda job_dir: UpdateLabeller(spark, job_dir, next(panels)),
    )
    assert_tables_equal(
        job.result(), run_sql(awkward_dir, streams.STREAM_LABEL_UPDATES_SQL)
    )
    unmatched_sql = "SELECT DISTINCT update_id FROM state_year_updates ANTI JOIN state_years USING (year)"
    assert_tables_equal(
        job.set_aside().select("update_id"), run_sql(awkward_dir, unmatched_sql)
    )


def test_update_scorer(spark, awkward_dir, panel, run_with_stops, tmp_path):
    def create_job_and_overwrite_model(job_dir):
        job = UpdateScorer(spark, job_dir, model_path)
        saved_model = LogisticModel.load(spark, model_path)
        replace(saved_model, intercept=9.0).save(
            model_path, saved_model.effects.drop("effect")
        )
        return job

    model_path = str(tmp_path / "model")
    original_conf = spark.conf.getAll
    save_model(spark, panel, model_path)
    single_batch_job = UpdateScorer(spark, str(tmp_path / "at once"), model_path)
    single_batch_job.catch_up(stream_table(spark, awkward_dir, "state_year_updates"))
    assert spark.conf.getAll == original_conf
    job = run_with_stops("state_year_updates", create_job_and_overwrite_model)
    assert_tables_equal(job.scores(), single_batch_job.scores())


def test_running_job_picks_up_new_files(spark, awkward_dir, tmp_path):
    feeder = MicroBatchFeeder(spark, awkward_dir, tmp_path, "bucket_objects")
    job = FileProfiler(spark, str(tmp_path / "job"))
    query = job.start(feeder.stream, every="1 second")
    try:
        for batch_index in range(3):
            feeder.deliver(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_tables_equal(
        job.result(), run_sql(awkward_dir, streams.STREAM_PROFILE_FILES_SQL)
    )


def test_files_in_landing_directory_are_profiled_once(spark, tmp_path):
    root = tmp_path / "a bucket [1] 100%"

    def run_profiler():
        job = FileProfiler(spark, str(tmp_path / "job"))
        job.look_at(str(root))
        return sorted_rows(job.result().drop("modified_at"))

    write_files(
        root,
        {"é [2].csv": "a,b\n1,\n2,3\n", "notes.txt": "x", "a.csv_stats.csv": "a\n"},
    )
    assert run_profiler() == [("é [2].csv", 2, 2, 1, 1)]
    write_files(
        root, {"é [2].csv": "changed\n", "year=2020/50%+.csv": 'c\n"x\ny"\nNA\n'}
    )
    assert run_profiler() == [
        ("year=2020/50%+.csv", 2, 1, 1, 1),
        ("é [2].csv", 2, 2, 1, 1),
    ]


def test_directory_scan_includes_hidden_and_empty_files_and_retries_failed_reads(
    spark, tmp_path
):
    job = FileProfiler(spark, str(tmp_path / "job"))
    compressed = gzip.compress(b"a\n1\n")
    files = {
        "_a.csv": "a\n1\n",
        ".b.csv": "a\n1\n",
        "_c/d.csv": "a\n1\n",
        "empty.csv": "",
    }
    root = write_files(tmp_path / "in", files | {"slow.csv.gz": compressed[:-5]})
    assert [row.object_key for row in job.look_at(root).collect()] == ["slow.csv.gz"]
    assert job.look_at(
        write_files(tmp_path / "in", {"slow.csv.gz": compressed})
    ).isEmpty()
    expected = [(key, len(content) // 4) for key, content in files.items()] + [
        ("slow.csv.gz", 1)
    ]
    assert sorted_rows(job.result().select("object_key", "row_count")) == sorted(
        expected
    )
