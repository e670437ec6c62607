"""Tests for versioned outputs, stored tables, CSV import and export, and the shared folder."""

from __future__ import annotations

import bz2
import gzip
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelwright.jobs.panel_io import export_panel
from panelwright.sources.csv_tables import read_csv, read_written_csv, write_csv
from panelwright.sources.literals import literal_table
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.versions import (
    LIVE_MANIFEST,
    VersionedFolder,
    publish,
    read_published,
)
from panelwright.sources.workspace import shared_folder
from tests.comparison import sorted_rows
from tests.support import (
    inject_failure,
    get_max_partition_fraction,
    get_physical_plan,
    write_files,
)


def summed(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_rerun_publishes_new_version_without_deleting_files(spark, tmp_path):
    write_files(tmp_path, {"unrelated.txt": "keep"})
    publish(spark, str(tmp_path), {"numbers": spark.range(3)})
    publish(spark, str(tmp_path), {"numbers": spark.range(2)})
    assert sorted_rows(read_published(spark, str(tmp_path), "numbers")) == [(0,), (1,)]
    assert {path.name for path in tmp_path.iterdir()} == {
        "unrelated.txt",
        "v000001",
        "v000002",
    }


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published(spark, str(tmp_path), "a")
    publish(spark, str(tmp_path), {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        publish(
            spark,
            str(tmp_path),
            {"a": spark.range(9), "b": inject_failure(spark.range(9))},
        )
    assert read_published(spark, str(tmp_path), "a").count() == 1


def test_merge_is_idempotent_across_failures_and_compaction(spark, tmp_path):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), "key bigint, n bigint", summed, max_parts=2
        )

    def make_batch(num_keys):
        return spark.range(num_keys, numPartitions=1).selectExpr("id AS key", "1 AS n")

    assert open_table().read().isEmpty()
    sizes = [3000, 1, 1, 9000, 1]
    for batch_id, size in enumerate(sizes):
        if batch_id == 2:
            with pytest.raises(PySparkException):
                open_table().merge(inject_failure(make_batch(size)), batch_id)
        open_table().merge(make_batch(size), batch_id)
        open_table().merge(make_batch(size), batch_id)
        df, merged_sizes = open_table().read(), sizes[: batch_id + 1]
        assert df.agg(F.count("*"), F.sum("n")).first() == (
            max(merged_sizes),
            sum(merged_sizes),
        )
        assert len({Path(file).parent for file in df.inputFiles()}) <= 2
    assert sorted_rows(open_table().read(matching=make_batch(2).select("key"))) == [
        (0, 5),
        (1, 2),
    ]
    open_table().compact()
    assert "Exchange" not in get_physical_plan(open_table().read())
    assert sorted_rows(open_table().read()) == sorted_rows(df)


def test_merge_skips_version_listing_unless_manifest_is_truncated(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(
        spark, str(tmp_path), "key bigint, n bigint", summed, max_parts=2
    )
    batch_df = spark.sql("SELECT 1L AS key, 1L AS n")
    table.merge(batch_df, 0)
    with monkeypatch.context() as patch:
        patch.delattr(VersionedFolder, "entries")
        for batch_id in (*range(8), 3):
            table.merge(batch_df, batch_id)
        assert sorted_rows(table.read()) == [(1, 8)]
    assert len((tmp_path / LIVE_MANIFEST).read_text().split()) <= 4
    (tmp_path / LIVE_MANIFEST).write_text("v0000")
    table.merge(batch_df, 8)
    assert sorted_rows(table.read()) == [(1, 9)]


def test_lookup_prunes_partitions(spark, tmp_path):
    options = {"partition_by": "year", "sort_by": "key", "max_parts": 2}
    table = StoredTable(spark, str(tmp_path), "year bigint, key bigint", **options)
    for start in (0, 100, 200):
        table.append(
            spark.range(start, start + 100).selectExpr("id % 5 AS year", "id AS key")
        )
    df = table.read(
        matching=spark.sql("VALUES (3L, 8L), (3L, 208L), (9L, 1L) t(year, key)")
    )
    assert sorted_rows(df) == [(3, 8), (3, 208)]
    assert {Path(file).parent.name for file in df.inputFiles()} == {"partition=3"}
    assert table.read().count() == 300 and table.read(matching=df.limit(0)).isEmpty()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(2)
    alphabet = (
        "a ,\"\n\r\\\t#'\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{EVERGREEN TREE}"
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)]
    texts += [None, "NA", "null", "x" * 100_000]
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [(t, 2**63 - 1 - n, numbers[n % 7], texts[-n]) for n, t in enumerate(texts)]
    schema = "first string, id bigint, number double, last string"
    write_csv(literal_table(spark, rows, schema), str(tmp_path))
    actual = (
        read_written_csv(spark, str(tmp_path), schema).orderBy(F.desc("id")).collect()
    )
    assert [tuple(row) for row in actual] == rows


def test_export_panel_writes_standard_csv(spark, tmp_path):
    rows = [(1, 'a "b", c', math.nan), (2, "", 1.5), (3, "NA", None)]
    panel = literal_table(
        spark, rows, "row_id bigint, state string, income double"
    ).coalesce(1)
    export_panel(panel.limit(1), str(tmp_path))
    exported_df = export_panel(panel, str(tmp_path))
    (file,) = Path(VersionedFolder(spark, str(tmp_path)).require().path).glob("*.csv")
    assert file.read_text() == 'row_id,State,Income\n1,"a ""b"", c",\n2,,1.5\n3,NA,\n'
    assert sorted_rows(exported_df) == [
        (1, 'a "b", c', None),
        (2, None, 1.5),
        (3, "NA", None),
    ]


def test_explicit_schema_must_match_header(spark, tmp_path):
    write_csv(spark.sql("SELECT 1 AS a, 2 AS b"), str(tmp_path))
    with pytest.raises(Exception, match="does not conform"):
        read_written_csv(spark, str(tmp_path), "b int, a int").collect()


@pytest.mark.parametrize("note", ['say "hi"', "two\nlines"])
def test_read_csv_infers_schema_of_external_file(spark, tmp_path, note):
    pd.DataFrame({"n": [1, 2], "x": [0.5, None], "note": [note, "b"]}).to_csv(
        tmp_path / "t.csv"
    )
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert sorted_rows(df) == [(0, 1, 0.5, note), (1, 2, None, "b")]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    folder = write_files(tmp_path, {"1.csv": ",a,b\n0,1,2\n", "2.csv": ",a,b\n0,3,4\n"})
    assert sorted_rows(read_csv(spark, folder).select("b")) == [(2,), (4,)]
    write_files(tmp_path, {"3.csv": ",b,a\n0,6,5\n"})
    with pytest.raises(Exception, match="does not conform"):
        read_csv(spark, folder).collect()


def make_multiline_csv_records(start, stop, line_end="\n"):
    """Return CSV text with quoted multiline fields, along with the expected parsed rows."""
    rows = [(n, f'é{"x" * (n % 7)}\n{n},"b"\nend') for n in range(start, stop)]
    return (
        "".join('{},"{}"{}'.format(n, t.replace('"', '""'), line_end) for n, t in rows),
        rows,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path, line_end):
    text, rows = make_multiline_csv_records(0, 400, line_end)
    content = f'\N{BYTE ORDER MARK}n,"no\nte"{line_end}{text.rstrip()}'
    folder = write_files(tmp_path / "a folder 100%", {"long.csv": content})
    df = read_csv(spark, f"{folder}/long.csv", range_bytes=499)
    assert df.dtypes == [("n", "int"), ("no\nte", "string")]
    assert sorted_rows(df) == rows
    assert get_max_partition_fraction(df) < 0.4


def test_read_csv_unions_large_gzipped_and_small_files_with_same_header(
    spark, tmp_path
):
    parts = (
        make_multiline_csv_records(0, 200),
        make_multiline_csv_records(200, 900),
        make_multiline_csv_records(900, 902),
        make_multiline_csv_records(902, 904),
    )
    (large_text, gzip_text, small_text, glob_name_text), rows = zip(*parts, strict=True)
    texts = {
        "long.csv": large_text,
        "short.csv": small_text,
        "short [1].csv": glob_name_text,
    }
    files = {filename: "n,note\n" + text for filename, text in texts.items()}
    files["zipped.csv.gz"] = gzip.compress(f"n,note\n{gzip_text}".encode())
    df = read_csv(spark, write_files(tmp_path, files), range_bytes=1000)
    assert sorted_rows(df) == sum(rows, [])
    assert all(name.endswith(".parquet") for name in df.inputFiles())
    write_files(tmp_path, {"other.csv": "note,n\n" + large_text})
    with pytest.raises(Exception, match="does not conform"):
        read_csv(spark, str(tmp_path), range_bytes=1000).collect()


def test_quoted_text_is_read_unchanged(spark, tmp_path):
    folder = write_files(
        tmp_path, {"t.csv": 'n,text\r\n1,""\r\n2,\r\n3,"a\r\nb"\r\n4,""""\r\n'}
    )
    assert sorted_rows(read_csv(spark, folder)) == [
        (1, ""),
        (2, None),
        (3, "a\r\nb"),
        (4, '"'),
    ]


def test_large_csv_in_partition_directory_is_split_across_tasks(spark, tmp_path):
    text, rows = make_multiline_csv_records(0, 400)
    files = {"year=2011/a.csv.bz2": bz2.compress(f"n,note\n{text}".encode())}
    files |= {
        "year=2012/b.csv": "n,note\n400,x\n",
        "year=2013/c.csv": "n,note\n",
        "_SUCCESS": "",
    }
    df = read_csv(spark, write_files(tmp_path, files), range_bytes=499)
    assert sorted_rows(df) == [*[(*row, 2011) for row in rows], (400, "x", 2012)]
    assert get_max_partition_fraction(df) < 0.6


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
