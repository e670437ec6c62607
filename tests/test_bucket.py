"""Tests for directory-backed buckets: listing, byte-range reads and statistics files."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import lzma
import math
import random
import zipfile
import zlib

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelwright.bucket import profile
from panelwright.bucket.files import Bucket, explode_records
from panelwright.bucket.panel_files import checked_records
from panelwright.jobs.load_deliveries import load_panel_files
from panelwright.jobs.profile_bucket import profile_bucket, profile_folder
from panelwright.operators.describe import NUMBER_STATISTICS
from panelwright.sources.csv_tables import read_csv
from panelwright.sources.literals import literal_table
from panelwright.sources.object_folder import list_objects, write_objects
from panelwright.sources.tables import SCHEMAS, read_table
from panelwright.sources.versions import read_published
from tests.awkward_tables import CSV_FILES, OTHER_FILES, START
from tests.comparison import assert_tables_equal, sorted_rows
from tests.support import (
    with_read_counter,
    get_max_partition_fraction,
    get_physical_plan,
    settings,
    write_files,
)


def make_table_bucket(spark, contents):
    rows = [(key, START, body) for key, body in contents.items()]
    return Bucket.from_table(literal_table(spark, rows, SCHEMAS["bucket_objects"]))


def read_data_rows(bucket):
    return explode_records(bucket.blocks()).drop("modified_at")


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "a bucket [1] 100%", CSV_FILES | OTHER_FILES)


def test_folder_listing_preserves_object_keys(spark, root):
    listing_df = Bucket.from_folder(spark, root).files.select(
        "object_key", "size_bytes"
    )
    assert sorted_rows(listing_df) == sorted(
        (k, len(body.encode())) for k, body in CSV_FILES.items()
    )


@pytest.mark.parametrize("range_bytes", [97, 128])
def test_range_reads_match_whole_file_reads(spark, tmp_path, range_bytes):
    quoted = "".join(f'{n},"é{"x" * (n % 11)}\n""\r\n,{n}"\r\n' for n in range(300))
    contents = CSV_FILES | {
        "late header.csv": "\n" * 400 + 'id,"no\nte"\n' + quoted.rstrip()
    }
    ranged_bucket = Bucket.from_folder(
        spark, write_files(tmp_path, contents), range_bytes=range_bytes
    )
    table_bucket = make_table_bucket(spark, contents)
    assert ranged_bucket.parts.count() > 60
    assert_tables_equal(read_data_rows(ranged_bucket), read_data_rows(table_bucket))
    assert_tables_equal(
        profile.compute_column_statistics(ranged_bucket),
        profile.compute_column_statistics(table_bucket),
    )


def test_gzip_profile_matches_uncompressed_profile(spark, tmp_path):
    text = "n,note\n" + "".join(f'{n},"two\nlines"\n' for n in range(200))
    compressed = gzip.compress(text.encode())
    root = write_files(tmp_path, {"deep/a.csv.gz": compressed})
    bucket = Bucket.from_folder(spark, root, range_bytes=1000)
    assert (
        bucket.files.first().size_bytes == len(compressed) and bucket.parts.count() > 2
    )
    expected = make_table_bucket(spark, {"deep/a.csv.gz": text})
    assert_tables_equal(
        profile.compute_column_statistics(bucket),
        profile.compute_column_statistics(expected),
    )


@pytest.mark.parametrize("range_bytes", [1, 4, 7, 64])
def test_quote_and_newline_parsing_is_independent_of_range_size(
    spark, tmp_path, range_bytes
):
    # Randomly generated test input, most of which is malformed CSV.
    rng = random.Random(range_bytes)
    prefixes = ["", "\N{BYTE ORDER MARK}"]
    texts = ["".join(rng.choices('""",\n\n\réa', k=90)) for _ in range(60)]
    contents = {f"{i}.csv": prefixes[i % 2] + text for i, text in enumerate(texts)}
    ranged_bucket = Bucket.from_folder(
        spark, write_files(tmp_path, contents), range_bytes=range_bytes
    )
    assert_tables_equal(
        read_data_rows(ranged_bucket),
        read_data_rows(make_table_bucket(spark, contents)),
    )


@pytest.mark.parametrize("range_bytes", [50, 128, 2**20])
def test_long_fields_and_unescaped_quotes_match_csv_reader(
    spark, tmp_path, range_bytes
):
    text = (
        'n,note\n0,"'
        + "one, long\n" * 200
        + '"\n1,5" pipe\n'
        + '2,"two\r\nlines"\n' * 200
    )
    root = write_files(tmp_path, {"a.csv": text})
    expected = list(csv.reader(io.StringIO(text, newline="")))[1:]
    records_df = read_data_rows(
        Bucket.from_folder(spark, root, range_bytes=range_bytes)
    ).orderBy("row_index")
    assert [row.fields for row in records_df.collect()] == expected
    csv_df = read_csv(spark, root, infer_types=False, range_bytes=range_bytes)
    assert sorted_rows(csv_df) == list(map(tuple, expected))


def zipped(*members):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for i, data in enumerate(members):
            archive.writestr(f"{i}.csv", data)
    return buffer.getvalue()


def test_reads_all_codecs_and_reports_unreadable_files(spark, tmp_path):
    data = b"Year,State,Population,Income,Age,Crime\n" + b"2011,A,1,2,,4\n" * 500
    compressed = {
        "gz": gzip.compress(data),
        "BZ2": bz2.compress(data),
        "xz": lzma.compress(data),
    }
    compressed |= {"zip": zipped(data), "deflate": zlib.compress(data)}
    compressed |= {
        codec: pa.compress(data, codec, asbytes=True) for codec in ("zstd", "lz4")
    }
    valid_files = {f"whole.csv.{ext}": content for ext, content in compressed.items()}
    # Synthetic files that are deliberately corrupt or unsupported.
    invalid_files = {
        f"cut.csv.{ext}": content[:-12] for ext, content in compressed.items()
    }
    invalid_files |= {
        "two.csv.zip": zipped(data, data),
        "none.csv.gz": b"",
        "other.csv.7z": data,
    }
    root = write_files(tmp_path / "in", valid_files | invalid_files)

    result = profile_folder(spark, root, str(tmp_path / "reports"))
    expected = [(key, 500, 6, 500, 500, "ok") for key in valid_files]
    expected += [(key, None, None, None, None, "unreadable") for key in invalid_files]
    assert sorted_rows(result.summaries.drop("modified_at")) == sorted(expected)
    assert {row.object_key for row in result.unreadable.collect() if row.reason} == set(
        invalid_files
    )
    assert len(list(tmp_path.glob("in/*_stats.csv"))) == len(valid_files)
    loaded = load_panel_files(Bucket.from_folder(spark, root), str(tmp_path / "loaded"))
    assert [df.count() for df in loaded.values()] == [
        500 * len(valid_files),
        0,
        len(invalid_files),
    ]


def test_clears_stale_statistics_for_emptied_or_corrupt_files(spark, tmp_path):
    root = tmp_path / "in"
    reports_dir = str(tmp_path / "reports")
    for text, compressed in (("a\n1\n", gzip.compress(b"a\n1\n")), ("", b"not gzip")):
        profile_folder(
            spark,
            write_files(root, {"a.csv": text, "b.csv.gz": compressed}),
            reports_dir,
        )
        assert [len(pd.read_csv(path)) for path in root.glob("*_stats.csv")] == [
            bool(text)
        ] * 2


def test_listing_spans_batches_without_opening_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("panelwright.sources.object_folder.ENTRIES_PER_BATCH", 2)
    keys = [f"{i}.csv{ext}" for i in range(3) for ext in ("", ".gz")]
    listing_df = list_objects(
        spark, write_files(tmp_path, dict.fromkeys(keys, "a\n" * 100))
    )
    missing_root_df = listing_df.withColumn("root", F.lit("file:///nowhere"))
    files = Bucket.from_objects(missing_root_df, range_bytes=10).files
    assert sorted(row.object_key for row in files.collect()) == keys


def test_profiling_scans_bucket_once(spark, awkward_dir, tmp_path, as_if_large):
    objects, get_scan_count = with_read_counter(
        read_table(spark, awkward_dir, "bucket_objects")
    )
    profile_bucket(Bucket.from_table(objects), str(tmp_path / "a"), str(tmp_path / "b"))
    assert get_scan_count() == 1


def test_empty_folder_has_no_files_and_missing_folder_raises(spark, tmp_path):
    assert profile.shapes(Bucket.from_folder(spark, str(tmp_path))).isEmpty()
    with pytest.raises(FileNotFoundError, match="absent"):
        Bucket.from_folder(spark, str(tmp_path / "absent"))


def test_corrupt_files_do_not_fail_job_or_affect_other_files(spark, tmp_path):
    # Synthetic files that are deliberately corrupt.
    corrupt_files = {
        "unclosed.csv": 'a,b\n"open,1\n' + "2,3\n" * 100,
        "bytes.csv.gz": bytes(range(256)) * 2,
        "cut short.csv.gz": gzip.compress(b"a\n1\n" * 50)[:-9],
        "lone.csv": "a\rb\r\r\n \n",
    }
    root = write_files(tmp_path, corrupt_files | {"sound.csv": "a\n1\n3\n"})
    bucket = Bucket.from_folder(spark, root, range_bytes=64)
    shapes = {key: shape for key, *shape in profile.shapes(bucket).collect()}
    unreadable = sorted(row.object_key for row in bucket.unreadable.collect())
    assert unreadable == ["bytes.csv.gz", "cut short.csv.gz"]
    assert len(shapes) == 3 and (shapes["sound.csv"], shapes["unclosed.csv"]) == (
        [2, 1],
        [101, 2],
    )
    assert bucket.parts.where("object_key = 'unclosed.csv'").count() > 5
    means = {
        row.object_key: row.mean
        for row in profile.compute_column_statistics(bucket).collect()
    }
    assert means["sound.csv"] == 2.0


def test_statistics_sidecars_are_written_and_excluded_from_profiling(
    spark, root, tmp_path
):
    initial_statistics = profile_folder(
        spark, root, str(tmp_path / "reports")
    ).statistics.toArrow()
    rerun = profile_folder(spark, root, str(tmp_path / "reports"))
    expected = make_table_bucket(spark, CSV_FILES)
    assert_tables_equal(initial_statistics, profile.compute_column_statistics(expected))
    assert_tables_equal(rerun.statistics, initial_statistics)
    assert_tables_equal(rerun.shapes, profile.shapes(expected))
    assert_tables_equal(rerun.rows_with_nulls, profile.rows_with_nulls(expected))
    sidecar_pdf = pd.read_csv(f"{root}/constant.csv_stats.csv")[
        ["column_name", "null_count", "mean"]
    ]
    assert sidecar_pdf.values.tolist() == [["x", 0, 0.1], ["y", 2, 5]]


def test_prevents_path_traversal_outside_statistics_root(spark, tmp_path):
    keys = ["../up.csv", "/top.csv", "a//b.csv", "x" * 300 + ".csv"]
    keys += ["a.csv", "a.csv_stats.csv/b.csv"]
    bucket = make_table_bucket(spark, dict.fromkeys(keys, "a\n1\n"))
    root = tmp_path / "in" / "side"
    statistics = profile_bucket(bucket, str(root), str(tmp_path / "reports")).statistics
    assert sorted(row.object_key for row in statistics.collect()) == sorted(keys)
    paths_by_key = dict(
        read_published(spark, str(tmp_path / "reports"), "statistics_files").collect()
    )
    assert all((root / paths_by_key[key]).is_file() for key in keys)
    assert [path.name for path in root.parent.iterdir()] == ["side"]
    with pytest.raises(PySparkException, match="not a path below the root"):
        write_objects(bucket.parts.select("object_key", "body"), str(root))


def test_inferred_types_and_statistics_match_pandas(spark):
    body = (
        "n,x,flag,word,none\n1,0.5,True,b,\n2,NA,false,a,\n4,2e1,TRUE,b,\n9,-3,True,,\n"
    )
    pdf = pd.read_csv(io.StringIO(body))
    type_mapping = {
        "int64": "long",
        "float64": "double",
        "bool": "boolean",
        "object": "string",
    }
    for row in profile.compute_column_statistics(
        make_table_bucket(spark, {"t.csv": body})
    ).collect():
        column = pdf[row.column_name]
        assert (row.data_type, row.null_count) == (
            type_mapping[column.dtype.name],
            column.isna().sum(),
        )
        if row.data_type in ("long", "double"):
            actual = [
                math.nan if row[name] is None else row[name]
                for name in NUMBER_STATISTICS
            ]
            assert actual == pytest.approx(column.describe().tolist()[1:], nan_ok=True)
        elif row.data_type == "string":
            assert [row.unique_count, row.top, row.freq] == column.describe().tolist()[
                1:
            ]


def test_large_file_is_spread_across_partitions(spark):
    bucket = make_table_bucket(spark, {"long.csv": "a,b,c,d,e,f,g,h,i,j\n" * 100_000})
    assert get_max_partition_fraction(read_data_rows(bucket)) < 0.4


def test_block_contains_only_its_own_records(spark):
    # Copying all of the file's records into each block would need over 4 GB in one task.
    bucket = make_table_bucket(
        spark, {"long.csv": "a," * 999 + "a\n" + "1\n" * 100_000}
    )
    records_df = explode_records(
        bucket.changed(evenly_read=True).blocks().drop("header")
    )
    assert records_df.agg(F.sum(F.size("fields")), F.max("row_index")).first() == (
        100_000,
        99_999,
    )


@pytest.mark.parametrize(
    "work", [profile.rows_with_nulls, profile.type_drift, checked_records]
)
def test_evenly_partitioned_input_is_not_repartitioned(
    spark, awkward_dir, monkeypatch, work
):
    objects = read_table(spark, awkward_dir, "bucket_objects")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        shuffled_df = work(Bucket.from_table(objects))
        monkeypatch.setattr("panelwright.bucket.files.MAX_BODY_BYTES", 100)
        unshuffled_df = work(Bucket.from_table(objects))
        plan = get_physical_plan(unshuffled_df)
        assert (
            "REPARTITION" in get_physical_plan(shuffled_df)
            and "REPARTITION" not in plan
        )
        assert plan.count("StartsWith(body") == 1
        assert_tables_equal(unshuffled_df, shuffled_df)


def test_column_statistics_do_not_shuffle_cells_for_typical_files(spark):
    statistics = profile.compute_column_statistics(make_table_bucket(spark, CSV_FILES))
    assert get_physical_plan(statistics).count("Exchange") == 1


def test_each_panel_record_is_loaded_or_quarantined_once(spark, root, tmp_path):
    output_dir = str(tmp_path / "loaded")
    bucket = Bucket.from_folder(spark, root)
    for _ in range(2):
        load_panel_files(bucket, output_dir)
    assert [
        row[1:] for row in sorted_rows(read_published(spark, output_dir, "panel"))
    ] == [
        (2011, "Alder", 100, 10.5, 30.0, 29, "AL"),
        (2011, "Alder", 100, 10.5, 30.0, 29, "AL"),
        (2012, " Birch, North ", 2000, None, None, 0, None),
        (2019, "Cedar", 50, 9.0, 40.0, 5, None),
    ]
    invalid_columns = ["year", "year", "year", "population", "income", "age", "crime"]
    assert [
        row[1:] for row in sorted_rows(read_published(spark, output_dir, "quarantine"))
    ] == [
        *[
            (index, 8, "bad_number", name)
            for index, name in enumerate(invalid_columns, 3)
        ],
        (10, 6, "field_count", None),
        (11, 9, "field_count", None),
    ]
