"""Tests for batch job validation, outputs and rerun behaviour."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelwright.jobs.build_panel import PanelInputs, build_panel
from panelwright.jobs.label_panel import label_panel
from panelwright.jobs.observation_store import ObservationStore
from panelwright.jobs.panel_io import read_panel, write_panel_csv
from panelwright.jobs.panel_store import PanelStore
from panelwright.jobs.predict import observations_to_predictions
from panelwright.jobs.publish_reports import publish_reports
from panelwright.jobs.score_updates import score_updates
from panelwright.jobs.train import train_and_evaluate
from panelwright.model.logistic import FULL_RIDGE, NO_PENALTY, LogisticModel
from panelwright.operators.schema import SchemaError
from panelwright.panel.assembly import unpivot_archive
from panelwright.panel.measures import POPULATION, Measure
from panelwright.plans import assembly, audits, stores
from panelwright.plans.shared import HOME_COUNTRY
from panelwright.sources.tables import read_table
from panelwright.sources.versions import VersionedFolder, read_published
from tests.comparison import assert_tables_equal, run_sql, sorted_rows
from tests.support import with_read_counter, inject_failure, write_files

SINGLE_PENALTY_GRID = [FULL_RIDGE]


def list_versions(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir())


def test_build_panel_saves_custom_scope_and_reports_missing_years(
    spark, awkward_dir, tmp_path
):
    result = build_panel(
        PanelInputs.read(spark, awkward_dir),
        str(tmp_path),
        parent="nowhere",
        place_type="Territory",
        measures=[POPULATION, Measure("years_old", "Median_Age_Person")],
        years=[2009, 2010, 2020],
    )
    assert result.absent_years == {"Count_Person": [2010], "Median_Age_Person": [2010]}
    saved = pd.concat(map(pd.read_csv, Path(result.version.path).glob("*.csv")))
    assert (
        ",".join(saved) == "place_id,Year,State,Population,years_old,State_Abbreviation"
    )
    assert sorted(saved.Year) == [2009, 2020] and set(saved.State) == {"alder"}


def test_us_postal_codes_replace_lookup_table(spark, awkward_dir, tmp_path):
    inputs = PanelInputs.read(spark, awkward_dir, us_codes=True)
    inputs = replace(
        inputs, place_properties=inputs.place_properties.replace("Alder", "Ohio")
    )
    panel = build_panel(inputs, str(tmp_path), parent=HOME_COUNTRY).rows.na.drop()
    assert sorted_rows(panel.select("state", "state_abbreviation").distinct()) == [
        ("Ohio", "OH")
    ]


def test_unpivoted_wide_table_matches_panel_for_unique_names(spark, sample_dir):
    panel = assembly.build_panel(spark, sample_dir).drop(
        "place_id", "state_abbreviation"
    )
    collisions_df = audits.name_collisions(spark, sample_dir).select(
        F.col("name").alias("state")
    )
    unpivoted_df = unpivot_archive(assembly.merge_measures(spark, sample_dir))
    unpivoted_df = unpivoted_df.select(
        *[F.col(name).cast(dtype) for name, dtype in panel.dtypes]
    )
    assert_tables_equal(
        *[
            df.na.drop().join(collisions_df, "state", "left_anti")
            for df in (panel, unpivoted_df)
        ]
    )


def test_panel_inputs_reject_invalid_schema_on_construction(spark, sample_dir):
    inputs = PanelInputs.read(spark, sample_dir)
    with pytest.raises(SchemaError, match="places: column parent_id is missing"):
        replace(inputs, places=inputs.places.drop("parent_id"))
    with pytest.raises(SchemaError, match="observations: column value is string"):
        replace(
            inputs, observations=inputs.observations.withColumn("value", F.lit("1"))
        )


def test_label_panel_matches_csv_headers_case_insensitively(spark, tmp_path):
    text = (
        ",YEAR,State,population,Income,Age,Crime\n"
        "0,2011.0,A,100.0,1,NA,29\n1,2011.0,B,998,1,,10\n"
        "2,2012,A,100,1,,25\n3,2012,B,1000,1,,250\n"
        "4,2013,A,0,1,,5\n5,2013,B,1000,1,,125\n6,,B,1,1,,1\n"
    )
    labelled_df = label_panel(
        spark, write_files(tmp_path, {"panel.csv": text}) + "/panel.csv"
    )
    assert labelled_df.select("row_id").distinct().count() == 6
    assert sorted_rows(labelled_df.drop("row_id")) == [
        (2011, "A", 100, 29, 28999, 15001.0, 1.0),
        (2011, "B", 998, 10, 1002, 15001.0, 0.0),
        (2012, "A", 100, 25, 25000, 25000.0, 0.0),
        (2012, "B", 1000, 250, 25000, 25000.0, 0.0),
        (2013, "A", 0, 5, None, 12500.0, 0.0),
        (2013, "B", 1000, 125, 12500, 12500.0, 0.0),
    ]


def test_dataframe_parquet_and_csv_inputs_produce_same_labels(
    spark, sample_dir, tmp_path
):
    panel = read_table(spark, sample_dir, "state_years")
    write_panel_csv(panel.repartition(3), str(tmp_path))
    expected = label_panel(spark, panel.toDF(*map(str.upper, panel.columns))).toArrow()
    assert_tables_equal(
        label_panel(spark, f"{sample_dir}/state_years.parquet"), expected
    )
    assert_tables_equal(label_panel(spark, str(tmp_path)), expected)


def test_read_panel_parses_csv_once_without_precision_loss(spark, tmp_path):
    text = (
        "Year,State,Population,Income,Age,Crime,note,NOTE\n"
        "2.011e3,A,9007199254740993.0,7,NA,1.5,x,y\n"
        " 2012 ,B,+5,0.25,30,2,,z\n"
    )
    panel = read_panel(spark, write_files(tmp_path, {"panel.csv": text}))
    assert all(name.endswith(".parquet") for name in panel.inputFiles())
    assert sorted_rows(
        panel.select("year", "population", "income", "age", "crime")
    ) == [
        (2011, 9007199254740993, 7.0, None, 1.5),
        (2012, 5, 0.25, 30.0, 2.0),
    ]


def test_read_panel_rejects_missing_columns_and_non_numeric_measures(
    spark, sample_dir, tmp_path
):
    panel = read_table(spark, sample_dir, "state_years")
    with pytest.raises(SchemaError, match="column crime is missing"):
        read_panel(spark, panel.drop("crime"))
    with pytest.raises(SchemaError, match="column population is string"):
        read_panel(spark, panel.withColumn("population", F.col("state")))
    non_numeric_csv = {
        "panel.csv": "Year,State,Population,Income,Age,Crime\n2011,A,many,1,1,1\n"
    }
    with pytest.raises(SchemaError, match="column population holds 'many'"):
        read_panel(spark, write_files(tmp_path, non_numeric_csv))


@pytest.mark.parametrize(
    ("record", "message"),
    [
        ("2011,A,1,000,29", "panel.csv: record 2 has 5 fields, not 4"),
        ("2011,A,1000", "record 2 has 3 fields"),
        ("2011.7,A,1000,29", "year holds 2011.7"),
        ("20110000000,A,1000,29", "year holds 20110000000"),
    ],
)
def test_rejects_malformed_record(spark, tmp_path, record, message):
    text = f"Year,State,Population,Crime\n2011,B,1000,20\n{record}\n"
    with pytest.raises(SchemaError, match=message):
        label_panel(spark, write_files(tmp_path, {"panel.csv": text}))


@pytest.mark.parametrize(("index", "first_id"), [(range(7, 307), 7), ([5] * 300, 0)])
def test_duplicate_rows_get_unique_ids(spark, tmp_path, as_if_large, index, first_id):
    lines = [
        f"{n},2011,{'AAB'[position % 3]},100,29\n" for position, n in enumerate(index)
    ]

    def get_row_ids(name, records):
        text = ",Year,State,Population,Crime\n" + "".join(records)
        labelled_df = label_panel(
            spark, write_files(tmp_path / name, {"panel.csv": text})
        )
        return sorted_rows(labelled_df.select("row_id", "state"))

    actual = get_row_ids("forwards", lines)
    assert [row_id for row_id, _ in actual] == list(range(first_id, first_id + 300))
    assert get_row_ids("backwards", lines[::-1]) == actual


def test_decimal_inputs_produce_same_rate_as_doubles(spark):
    panel = spark.sql(
        "SELECT 2011BD AS year, 'A' AS state, 100BD AS population, 29BD AS crime"
    )
    rates_df = label_panel(spark, panel).select("crime_per_hundred_thousand")
    assert (rates_df.dtypes[0][1], rates_df.first()[0]) == ("bigint", 28999)


@pytest.mark.parametrize(
    ("job", "most"), [(train_and_evaluate, 2), (publish_reports, 1)]
)
def test_model_jobs_limit_panel_scans(
    spark, awkward_dir, tmp_path, as_if_large, job, most
):
    panel, get_read_count = with_read_counter(
        read_table(spark, awkward_dir, "state_years")
    )
    job(spark, panel, str(tmp_path), grid=SINGLE_PENALTY_GRID)
    assert get_read_count() == most


def test_build_panel_scans_observations_once(spark, awkward_dir, tmp_path, as_if_large):
    inputs = PanelInputs.read(spark, awkward_dir)
    observations_df, get_read_count = with_read_counter(inputs.observations)
    build_panel(
        replace(inputs, observations=observations_df),
        str(tmp_path),
        parent=HOME_COUNTRY,
    )
    assert get_read_count() == 1


def test_saved_model_reproduces_best_model_scores(spark, sample_dir, tmp_path):
    panel = read_table(spark, sample_dir, "state_years")
    model_dir = str(tmp_path / "training")
    predictions_df = train_and_evaluate(
        spark, panel, model_dir, grid=SINGLE_PENALTY_GRID
    )["best_predictions"]
    columns = ["year", "state", "population", "income", "age", "probability"]
    updates_df = predictions_df.select(F.col("row_id").alias("update_id"), *columns)
    scored_df = score_updates(updates_df, model_dir, str(tmp_path / "scores"))["scored"]
    assert_tables_equal(scored_df.select(*updates_df.columns), updates_df)


def test_training_output_tables_match_summary(spark, sample_dir, tmp_path):
    panel = read_table(spark, sample_dir, "state_years")
    outputs = train_and_evaluate(spark, panel, str(tmp_path), grid=SINGLE_PENALTY_GRID)
    version_dir = VersionedFolder(spark, str(tmp_path)).require().path
    tables = {name: pd.read_parquet(f"{version_dir}/{name}") for name in outputs}
    summary = tables.pop("summary").iloc[0]
    assert {name: len(table) for name, table in tables.items()} == {
        "set_aside": panel.count() - summary.model_rows,
        "default_coefficients": summary.feature_count + 1,
        "default_predictions": summary.test_rows,
        "default_confusion": 2,
        "default_folds": 3,
        "candidates": 1,
        "best_predictions": summary.test_rows,
        "parameters": 1,
        "states": summary.feature_count - 3,
    }
    assert summary.set_aside_rows == len(tables["set_aside"]) > 0
    assert (
        tables["default_confusion"][["pred_0", "pred_1"]].to_numpy().sum()
        == summary.test_rows
    )
    assert (
        summary.best_reg_param == 1.0
        and summary.best_test_auc != summary.default_test_auc
    )


def test_rerun_replaces_reports_and_preserves_year_order(spark, sample_dir, tmp_path):
    panel = read_table(spark, sample_dir, "state_years")
    output_dir = str(tmp_path)
    publish_reports(
        spark, panel, output_dir, map_years=[2005], grid=SINGLE_PENALTY_GRID
    )
    publish_reports(
        spark,
        panel.where("year > 2010"),
        output_dir,
        map_years=[],
        grid=SINGLE_PENALTY_GRID,
    )
    version_dir = Path(VersionedFolder(spark, output_dir).require().path)
    assert not (version_dir / "above_2005").exists()
    assert pd.read_parquet(version_dir / "trend").year.tolist() == list(
        range(2011, 2020)
    )
    assert pd.read_parquet(version_dir / "change").year.tolist() == list(
        range(2012, 2020)
    )
    assert read_published(spark, output_dir, "metrics").count() == 8


def test_pipeline_reuses_completed_stages_and_reruns_partially_written_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def run_pipeline(inputs: PanelInputs, output_dir: Path):
        return observations_to_predictions(
            inputs, str(output_dir), parent=HOME_COUNTRY, grid=SINGLE_PENALTY_GRID
        ).toArrow()

    def failing_save(model, path, states, **tags):
        original_save(model, path, inject_failure(states), **tags)

    inputs = PanelInputs.read(spark, sample_dir)
    retry_dir = tmp_path / "b"
    original_save = LogisticModel.save
    expected = run_pipeline(inputs, tmp_path / "a")
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(LogisticModel, "save", failing_save)
        run_pipeline(inputs, retry_dir)

    unreadable_inputs = replace(
        inputs, observations=inject_failure(inputs.observations)
    )
    for _ in range(2):
        assert_tables_equal(run_pipeline(unreadable_inputs, retry_dir), expected)
    assert list_versions(retry_dir / "panel") == ["v000001"]
    assert list_versions(retry_dir / "model") == ["v000001-panel1", "v000002-panel1"]
    assert list_versions(retry_dir / "predictions") == ["v000001-model2"]


def test_pipeline_reruns_stages_when_parameters_change(spark, sample_dir, tmp_path):
    def run_pipeline(**overrides):
        options = {"parent": HOME_COUNTRY, "grid": SINGLE_PENALTY_GRID} | overrides
        df = observations_to_predictions(
            PanelInputs.read(spark, sample_dir), tmp_path, **options
        )
        version_counts = [
            len(list_versions(tmp_path / stage))
            for stage in ("panel", "model", "predictions")
        ]
        return {row.year for row in df.collect()}, version_counts

    assert run_pipeline() == (set(range(2011, 2020)), [1, 1, 1])
    assert run_pipeline(years=[2015]) == ({2015}, [2, 2, 2])
    assert run_pipeline(years=[2015], grid=[NO_PENALTY]) == ({2015}, [2, 3, 3])


def test_pipeline_reruns_after_append_to_input_table(spark, sample_dir, tmp_path):
    def run_pipeline():
        inputs = PanelInputs.read(spark, str(tmp_path))
        options = {"parent": HOME_COUNTRY, "grid": SINGLE_PENALTY_GRID}
        df = observations_to_predictions(inputs, str(tmp_path / "run"), **options)
        return {row.year for row in df.collect()}

    for name in ("places", "place_properties", "state_codes"):
        read_table(spark, sample_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    observations_df = read_table(spark, sample_dir, "observations")
    is_latest = F.col("date") == "2019"
    observations_df.where(~is_latest).write.parquet(f"{tmp_path}/observations.parquet")
    assert run_pipeline() == set(range(2011, 2019))
    observations_df.where(is_latest).write.parquet(
        f"{tmp_path}/observations.parquet", mode="append"
    )
    assert run_pipeline() == run_pipeline() == set(range(2011, 2020))
    assert len(list_versions(tmp_path / "run" / "panel")) == 2


def test_upsert_handles_out_of_order_replayed_and_failed_batches(
    spark, awkward_dir, tmp_path
):
    panel = read_table(spark, awkward_dir, "state_years")
    updates_df = read_table(spark, awkward_dir, "state_year_updates")
    is_newer = F.dayofmonth("received_at") > 2
    store = PanelStore(spark, str(tmp_path))
    store.start_from(panel)
    store.apply(updates_df.where(is_newer))
    before_failure = store.read().toArrow()
    with pytest.raises(PySparkException):
        store.apply(inject_failure(updates_df))
    assert_tables_equal(store.read(), before_failure)
    for batch_df in (updates_df.where(~is_newer), updates_df.where(~is_newer)):
        PanelStore(spark, str(tmp_path)).apply(batch_df)
    assert_tables_equal(store.read(), run_sql(awkward_dir, stores.UPSERT_PANEL_SQL))
    has_null_key = "state IS NULL OR year IS NULL"
    expected = (
        panel.where(has_null_key).count()
        + updates_df.where(has_null_key).distinct().count()
    )
    assert store.quarantined().count() == expected


def test_late_arriving_observations_do_not_overwrite_newer_ones(
    spark, awkward_dir, tmp_path
):
    df = read_table(spark, awkward_dir, "observations")
    is_newer = F.col("fetched_at") > "2021-03-03"
    store = ObservationStore(spark, str(tmp_path))
    for batch_df in (df.where(is_newer), df.where(~is_newer), df.where(~is_newer)):
        store.merge(batch_df)
    assert_tables_equal(
        store.read(), run_sql(awkward_dir, stores.REFRESH_OBSERVATIONS_SQL)
    )
