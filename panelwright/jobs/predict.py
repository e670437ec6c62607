"""End-to-end pipeline from raw observations to predictions, resumable between stages."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.jobs.build_panel import PanelInputs, build_panel
from panelwright.jobs.panel_io import read_panel_csv
from panelwright.model.experiment import Experiment
from panelwright.model.features import has_features, index_states
from panelwright.model.logistic import LogisticModel, Penalty
from panelwright.model.splits import SplitConfig
from panelwright.model.tuning import DEFAULT_GRID
from panelwright.panel.labels import AVERAGE, LABEL, RATE
from panelwright.panel.measures import PANEL_YEARS
from panelwright.sources.actions import run_concurrently
from panelwright.sources.tables import fingerprint_files
from panelwright.sources.versions import VersionedFolder, publish, read_published

PANEL_SCHEMA = (
    "place_id string, year int, state string, population bigint, income double, age double, "
    "crime bigint, state_abbreviation string"
)


def observations_to_predictions(
    inputs: PanelInputs,
    run_folder: str,
    *,
    parent: str,
    place_type: str = "State",
    years: Sequence[int] = PANEL_YEARS,
    grid: Sequence[Penalty] = DEFAULT_GRID,
) -> DataFrame:
    """Build the panel, tune a model and score the panel, saving each stage in `run_folder`.

    Each folder identifies one run. Rerunning with the same folder reuses the completed `panel`,
    `model` and `predictions` stages. A stage is recomputed if it is partially written, or if its
    parameters, its upstream stage or the files in `inputs.paths` have changed. Places without a
    name are labelled but not scored.
    """
    spark = inputs.observations.sparkSession
    panels = VersionedFolder(spark, f"{run_folder}/panel")
    models = VersionedFolder(spark, f"{run_folder}/model")
    predictions = VersionedFolder(spark, f"{run_folder}/predictions")

    panel_params = {"parent": parent, "place_type": place_type, "years": sorted(years)}
    fingerprint = json.dumps(
        {**panel_params, "files": fingerprint_files(spark, inputs.paths)}
    )
    if not panels.is_reusable(fingerprint):
        panels.annotate(
            build_panel(inputs, panels.path, **panel_params).version, fingerprint
        )
    model_lineage = {"panel": panels.current().number}

    @cache
    def load_experiment() -> Experiment:
        panel = read_panel_csv(spark, panels.path, PANEL_SCHEMA)
        return Experiment(panel, SplitConfig(keys=("place_id", "year")))

    settings = json.dumps({"grid": [asdict(penalty) for penalty in grid]})
    if not models.is_reusable(settings, **model_lineage):
        experiment = load_experiment()
        search, states = run_concurrently(
            spark,
            lambda: experiment.search(grid),
            lambda: index_states(experiment.rows),
        )
        search.best_model.save(models.path, states, **model_lineage)
        models.annotate(models.require(), settings)
    prediction_lineage = {"model": models.current().number}

    if not predictions.is_reusable(**prediction_lineage):
        experiment, model = load_experiment(), LogisticModel.load(spark, models.path)
        split = F.when(has_features(), F.col("split")).alias("split")
        scored = model.score(experiment.split.assign(experiment.labelled)).select(
            "place_id",
            "year",
            "state",
            RATE,
            AVERAGE,
            LABEL,
            split,
            "probability",
            "prediction",
        )
        publish(spark, predictions.path, {"predictions": scored}, **prediction_lineage)
    return read_published(spark, predictions.path, "predictions")
