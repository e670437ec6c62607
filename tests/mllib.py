"""MLlib reference feature pipeline and grid search, used to validate the library's fitted models.

MLlib collects the state names on the driver and sends them to every task, so this implementation
checks their cardinality first. `Experiment` has no such limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame

from panelwright.model.features import NUMERIC_FEATURES
from panelwright.model.logistic import NO_PENALTY, Penalty
from panelwright.model.tuning import DEFAULT_GRID
from panelwright.panel.labels import LABEL

MAX_STATES = 100_000


def fit_feature_pipeline(df: DataFrame, max_states: int = MAX_STATES) -> PipelineModel:
    """Fit a pipeline that adds `stateIndex`, `stateVector` and `features` to the model input."""
    num_states = df.select("state").distinct().count()
    if num_states > max_states:
        raise ValueError(
            f"{num_states} states are more than {max_states}; use FeatureEncoding instead"
        )
    stages = [
        StringIndexer(inputCol="state", outputCol="stateIndex"),
        OneHotEncoder(inputCol="stateIndex", outputCol="stateVector", dropLast=False),
        VectorAssembler(
            inputCols=["stateVector", *NUMERIC_FEATURES], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(df)


def build_estimator(penalty: Penalty = NO_PENALTY) -> LogisticRegression:
    """Build an MLlib estimator that minimises the same objective as `fit_logistic`."""
    return LogisticRegression(
        labelCol=LABEL, regParam=penalty.reg_param, elasticNetParam=penalty.elastic_net
    )


def build_cross_validator(
    grid: Sequence[Penalty] = DEFAULT_GRID, *, folds: int = 3, parallelism: int = 4
) -> CrossValidator:
    """Build an MLlib grid search that uses the folds assigned by `SplitConfig`."""
    estimator = build_estimator()
    return CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[
            {estimator.regParam: p.reg_param, estimator.elasticNetParam: p.elastic_net}
            for p in grid
        ],
        evaluator=BinaryClassificationEvaluator(labelCol=LABEL),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
    )
