"""Fitted logistic regression model with per-state coefficients stored in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.model.features import NUMERIC_FEATURES, FeatureEncoding, has_features
from panelwright.operators.reshape import union_tables
from panelwright.operators.skew import skew_aware_join
from panelwright.sources.literals import literal_table
from panelwright.sources.versions import VersionedFolder, publish

SCORE_COLUMNS = ("margin", "probability", "prediction")
SCORED = "scored"
INCOMPLETE = "incomplete"
UNSEEN_STATE = "unseen_state"

_PARAMETERS_SCHEMA = ", ".join(
    f"{name} double"
    for name in ("reg_param", "elastic_net", "intercept", *NUMERIC_FEATURES)
)
_STATES_SCHEMA = "state string, state_index bigint, effect double"


@dataclass(frozen=True)
class Penalty:
    """An elastic-net penalty on standardised coefficients, added to the mean log loss.

    The parameters are equivalent to MLlib's `regParam` and `elasticNetParam`.
    """

    reg_param: float = 0.0
    elastic_net: float = 0.0

    def __post_init__(self) -> None:
        if not (self.reg_param >= 0 and 0 <= self.elastic_net <= 1):
            raise ValueError(
                f"need reg_param >= 0 and elastic_net from 0 to 1, got {self}"
            )

    def columns(self) -> list[Column]:
        """Return both hyperparameters as literal columns."""
        return [F.lit(float(value)).alias(name) for name, value in asdict(self).items()]

    @property
    def ridge(self) -> float:
        """The L2 weight, applied to half the sum of squared coefficients."""
        return self.reg_param * (1 - self.elastic_net)

    @property
    def lasso(self) -> float:
        """The L1 weight, applied to the sum of absolute coefficients."""
        return self.reg_param * self.elastic_net


NO_PENALTY = Penalty()
FULL_RIDGE = Penalty(1.0, 0.0)


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients for unscaled features. `effects` has one (`state`, `effect`) row per state."""

    penalty: Penalty
    intercept: float
    slopes: Mapping[str, float]
    effects: DataFrame

    def margin(self, effect: Column) -> Column:
        """Return a row's log odds given its state effect, or null if a feature is missing."""
        terms = [F.col(name) * slope for name, slope in self.slopes.items()]
        return F.when(
            has_features(), sum(terms, self.intercept + F.coalesce(effect, F.lit(0.0)))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `status`, `margin`, `probability` and `prediction`.

        Unseen states use a coefficient of 0. Rows with a missing feature get null scores.
        """
        status = (
            F.when(~has_features(), INCOMPLETE)
            .when(F.col("effect").isNull(), UNSEEN_STATE)
            .otherwise(SCORED)
        )
        joined_df = skew_aware_join(
            df, self.effects.select("state", "effect"), "state", "left"
        )
        scored_df = joined_df.withColumns(
            {"status": status, "margin": self.margin(F.col("effect"))}
        )
        return _with_prediction(scored_df.drop("effect"))

    def score_known_states(self, df: DataFrame) -> DataFrame:
        """Like `score`, but return null scores for unseen states."""
        return self.score(df).withColumns(
            {
                name: F.when(F.col("status") == SCORED, F.col(name))
                for name in SCORE_COLUMNS
            }
        )

    def coefficients(self, encoding: FeatureEncoding) -> DataFrame:
        """Return `idx`, `name` and `coefficient` for each feature in the encoding."""
        slopes = [
            F.when(F.col("idx") == idx, self.slopes[name])
            for name, idx in encoding.numeric_slots.items()
        ]
        return (
            encoding.names()
            .join(self.effects, "state", "left")
            .select(
                "idx",
                "name",
                F.coalesce(*slopes, "effect", F.lit(0.0)).alias("coefficient"),
            )
        )

    def parameters(self, encoding: FeatureEncoding) -> DataFrame:
        """Return the coefficients, plus the intercept at index -1."""
        intercept_df = literal_table(
            self.effects.sparkSession,
            [(-1, "intercept", self.intercept)],
            "idx bigint, name string, coefficient double",
        )
        return intercept_df.unionByName(self.coefficients(encoding))

    def save(self, path: str, states: DataFrame, **tags: int) -> None:
        """Save to `path`, replacing the current model. `states` maps `state` to `state_index`."""
        publish(states.sparkSession, path, self.tables(states), **tags)

    def tables(self, states: DataFrame) -> dict[str, DataFrame]:
        """Return the tables `save` writes. Any output containing them can be loaded as a model."""
        spark = states.sparkSession
        slopes = [self.slopes[name] for name in NUMERIC_FEATURES]
        parameters = (
            self.penalty.reg_param,
            self.penalty.elastic_net,
            self.intercept,
            *slopes,
        )
        effects_df = states.join(
            self.effects.select("state", "effect"), "state", "left"
        ).select(
            "state", "state_index", F.coalesce("effect", F.lit(0.0)).alias("effect")
        )
        return {
            "parameters": literal_table(spark, [parameters], _PARAMETERS_SCHEMA),
            "states": effects_df,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> LogisticModel:
        """Load a saved model (latest version by default). Its `effects` include `state_index`."""
        version_path = VersionedFolder(spark, path).require(version).path
        params = (
            spark.read.schema(_PARAMETERS_SCHEMA)
            .parquet(f"{version_path}/parameters")
            .first()
        )
        return cls(
            Penalty(params.reg_param, params.elastic_net),
            params.intercept,
            {name: params[name] for name in NUMERIC_FEATURES},
            spark.read.schema(_STATES_SCHEMA).parquet(f"{version_path}/states"),
        )


def score_models_wide(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Add `<name>_margin`, `_probability` and `_prediction` for every model using a single join."""
    columns = {name: f"_effect_{i}" for i, name in enumerate(models)}
    model_dfs = [
        m.effects.select("state", F.col("effect").alias(columns[n]))
        for n, m in models.items()
    ]
    effects_df = (
        union_tables(model_dfs)
        .groupBy("state")
        .agg(*[F.max(c).alias(c) for c in columns.values()])
    )
    scored_df = skew_aware_join(df, effects_df, "state", "left")
    for name, model in models.items():
        margin = model.margin(F.col(columns[name]))
        scored_df = _with_prediction(
            scored_df.withColumn(f"{name}_margin", margin), f"{name}_"
        )
    return scored_df.drop(*columns.values())


def unpivot_scores(scored_df: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Unpivot each `score_models_wide` row into one row per `model`, with its `SCORE_COLUMNS`."""
    score_structs = [
        F.struct(
            F.lit(name).alias("model"),
            *[F.col(f"{name}_{s}").alias(s) for s in SCORE_COLUMNS],
        )
        for name in model_names
    ]
    return scored_df.select("*", F.inline(F.array(*score_structs)))


def score_models_long(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Return one row per input row and `model`, with that model's `SCORE_COLUMNS`."""
    scored_df = unpivot_scores(score_models_wide(df, models), models)
    return scored_df.drop(
        *[f"{name}_{score}" for name in models for score in SCORE_COLUMNS]
    )


def _with_prediction(df: DataFrame, prefix: str = "") -> DataFrame:
    margin_col, probability_col, prediction_col = (
        prefix + name for name in SCORE_COLUMNS
    )
    probability_df = df.withColumn(probability_col, 1 / (1 + F.exp(-F.col(margin_col))))
    return probability_df.withColumn(
        prediction_col, (F.col(probability_col) > 0.5).cast("double")
    )
