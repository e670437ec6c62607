"""Feature encoding: one-hot state indicators, followed by unscaled population, income and age.

The number of states grows with the data, so the encoding is a lookup table joined to the input.
It is never collected into a single process.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.numbers import is_finite
from panelwright.operators.ordered import with_row_number
from panelwright.operators.skew import skew_aware_join
from panelwright.panel.labels import LABEL
from panelwright.sources.literals import literal_table
from panelwright.sources.workspace import materialise

NUMERIC_FEATURES = ("population", "income", "age")
INDICATOR_PREFIX = "stateVector_"


def has_features() -> Column:
    """Check that a row has the non-null state and finite numeric features needed for scoring."""
    return reduce(and_, map(is_finite, NUMERIC_FEATURES), F.col("state").isNotNull())


def is_model_row() -> Column:
    """Check that a row can be used for training: it needs all features, and a year for its label."""
    return F.col("year").isNotNull() & has_features()


def index_states(df: DataFrame) -> DataFrame:
    """Index states from 0 by descending frequency, breaking ties in code point order."""
    counts_df = df.groupBy("state").agg(F.count("*").alias("row_count"))
    return with_row_number(
        counts_df, order=[-F.col("row_count"), "state"], name="state_index"
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Maps features to vector indexes. `states` has the columns `state` and `state_index`."""

    states: DataFrame
    state_count: int

    @classmethod
    def fit(cls, df: DataFrame) -> FeatureEncoding:
        """Assign a feature index to each state in the model rows."""
        return cls.of(materialise(index_states(df), "state-indexes"))

    @classmethod
    def of(cls, states: DataFrame) -> FeatureEncoding:
        """Build an encoding from stored state indexes, such as those of a saved model."""
        return cls(states.select("state", "state_index"), states.count())

    @property
    def width(self) -> int:
        """The size of the feature vector."""
        return self.state_count + len(NUMERIC_FEATURES)

    @property
    def numeric_slots(self) -> dict[str, int]:
        """The vector index of each numeric feature."""
        return {
            name: idx for idx, name in enumerate(NUMERIC_FEATURES, self.state_count)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Return sparse vectors in long format: `row_id`, `idx`, `value`, `width` and the label.

        Unseen states get no indicator entry.
        """

        def build_entry(idx: Column, value: Column) -> Column:
            return F.struct(
                idx.cast("bigint").alias("idx"), value.cast("double").alias("value")
            )

        entries = F.array(
            build_entry(F.col("state_index"), F.lit(1)),
            *[
                build_entry(F.lit(idx), F.col(name))
                for name, idx in self.numeric_slots.items()
            ],
        )
        width = F.lit(self.width).cast("bigint")
        return (
            skew_aware_join(df, self.states, "state", "left")
            .select("row_id", F.inline(entries), width.alias("width"), LABEL)
            .filter(F.col("idx").isNotNull())
        )

    def names(self) -> DataFrame:
        """Return each feature's `idx`, `name`, `kind` and, for indicators, `state`."""
        indicators_df = self.states.select(
            F.col("state_index").alias("idx"),
            F.concat(F.lit(INDICATOR_PREFIX), "state").alias("name"),
            F.lit("binary").alias("kind"),
            "state",
        )
        numeric_df = literal_table(
            self.states.sparkSession,
            [
                (idx, name.capitalize(), "numeric", None)
                for name, idx in self.numeric_slots.items()
            ],
            "idx bigint, name string, kind string, state string",
        )
        return indicators_df.unionByName(numeric_df)
