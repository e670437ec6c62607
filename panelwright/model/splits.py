"""Deterministic train, test and fold assignment, derived from key columns without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.draws import choice, uniform

TRAIN, TEST = "train", "test"


@dataclass(frozen=True)
class SplitConfig:
    """Split settings. Rows with equal `keys` stay together, so `state` holds out whole states."""

    keys: tuple[str, ...] = ("row_id",)
    train_share: float = 0.7
    seed: int = 3456
    folds: int = 3
    fold_seed: int = 789

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `split` and, for training rows, `fold`."""
        is_train = uniform(self.seed, *self.keys) < self.train_share
        return df.withColumns(
            {
                "split": F.when(is_train, TRAIN).otherwise(TEST),
                "fold": F.when(
                    is_train, choice(self.folds, self.fold_seed, *self.keys)
                ),
            }
        )


def train_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == TRAIN)


def select_test_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == TEST)
