"""Binary classification metrics for any DataFrame of labels and scores or predictions.

Labels and predictions are 1.0 for the positive class and 0.0 for the negative class. Rows with a
missing score are excluded from ROC curves and AUC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.numbers import nan_to_null
from panelwright.operators.ordered import running_totals
from panelwright.operators.reshape import union_tables
from panelwright.sources.literals import literal_table

CLASSES = (0.0, 1.0)
PLOT_STEPS = 1000

# The (label, prediction) pair for each cell of the confusion matrix.
_CONFUSION_CELLS = {
    "tn": (0.0, 0.0),
    "fp": (0.0, 1.0),
    "fn": (1.0, 0.0),
    "tp": (1.0, 1.0),
}


def confusion_matrix(
    df: DataFrame, *, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Return the `pred_0` and `pred_1` counts per label; always two rows, never null."""
    labels_df = literal_table(
        df.sparkSession, [(c,) for c in CLASSES], f"{label} double"
    )
    return (
        union_tables([df.select(label, prediction), labels_df])
        .groupBy(label)
        .agg(
            *[
                F.count_if(F.col(prediction) == c).alias(f"pred_{c:.0f}")
                for c in CLASSES
            ]
        )
    )


def classification_metrics(
    df: DataFrame,
    *,
    label: str,
    prediction: str = "prediction",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute tn, fp, fn, tp, accuracy, precision, recall and f1 per group; null if undefined."""
    return _aggregate_metrics(df, keys, F.col(label), F.col(prediction), F.lit(1))


def threshold_metrics(
    df: DataFrame,
    *,
    label: str,
    probability: str = "probability",
    keys: Sequence[str] = (),
    steps: int = 100,
) -> DataFrame:
    """Compute `classification_metrics` at each `threshold` from 0 to 1, in `steps` equal steps.

    A row is predicted positive if its probability is strictly above the threshold. Rows are first
    counted by how many thresholds they exceed, so the result is exact and only counts are shuffled.
    """
    prob = nan_to_null(probability)
    nearest_step = F.rint(prob * steps)
    num_exceeded = (nearest_step + (prob > nearest_step / steps).cast("int")).alias(
        "passed"
    )
    counts = df.groupBy(*keys, label, num_exceeded).agg(F.count(prob).alias("rows"))
    counts_by_step = counts.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(steps)))
    )
    return _aggregate_metrics(
        counts_by_step.withColumn("threshold", F.col("step") / steps),
        [*keys, "threshold"],
        F.col(label),
        (F.col("step") < F.col("passed")).cast("double"),
        F.col("rows"),
    )


def area_under_roc(
    df: DataFrame,
    *,
    label: str,
    score: str,
    keys: Sequence[str] = (),
    groups: DataFrame | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `auc` (null without both classes) per group.

    AUC is the probability that a positive row scores above a negative one, with ties counting half.
    `groups` lists keys to include even if they have no scored rows. Set `bounded` if each group has
    few distinct scores.
    """
    steps = _roc_steps(df, label, score, keys, bounded)
    if groups is not None:
        steps = union_tables([steps, groups])
    positives, negatives = (
        F.zeroifnull(F.sum(name)) for name in ("positives", "negatives")
    )
    u_statistic = F.sum(
        F.col("negatives") * (F.col("positives_before") + F.col("positives") / 2)
    )
    return steps.groupBy(*keys).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(u_statistic, positives.cast("double") * negatives).alias("auc"),
    )


def roc_curve(df: DataFrame, *, label: str, score: str) -> DataFrame:
    """Return the exact ROC: `point` 0 at the origin, then one per distinct score, descending."""
    origin = literal_table(
        df.sparkSession,
        [(0, None, 0.0, 0.0)],
        "point bigint, threshold double, fpr double, tpr double",
    )
    points = _roc_steps(df, label, score).select(
        (F.col("steps_before") + 1).alias("point"), "threshold", *_step_end_rates()
    )
    return origin.unionByName(points)


def downsampled_roc_curve(
    df: DataFrame, *, label: str, score: str, steps: int = PLOT_STEPS
) -> DataFrame:
    """Return about `steps` points of the exact ROC (at most `2 * steps + 1`) and their `auc`.

    Along the curve, fpr + tpr increases from 0 to 2. That range is split into `steps` bins and the
    first point in each bin is kept, as are both endpoints of any segment longer than a bin. The
    AUC error is then at most 1 / `steps`. The result is empty unless both classes are present.
    """
    start = _step_start_rates()
    end = _step_end_rates()
    start_bin, end_bin = ((fpr + tpr) * (steps / 2) for fpr, tpr in (start, end))
    keep_start = (F.col("steps_before") == 0) | (end_bin - start_bin > 1)
    keep_end = (F.col("steps_total") <= steps) | (F.floor(end_bin) > F.floor(start_bin))
    endpoints = F.array(
        F.when(keep_start, F.struct(*start)), F.when(keep_end, F.struct(*end))
    )
    curve = (
        _roc_steps(df, label, score)
        .filter((F.col("positives_total") > 0) & (F.col("negatives_total") > 0))
        .select(F.explode(endpoints).alias("at"))
        .agg(F.sort_array(F.collect_set("at")).alias("points"))
    )
    return (
        curve.withColumn("auc", _trapezoidal_area(F.col("points")))
        .select(F.posexplode("points").alias("point", "at"), "auc")
        .select(F.col("point").cast("bigint"), "at.fpr", "at.tpr", "auc")
    )


def _aggregate_metrics(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    prediction: Column,
    weight: Column,
) -> DataFrame:
    """Compute confusion counts and derived metrics, counting each row `weight` times."""
    counts = [
        F.zeroifnull(
            F.sum(F.when((label == y_true) & (prediction == y_pred), weight))
        ).alias(name)
        for name, (y_true, y_pred) in _CONFUSION_CELLS.items()
    ]
    tn, fp, fn, tp = map(F.col, _CONFUSION_CELLS)
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    metrics = {
        "accuracy": F.try_divide(tp + tn, tn + fp + fn + tp),
        "precision": precision,
        "recall": recall,
        "f1": F.try_divide(2 * precision * recall, precision + recall),
    }
    return df.groupBy(*keys).agg(*counts).withColumns(metrics)


def _roc_steps(
    df: DataFrame,
    label: str,
    score: str,
    keys: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Return one row per group and distinct score, with class counts at and above that score."""
    # Drop missing scores after aggregating: filtering first would evaluate each score twice.
    counts = (
        df.select(*keys, label, nan_to_null(score).cast("double").alias("threshold"))
        .groupBy(*keys, "threshold")
        .agg(
            F.count_if(F.col(label) == 1.0).alias("positives"),
            F.count_if(F.col(label) == 0.0).alias("negatives"),
            F.least(F.count("threshold"), F.lit(1)).alias("steps"),
        )
        .filter(F.col("steps") == 1)
    )
    return running_totals(
        counts,
        keys=keys,
        order=[-F.col("threshold")],
        amounts=["positives", "negatives", "steps"],
        bounded=bounded,
    )


def _step_start_rates() -> list[Column]:
    return _roc_rates(F.col("negatives_before"), F.col("positives_before"))


def _step_end_rates() -> list[Column]:
    return _roc_rates(
        F.col("negatives_before") + F.col("negatives"),
        F.col("positives_before") + F.col("positives"),
    )


def _roc_rates(false_positives: Column, true_positives: Column) -> list[Column]:
    return [
        F.try_divide(false_positives, "negatives_total").alias("fpr"),
        F.try_divide(true_positives, "positives_total").alias("tpr"),
    ]


def _trapezoidal_area(points: Column) -> Column:
    def segment_area(point: Column, index: Column) -> Column:
        previous = F.get(points, index - 1)
        return F.zeroifnull((point.fpr - previous.fpr) * (point.tpr + previous.tpr) / 2)

    return F.aggregate(
        F.transform(points, segment_area), F.lit(0.0), lambda acc, x: acc + x
    )
