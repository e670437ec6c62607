"""Queries that evaluate the naive forecast, the baseline for trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.model.experiment import Experiment
from panelwright.operators import evaluation
from panelwright.panel import labels
from panelwright.panel.labels import LABEL
from panelwright.plans.shared import LABELLED_SQL, MODEL_ROWS_SQL
from panelwright.sources.literals import literal_table
from panelwright.sources.tables import read_table


def last_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each state's label from its deviation from the average in the previous year."""
    return labels.last_year_forecast(read_table(spark, data_dir, "state_years"))


LAST_YEAR_FORECAST_SQL = f"""
WITH {LABELLED_SQL},
gaps AS (SELECT state, year, max(gap) AS score FROM labelled WHERE rate IS NOT NULL GROUP BY ALL)
SELECT row_id, later.year, later.state, highercrime, score,
       if(score > 0, 1, 0)::DOUBLE AS prediction
FROM labelled later JOIN gaps ON gaps.state = later.state AND gaps.year = later.year - 1
WHERE rate IS NOT NULL
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast's confusion matrix."""
    return evaluation.confusion_matrix(last_year_forecast(spark, data_dir), label=LABEL)


CONFUSION_MATRIX_SQL = f"""
SELECT highercrime, count(*) FILTER (prediction = 0) AS pred_0,
       count(*) FILTER (prediction = 1) AS pred_1
FROM unnest([0, 1]::DOUBLE[]) classes(highercrime)
LEFT JOIN ({LAST_YEAR_FORECAST_SQL}) USING (highercrime) GROUP BY highercrime
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast's accuracy, precision, recall and F1 for the above-average class."""
    return evaluation.classification_metrics(
        last_year_forecast(spark, data_dir), label=LABEL
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT max(pred_0) FILTER (highercrime = 0) AS tn, max(pred_1) FILTER (highercrime = 0) AS fp,
       max(pred_0) FILTER (highercrime = 1) AS fn, max(pred_1) FILTER (highercrime = 1) AS tp,
       (tp + tn) / nullif(tn + fp + fn + tp, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM ({CONFUSION_MATRIX_SQL})
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast's exact ROC curve."""
    return evaluation.roc_curve(
        last_year_forecast(spark, data_dir), label=LABEL, score="score"
    )


ROC_CURVE_SQL = f"""
WITH counts AS (
    SELECT score, sum(highercrime) AS positives, sum(1 - highercrime) AS negatives
    FROM ({LAST_YEAR_FORECAST_SQL}) GROUP BY score
)
SELECT row_number() OVER falling AS point, score AS threshold,
       sum(negatives) OVER falling / nullif(sum(negatives) OVER (), 0) AS fpr,
       sum(positives) OVER falling / nullif(sum(positives) OVER (), 0) AS tpr
FROM counts WINDOW falling AS (ORDER BY score DESC)
UNION ALL SELECT 0, NULL, 0, 0
"""


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast's ROC curve, downsampled to about 1,000 points for plots, and its AUC."""
    forecast = last_year_forecast(spark, data_dir)
    return evaluation.downsampled_roc_curve(forecast, label=LABEL, score="score")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast's exact ROC AUC, overall and by year."""
    scopes = F.explode(F.array(F.lit("all"), F.col("year").cast("string")))
    return evaluation.area_under_roc(
        last_year_forecast(spark, data_dir).withColumn("scope", scopes),
        label=LABEL,
        score="score",
        keys=["scope"],
        groups=literal_table(spark, [("all",)], "scope string"),
    )


def _rank_sum_auc_sql(key: str) -> str:
    return f"""
    SELECT {key}, count(*) FILTER (highercrime = 1) AS positives,
           count(*) FILTER (highercrime = 0) AS negatives,
           (sum(mid_rank * highercrime) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {key} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {key}, score) - 1) / 2 AS mid_rank
          FROM scored)
    GROUP BY {key}
    """


AREA_UNDER_ROC_SQL = f"""
WITH scored AS (
    SELECT unnest(['all', year::VARCHAR]) AS scope, highercrime, score
    FROM ({LAST_YEAR_FORECAST_SQL})
    UNION ALL SELECT 'all', NULL, NULL
)
{_rank_sum_auc_sql("scope")}
"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of population, income and age for the above-average label."""
    return Experiment(read_table(spark, data_dir, "state_years")).feature_aucs()


FEATURE_AUC_SQL = f"""
WITH {MODEL_ROWS_SQL},
scored AS (
    SELECT unnest(['population', 'income', 'age']) AS feature, highercrime,
           unnest([population, income, age]::DOUBLE[]) AS score
    FROM model_rows
    UNION ALL SELECT unnest(['population', 'income', 'age']), NULL, NULL
)
{_rank_sum_auc_sql("feature")}
"""
