"""Streaming jobs that consume full-row panel updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.dates import utc_day
from panelwright.model.features import NUMERIC_FEATURES
from panelwright.model.logistic import INCOMPLETE, SCORED, UNSEEN_STATE, LogisticModel
from panelwright.operators.reshape import union_tables
from panelwright.operators.skew import skew_aware_join
from panelwright.panel.labels import (
    AVERAGE,
    LABEL,
    RATE,
    crime_rate,
    label_against_baseline,
    yearly_averages,
)
from panelwright.panel.updates import (
    ENTRY_SCHEMA,
    KEY,
    has_key,
    rate_changes,
    panel_to_entries,
    updates_to_entries,
    winning_entries,
)
from panelwright.sources.actions import run_concurrently
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.versions import VersionedFolder, publish
from panelwright.streaming.feed import FeedJob, computed_once, deduplicate_stream

_STATUS_COUNTS = {
    "scored_rows": SCORED,
    "incomplete_rows": INCOMPLETE,
    "unseen_rows": UNSEEN_STATE,
}


class YearBaseline(FeedJob):
    """Incrementally updates and publishes yearly national averages as panel rows are upserted.

    The published table stores each year's sum of rates. Each micro-batch subtracts the old rates
    and adds the new ones, reading only the affected years and states.
    """

    _SUMS = "year int, state_count bigint, rate_count bigint, rate_sum decimal(38,0)"

    def __init__(self, spark: SparkSession, job_dir: str, panel: DataFrame) -> None:
        super().__init__(spark, job_dir)
        self._averages = VersionedFolder(spark, f"{job_dir}/averages")
        layout = {"partition_by": "year", "sort_by": "state"}
        self._rows = StoredTable(
            spark, f"{job_dir}/panel", ENTRY_SCHEMA, winning_entries, **layout
        )
        if not self._rows.exists():
            self._rows.merge(panel_to_entries(panel).filter(has_key()))
        if self._averages.current() is None:
            initial_deltas = _rate_sum_deltas(
                F.lit(True), F.lit(None).cast("bigint"), crime_rate()
            )
            self._publish([self._rows.read().select("year", *initial_deltas)])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return updates_to_entries(stream_df).filter(has_key())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            # Publish the averages first: they depend on the panel rows from before this batch.
            if self._averages.current(batch=batch_id) is None:
                existing_df = self._rows.read(matching=batch_df.select(*KEY).distinct())
                deltas = _rate_sum_deltas(
                    F.col("inserted"), F.col("old_rate"), F.col("new_rate")
                )
                deltas_df = rate_changes(existing_df, batch_df).select("year", *deltas)
                self._publish([self._published(), deltas_df], batch=batch_id)
            self._rows.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._published().drop("rate_sum")

    def _published(self) -> DataFrame:
        reader = self.spark.read.schema(f"{self._SUMS}, {AVERAGE} double")
        return reader.parquet(self._averages.require().path)

    def _publish(self, dfs: list[DataFrame], **tags: int) -> None:
        sums = [
            F.sum(name).alias(name)
            for name in ("state_count", "rate_count", "rate_sum")
        ]
        mean = F.try_divide(F.col("rate_sum").cast("double"), "rate_count")
        yearly_df = (
            union_tables(dfs)
            .groupBy("year")
            .agg(*sums)
            .withColumn(AVERAGE, F.round(mean))
        )
        current = self._averages.current()
        with self._averages.new_version(
            keep=[current] if current else [], **tags
        ) as version:
            yearly_df.write.parquet(version.path)


def _rate_sum_deltas(
    inserted: Column, old_rate: Column, new_rate: Column
) -> list[Column]:
    """Return the deltas to the yearly totals when a row changes from `old_rate` to `new_rate`."""
    old, new = (
        F.zeroifnull(rate).cast("decimal(38,0)") for rate in (old_rate, new_rate)
    )
    return [
        inserted.cast("int").alias("state_count"),
        (new_rate.isNotNull().cast("int") - old_rate.isNotNull().cast("int")).alias(
            "rate_count"
        ),
        (new - old).alias("rate_sum"),
    ]


class UpdateLabeller(FeedJob):
    """Labels each distinct update against the published average for its year.

    The averages are computed from the panel on the first run and stored, so all labels in a job
    directory use the same baseline.
    """

    def __init__(self, spark: SparkSession, job_dir: str, panel: DataFrame) -> None:
        super().__init__(spark, job_dir)
        rate_ddl = f"update_id bigint, year int, state string, {RATE} bigint"
        labelled_ddl = f"{rate_ddl}, {AVERAGE} double, {LABEL} double"
        self._averages = StoredTable(
            spark, f"{job_dir}/averages", f"year int, {AVERAGE} double"
        )
        self._labelled = StoredTable(spark, f"{job_dir}/labelled", labelled_ddl)
        self._set_aside = StoredTable(spark, f"{job_dir}/set_aside", rate_ddl)
        if not self._averages.exists():
            self._averages.append(yearly_averages(panel))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select("update_id", "year", "state", crime_rate().alias(RATE))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            baseline_df = self._averages.read()
            unmatched_df = skew_aware_join(batch_df, baseline_df, "year", "left_anti")
            run_concurrently(
                self.spark,
                lambda: self._labelled.append(
                    label_against_baseline(batch_df, baseline_df), batch_id
                ),
                lambda: self._set_aside.append(unmatched_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self._labelled.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined updates, whose year is null or missing from the panel."""
        return self._set_aside.read()


class UpdateScorer(FeedJob):
    """Scores each distinct update with a saved model and aggregates the scores by day.

    Each job directory is pinned to the model version from its first run, so any drift in the
    daily metrics comes from the data.
    """

    def __init__(self, spark: SparkSession, job_dir: str, model_dir: str) -> None:
        super().__init__(spark, job_dir)
        model_pin = VersionedFolder(spark, f"{job_dir}/model_in_use")
        if model_pin.current() is None:
            latest_version = VersionedFolder(spark, model_dir).require()
            publish(spark, model_pin.path, {}, model=latest_version.number)
        self._model = LogisticModel.load(
            spark, model_dir, model_pin.require().tags["model"]
        )
        scores_ddl = (
            "update_id bigint, received_at timestamp, year int, state string, status string, "
            "probability double, prediction double"
        )
        self._scores = StoredTable(spark, f"{job_dir}/scores", scores_ddl)
        counts_ddl = ", ".join(f"{name} bigint" for name in _STATUS_COUNTS)
        daily_ddl = f"day date, {counts_ddl}, probability_sum double"
        self._days = StoredTable(spark, f"{job_dir}/days", daily_ddl, _sum_by_day)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select(
                "update_id", "received_at", "year", "state", *NUMERIC_FEATURES
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            scored_df = self._model.score_known_states(batch_df)
            with computed_once(scored_df):
                self._days.merge(_daily_contributions(scored_df), batch_id)
                self._scores.append(scored_df, batch_id)

    def scores(self) -> DataFrame:
        """Return all processed updates with their status and score, if any."""
        return self._scores.read()

    def result(self) -> DataFrame:
        """Return update counts by status and the mean probability per UTC date received."""
        mean = F.try_divide("probability_sum", "scored_rows").alias("mean_probability")
        return self._days.read().select("day", *_STATUS_COUNTS, mean)


def _daily_contributions(scored_df: DataFrame) -> DataFrame:
    """Return each scored update's contribution to the daily totals."""
    counts = [
        (F.col("status") == s).cast("int").alias(name)
        for name, s in _STATUS_COUNTS.items()
    ]
    probability = F.col("probability").alias("probability_sum")
    return scored_df.select(utc_day("received_at").alias("day"), *counts, probability)


def _sum_by_day(terms: DataFrame) -> DataFrame:
    return terms.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in terms.drop("day").columns]
    )
