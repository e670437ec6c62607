"""Run the library's jobs and queries from the command line."""

from __future__ import annotations

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwright.bucket.files import Bucket
from panelwright.jobs.build_panel import PanelInputs, build_panel
from panelwright.jobs.label_panel import label_panel
from panelwright.jobs.load_deliveries import load_panel_files
from panelwright.jobs.observation_store import ObservationStore
from panelwright.jobs.panel_io import export_panel, read_panel
from panelwright.jobs.panel_store import PanelStore
from panelwright.jobs.predict import observations_to_predictions
from panelwright.jobs.profile_bucket import profile_folder
from panelwright.jobs.publish_reports import publish_reports
from panelwright.jobs.score_updates import save_model, save_tuned_model, score_updates
from panelwright.jobs.train import publish_predictions, train_and_evaluate
from panelwright.operators.schema import SchemaError
from panelwright.panel.measures import MEASURES, PANEL_YEARS, Measure
from panelwright.plans import catalogue
from panelwright.session import build_session
from panelwright.sources.tables import read_table, stream_table
from panelwright.sources.versions import publish
from panelwright.streaming.objects import FileProfiler
from panelwright.streaming.observations import FetchMonitor, PanelAssembly
from panelwright.streaming.updates import UpdateLabeller, UpdateScorer, YearBaseline

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_PATH_HELP = {
    "data_dir": "folder that holds the input tables as <name>.parquet",
    "panel": "the panel, as Parquet or as CSV with a header",
    "updates": "replacement rows for the panel, as Parquet",
    "fetches": "a batch of observations, as Parquet",
    "root": "folder or bucket that holds the CSV files",
    "model": "folder of the saved model, or the output of train",
    "store": "folder of the stored table",
    "output": "folder for the result",
}
_STREAM_SOURCE_TABLES = {
    "panel": "observations",
    "fetches": "observations",
    "baseline": "state_year_updates",
    "labels": "state_year_updates",
    "scores": "state_year_updates",
    "files": "bucket_objects",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its main result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    # Without spark-submit, all tasks share one heap, and Spark's default suits a single core.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", f"{os.cpu_count() or 1}g")
    try:
        result = args.run(build_session(f"panelwright {args.command}"), args)
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"error: {error}\n")
    if args.show:
        result.show(args.show, truncate=40)


def _build_panel(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the place-by-year panel from observations and save it as CSV."""
    inputs = PanelInputs.read(spark, args.data_dir, us_codes=args.us_codes)
    return build_panel(
        inputs,
        args.output,
        measures=args.measure or MEASURES,
        **_get_scope_options(args),
    ).rows


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a panel as CSV."""
    return export_panel(read_panel(spark, args.panel), args.output)


def _label(spark: SparkSession, args: Arguments) -> DataFrame:
    """Flag the states whose crime rate is above their year's average."""
    return label_panel(spark, args.panel, args.output)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit, cross-validate and tune the classifier, and report its quality."""
    return train_and_evaluate(spark, args.panel, args.output)["summary"]


def _review(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store each row's inputs beside the untuned and the tuned model's predictions."""
    return publish_predictions(spark, args.panel, args.output)["predictions"]


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the tables behind the charts, the maps and the model report."""
    return publish_reports(spark, args.panel, args.output)["trend"]


def _predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Go from observations to predictions, reusing the stages already in the output."""
    inputs = PanelInputs.read(spark, args.data_dir, us_codes=args.us_codes)
    return observations_to_predictions(inputs, args.output, **_get_scope_options(args))


def _fit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a ridge model on a whole panel, or tune one on its train rows, and save it."""
    return (save_tuned_model if args.tune else save_model)(
        spark, args.panel, args.model
    ).effects


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score updates with a saved model."""
    return score_updates(spark.read.parquet(args.updates), args.model, args.output)[
        "scored"
    ]


def _profile(spark: SparkSession, args: Arguments) -> DataFrame:
    """Describe every CSV file below a root and save each one's statistics."""
    found = profile_folder(
        spark, args.root, args.output, statistics_root=args.statistics_root
    )
    return found.statistics


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the panel CSV files below a root into one table, with a quarantine."""
    return load_panel_files(Bucket.from_folder(spark, args.root), args.output)["panel"]


def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge replacement rows into a stored panel."""
    store = PanelStore(spark, args.store)
    if args.start_from:
        store.start_from(read_panel(spark, args.start_from))
    store.apply(spark.read.parquet(args.updates))
    if args.compact:
        store.compact()
    return store.read()


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of fetches into the stored latest observations."""
    store = ObservationStore(spark, args.store)
    store.merge(spark.read.parquet(args.fetches))
    if args.compact:
        store.compact()
    return store.read()


def _follow(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the files that land in an input table."""
    jobs = {
        "panel": lambda: PanelAssembly(spark, args.output),
        "fetches": lambda: FetchMonitor(spark, args.output),
        "baseline": lambda: YearBaseline(
            spark, args.output, _read_state_years(spark, args)
        ),
        "labels": lambda: UpdateLabeller(
            spark, args.output, _read_state_years(spark, args)
        ),
        "scores": lambda: UpdateScorer(
            spark, args.output, args.model or f"{args.output}/model"
        ),
        "files": lambda: FileProfiler(spark, args.output),
    }
    job = jobs[args.job]()
    feed = stream_table(spark, args.data_dir, _STREAM_SOURCE_TABLES[args.job])
    job.start(feed, every=args.every).awaitTermination()
    return job.result()


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count the rows and missing cells of each CSV file once, as it lands below a root."""
    job = FileProfiler(spark, args.output)
    pause = (
        args.every
        and spark.sql(f"SELECT INTERVAL {args.every!r}").first()[0].total_seconds()
    )
    while True:
        if unreadable := job.look_at(args.root).count():
            logging.getLogger(__name__).warning(
                "%d files can't be unpacked yet", unreadable
            )
        if not args.every:
            return job.result()
        time.sleep(pause)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made queries."""
    result = catalogue()[args.name](spark, args.data_dir)
    return (
        publish(spark, args.output, {args.name: result})[args.name]
        if args.output
        else result
    )


def _read_state_years(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, args.data_dir, "state_years")


def _get_scope_options(args: Arguments) -> dict[str, object]:
    years = range(args.first_year, args.last_year + 1)
    return {"parent": args.parent, "place_type": args.place_type, "years": years}


def _measure(text: str) -> Measure:
    column, _, variable = text.partition("=")
    if not (column.isidentifier() and variable):
        raise argparse.ArgumentTypeError(f"expected COLUMN=VARIABLE, got {text!r}")
    return Measure(column, variable, is_count=variable.startswith("Count_"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        run: Command, *paths: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for argument, options in choices.items():
            command.add_argument(
                argument, choices=options, metavar=argument, help="%(choices)s"
            )
        for path in paths:
            command.add_argument(path, help=_PATH_HELP[path])
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        return command

    build = add(_build_panel, "data_dir", "output")
    predict = add(_predict, "data_dir", "output")
    for command in (build, predict):
        command.add_argument(
            "--parent", required=True, help="id of the containing place"
        )
        command.add_argument("--place-type", default="State")
        command.add_argument("--first-year", type=int, default=PANEL_YEARS[0])
        command.add_argument("--last-year", type=int, default=PANEL_YEARS[-1])
        command.add_argument(
            "--us-codes", action="store_true", help="instead of state_codes"
        )
    build.add_argument(
        "--measure",
        type=_measure,
        action="append",
        metavar="COLUMN=VARIABLE",
        help="a panel column, instead of the usual four; may be repeated",
    )
    for run in (_export, _label, _train, _review, _report):
        add(run, "panel", "output")
    add(_fit, "panel", "model").add_argument(
        "--tune", action="store_true", help="save the winner of a grid search"
    )
    add(_score, "updates", "model", "output")
    add(_profile, "root", "output").add_argument(
        "--statistics-root",
        help="where <key>_stats.csv goes (default: beside each file)",
    )
    add(_load, "root", "output")
    upsert = add(_upsert, "updates", "store")
    refresh = add(_refresh, "fetches", "store")
    upsert.add_argument("--start-from", help=_PATH_HELP["panel"])
    for command in (upsert, refresh):
        command.add_argument(
            "--compact", action="store_true", help="then rewrite it as one part"
        )
    follow = add(_follow, "data_dir", "output", job=list(_STREAM_SOURCE_TABLES))
    for command in (follow, add(_watch, "root", "output")):
        command.add_argument(
            "--every", help="keep running, at an interval such as '1 minute'"
        )
    follow.add_argument(
        "--model", help="for scores: the saved model (default: <output>/model)"
    )
    queries = dict(sorted(catalogue().items()))
    query = add(_query, "data_dir", name=list(queries))
    query.add_argument("--output", help=_PATH_HELP["output"])
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(f"{name}: {run.__doc__}" for name, run in queries.items())
    return parser
