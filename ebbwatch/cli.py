"""Command-line interface with one subcommand per job. Reports are printed to stdout as JSON."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from ebbwatch.models.classifiers import BASELINES
from ebbwatch.models.tuning import BOOSTING_GRID, Candidate
from ebbwatch.operators.cleaning import prepare_events
from ebbwatch.operators.evaluation import WEIGHTED_METRICS
from ebbwatch.operators.users import features_before_churn
from ebbwatch.plans import event_model, ingest, maintenance
from ebbwatch.plans.exploration import explore_delivery, explore_log
from ebbwatch.plans.forecast import forecast_churn
from ebbwatch.plans.ingest import open_log
from ebbwatch.plans.model_search import USUAL_CANDIDATES, search_models
from ebbwatch.plans.report import JobResult, Report, recorded_report
from ebbwatch.plans.user_risk import predict_user_risk
from ebbwatch.queries import catalog
from ebbwatch.session import build_session
from ebbwatch.sources.json_lines import stream_lines
from ebbwatch.sources.tables import FEED_SCHEMA, LOG_SCHEMA, stream_parquet
from ebbwatch.streaming import alerts, hourly, scoring, user_features
from ebbwatch.streaming import ingest as live_ingest
from ebbwatch.streaming.runtime import await_all

Arguments = argparse.Namespace


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of tables."""
    with recorded_report() as report:
        result_df = catalog()[args.name](spark, args.data_dir)
    _output_result(JobResult(result_df, report), args)


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest JSON Lines files into a log for downstream jobs, quarantining bad lines."""
    _print_report(ingest.ingest_json(spark, args.source, args.table).report)


def _run_validate(spark: SparkSession, args: Arguments) -> None:
    """Split a log into valid and invalid events."""
    _print_report(ingest.validate_log(open_log(spark, args.log), args.table).report)


def _run_explore(spark: SparkSession, args: Arguments) -> None:
    """Profile a log."""
    _output_result(explore_log(open_log(spark, args.log)), args)


def _run_explore_json(spark: SparkSession, args: Arguments) -> None:
    """Ingest JSON Lines files into a log, then validate and profile it."""
    _output_result(explore_delivery(spark, args.source, args.table), args)


def _run_export(spark: SparkSession, args: Arguments) -> None:
    """Export the feature rows of a JSON log to a new JSON folder."""
    event_model.export_features(spark, args.source, args.folder, args.single_file)


def _run_predict(spark: SparkSession, args: Arguments) -> None:
    """Tune boosted trees on a JSON log and score its held-out events."""
    _output_result(
        event_model.predict_churn(spark, args.source, args.grid, args.metric), args
    )


def _run_study(spark: SparkSession, args: Arguments) -> None:
    """Compare five classifiers on a JSON log."""
    _output_result(
        event_model.study_models(spark, args.source, args.grid, args.metric), args
    )


def _run_search(spark: SparkSession, args: Arguments) -> None:
    """Select a classifier and its hyperparameters by cross-validation."""
    _output_result(search_models(spark, args.log, args.candidates, args.metric), args)


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Fit the event model on a log and save it as a scorer."""
    log_df = open_log(spark, args.log)
    event_model.train_churn_scorer(log_df, args.baseline, args.grid, args.metric).save(
        args.scorer
    )


def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Score a feed with a saved scorer."""
    event_model.score_feed(spark.read.parquet(args.feed), args.scorer, args.table)


def _run_user_risk(spark: SparkSession, args: Arguments) -> None:
    """Predict which users will churn."""
    user_features_df = features_before_churn(prepare_events(open_log(spark, args.log)))
    _print_report(predict_user_risk(user_features_df, args.table).report)


def _run_forecast(spark: SparkSession, args: Arguments) -> None:
    """Forecast, as of each Monday, which users will churn within 14 days."""
    _print_report(forecast_churn(spark, args.log, args.table).report)


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert a feed into the target table, which is initialized from the log."""
    table = maintenance.store_log(open_log(spark, args.log), args.table)
    maintenance.merge_feed(table, spark.read.parquet(args.feed))


def _run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply a feed's new events to the stored user features."""
    store = maintenance.UserFeatureStore(spark, args.folder)
    days = store.refresh(
        open_log(spark, args.log), spark.read.parquet(args.feed), args.through
    )
    _print_report({"applied": [{"day": day} for day in days]})


def _run_stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest JSON Lines files as they arrive."""
    await_all(
        live_ingest.start(stream_lines(spark, args.source), args.folder, args.interval)
    )


def _run_stream_hourly(spark: SparkSession, args: Arguments) -> None:
    """Maintain streaming counts per hour and tier."""
    feed_df = stream_parquet(spark, args.feed, FEED_SCHEMA)
    await_all(*hourly.start(feed_df, args.folder, args.interval, args.forget_after))


def _run_stream_users(spark: SparkSession, args: Arguments) -> None:
    """Update per-user features from an event stream."""
    log_df = stream_parquet(spark, args.events, LOG_SCHEMA)
    await_all(
        user_features.start(log_df, args.folder, args.interval, args.forget_after)
    )


def _run_stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert for each cancellation or downgrade."""
    feed_df = stream_parquet(spark, args.feed, FEED_SCHEMA)
    await_all(alerts.start(feed_df, args.folder, args.interval))


def _run_stream_score(spark: SparkSession, args: Arguments) -> None:
    """Update each user's churn risk from a streaming feed using a saved scorer."""
    feed_df = stream_parquet(spark, args.feed, FEED_SCHEMA)
    await_all(
        scoring.start(
            feed_df, args.scorer, args.folder, args.interval, args.forget_after
        )
    )


_ARGUMENTS = {
    "name": {
        "choices": catalog(),
        "metavar": "name",
        "help": "a query from the list below",
    },
    "data_dir": {"help": "folder that holds the Parquet tables"},
    "source": {"help": "JSON Lines file, folder or pattern"},
    "log": {
        "help": "stored events: Parquet, or a table that ingest, validate or merge wrote"
    },
    "events": {"help": "Parquet folder in which files of events land"},
    "feed": {"help": "Parquet table of newly received events"},
    "scorer": {"help": "folder of the model with its dictionaries and user features"},
    "table": {"help": "where the resulting table is kept"},
    "folder": {"help": "where the job keeps its output"},
    "--output": {
        "help": "new Parquet folder for all rows; without it the first 20 are shown"
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one data file (small exports only)",
    },
    "--baseline": {
        "choices": BASELINES,
        "help": "fit this instead of tuning boosted trees",
    },
    "--metric": {
        "choices": WEIGHTED_METRICS,
        "default": "f1",
        "help": "what to choose a model by",
    },
    "--grid": {
        "type": json.loads,
        "default": BOOSTING_GRID,
        "help": 'values of boosted-tree parameters to try, such as {"maxDepth": [2, 4, 6]}',
    },
    "--candidates": {
        "type": lambda text: [
            Candidate(spec.pop("model"), spec) for spec in json.loads(text)
        ],
        "default": USUAL_CANDIDATES,
        "help": 'such as [{"model": "naive_bayes"}, {"model": "random_forest", "maxDepth": 4}]',
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last received day to apply, as YYYY-MM-DD",
    },
    "--interval": {"help": "keep running at this interval, such as '1 minute'"},
    "--forget-after": {
        "help": "bound the state by forgetting ids after, say, '30 days'"
    },
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "query": (_run_query, "name data_dir --output"),
    "ingest": (_run_ingest, "source table"),
    "validate": (_run_validate, "log table"),
    "explore": (_run_explore, "log --output"),
    "explore-json": (_run_explore_json, "source table --output"),
    "export": (_run_export, "source folder --single-file"),
    "predict": (_run_predict, "source --grid --metric --output"),
    "study": (_run_study, "source --grid --metric --output"),
    "search": (_run_search, "log --candidates --metric --output"),
    "train": (_run_train, "log scorer --baseline --grid --metric"),
    "score": (_run_score, "feed scorer table"),
    "user-risk": (_run_user_risk, "log table"),
    "forecast": (_run_forecast, "log table"),
    "merge": (_run_merge, "log feed table"),
    "refresh": (_run_refresh, "log feed folder --through"),
    "stream-ingest": (_run_stream_ingest, "source folder --interval"),
    "stream-hourly": (_run_stream_hourly, "feed folder --interval --forget-after"),
    "stream-users": (_run_stream_users, "events folder --interval --forget-after"),
    "stream-alerts": (_run_stream_alerts, "feed folder --interval"),
    "stream-score": (_run_stream_score, "feed scorer folder --interval --forget-after"),
}


def _print_report(report: Report) -> None:
    if report:
        print(json.dumps(report, indent=2, default=str))


def _output_result(result: JobResult, args: Arguments) -> None:
    if args.output:
        result.rows.write.parquet(args.output)
    else:
        result.rows.show()
    _print_report(result.report)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbwatch", description="Churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}" for name, query in catalog().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(build_session(), args)
