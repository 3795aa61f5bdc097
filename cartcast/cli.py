"""Command-line interface. Run with `python -m cartcast <command>` or through `spark-submit`."""

import argparse
import json
import logging
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from cartcast.errors import CartcastError
from cartcast.jobs import (
    cycle,
    deploy,
    ingest,
    metrics,
    monitor,
    predict,
    serve,
    serving_table,
    train,
)
from cartcast.operators.scoring import DEFAULT_LIST_LENGTH
from cartcast.plans import named_queries
from cartcast.session import build_session
from cartcast.sources.snapshots import SnapshotArchive, load_snapshot_folder
from cartcast.sources.storage import Location
from cartcast.sources.tables import Tables
from cartcast.streaming import events, requests, snapshots
from cartcast.streaming.runner import TriggerConfig

Summary = dict[str, Any] | None

# Maps each path option to its input table.
_INPUT_OPTIONS = {
    "events": "shop_events",
    "event-files": "event_file_lines",
    "products": "products",
    "models": "model_versions",
    "snapshots": "prediction_snapshots",
    "serving": "serving_predictions",
    "requests": "api_requests",
    "request-log": "request_log",
    "log-lines": "api_log_lines",
}

_STREAMS = {
    "pairs": events.track_pairs,
    "recommendations": events.track_recommendations,
    "answers": requests.answer_requests,
    "windows": requests.track_windows,
    "replicas": requests.track_replicas,
    "error-rate": requests.watch_error_rate,
    "quality": snapshots.track_quality,
    "stability": snapshots.track_stability,
}


def _run_train(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Train, evaluate and register a new model version."""
    run = train.train_model(
        tables, output, options.release_tag, options.strict, options.run_id
    )
    return {"model_version": run.version.model_version, **run.metrics}


def _run_deploy(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Train, register and serve the initial model using only events and the catalog."""
    result = deploy.deploy_first_model(tables, output, options.strict)
    serving_summary = {
        "snapshot": result.prediction.snapshot.path,
        **asdict(result.prediction.serving),
    }
    return {
        "model_version": result.prediction.model_version,
        **result.training.metrics,
        **serving_summary,
    }


def _run_promote(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Approve model versions and deploy the best approved version."""
    return {
        "served_version": deploy.promote_models(
            tables, output, options.approve
        ).served_version
    }


def _run_predict(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Score all users against all products, write a snapshot and replace the serving table."""
    run = predict.batch_predict(
        tables, output, options.model_version, options.strict, options.run_id
    )
    summary = {"snapshot": run.snapshot.path, "model_version": run.model_version}
    return summary | asdict(run.serving)


def _run_monitor(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Evaluate one or all snapshots and write reports and alerts."""
    results_df = monitor.monitor_snapshots(
        tables, output, options.snapshot_file, options.strict, options.run_id
    )
    count_exprs = (
        "count(*) AS snapshots",
        "count_if(retrain_triggered) AS retrain_triggered",
    )
    return results_df.selectExpr(*count_exprs).first().asDict()


def _run_cycle(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Predict, monitor and retrain if needed; rerun with the same name to resume."""
    return cycle.run_cycle(
        tables, output, options.name, not options.no_monitoring, options.strict
    )


def _run_rescore(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Score only new and changed user-product pairs and update the serving table."""
    return {
        "rescored": predict.rescore_changed(
            tables, output, options.model_version
        ).rows_written
    }


def _run_score_versions(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Store scores for all approved model versions, or overwrite one version's scores."""
    predict.score_versions(tables, output, options.model_version)


def _run_replace_serving(
    tables: Tables, output: Location, _: argparse.Namespace
) -> Summary:
    """Replace the serving table with the latest snapshot."""
    return asdict(serving_table.serve_latest_snapshot(tables, output))


def _run_archive(tables: Tables, output: Location, _: argparse.Namespace) -> Summary:
    """Add snapshots to the append-only archive."""
    archive = SnapshotArchive(output / "archive")
    archive.publish(tables.prediction_snapshots)
    return {"archived_runs": len(archive.runs())}


def _run_serve(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Serve all unfiltered recommendation requests."""
    serve.serve_plain_requests(tables, output, options.top, options.run_id)


def _run_serve_filtered(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Serve all filtered recommendation requests."""
    serve.serve_filtered_requests(tables, output, options.run_id)


def _run_ingest_events(
    tables: Tables, output: Location, _: argparse.Namespace
) -> Summary:
    """Ingest raw event files."""
    ingest.ingest_events(tables, output)


def _run_ingest_snapshots(
    tables: Tables, output: Location, _: argparse.Namespace
) -> Summary:
    """Ingest a folder of published CSV snapshots into one Parquet table."""
    snapshots_df = load_snapshot_folder(tables.location("prediction_snapshots"))
    with (output / "runs").publishing() as staging:
        snapshots_df.write.parquet(staging.path)


def _run_ingest_logs(
    tables: Tables, output: Location, _: argparse.Namespace
) -> Summary:
    """Ingest raw service logs."""
    ingest.ingest_logs(tables, output)


def _run_metrics(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Export each replica's metrics."""
    metrics.export_metrics(tables, output, options.format, options.run_id)


def _run_stream(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Run a streaming job over all available data, or on a trigger interval until stopped."""
    _STREAMS[options.job](
        tables, output, TriggerConfig(options.files_per_batch, options.interval)
    )


def _run_query(
    tables: Tables, output: Location, options: argparse.Namespace
) -> Summary:
    """Run a named query over --data and write the result as Parquet."""
    named_queries()[options.name](tables.spark, options.data).write.parquet(output.path)


def _parse_positive_int(value: str) -> int:
    if int(value) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(value)


def _parse_folder_name(value: str) -> str:
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", value):
        raise argparse.ArgumentTypeError(
            "may hold letters and digits, then also '_', '.' and '-'"
        )
    return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartcast")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    common_options = {
        "strict": {
            "action": "store_true",
            "help": "fail on bad rows instead of quarantining them",
        },
        "run-id": {
            "type": _parse_folder_name,
            "help": "<yyyyMMddHHmmss>_<8 hex>; give the same one again to finish a stopped run",
        },
        "model-version": {"type": int, "help": "the registered version to score with"},
    }

    def add_command(
        name: str, handler: Callable[..., Summary], *options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument(
            "--data", help="a folder that holds the inputs as <table>.parquet"
        )
        command.add_argument("--output", required=True, help="the folder to write to")
        for option in options:
            table = _INPUT_OPTIONS.get(option)
            path_kwargs = {
                "dest": f"table_{table}",
                "metavar": "PATH",
                "help": f"where {table} is",
            }
            command.add_argument(
                f"--{option}", **common_options.get(option, path_kwargs)
            )
        return command

    scoring_options = ("events", "products", "models")
    serving_options = ("requests", "serving", "products", "run-id")
    command = add_command("train", _run_train, *scoring_options, "strict", "run-id")
    command.add_argument("--release-tag", required=True)
    add_command("deploy", _run_deploy, "events", "products", "strict")
    command = add_command("promote", _run_promote, *scoring_options, "serving")
    command.add_argument(
        "--approve", type=int, nargs="*", help="versions; default: all waiting"
    )
    add_command(
        "predict",
        _run_predict,
        *scoring_options,
        "serving",
        "model-version",
        "strict",
        "run-id",
    )
    command = add_command(
        "monitor", _run_monitor, "snapshots", "events", "products", "strict", "run-id"
    )
    command.add_argument(
        "--snapshot-file", help="the name of the one snapshot to judge"
    )
    command = add_command("cycle", _run_cycle, *scoring_options, "serving", "strict")
    command.add_argument(
        "--name", required=True, type=_parse_folder_name, help="such as the date"
    )
    command.add_argument("--no-monitoring", action="store_true")
    add_command("rescore", _run_rescore, *scoring_options, "serving", "model-version")
    add_command(
        "score-versions", _run_score_versions, *scoring_options, "model-version"
    )
    add_command("replace-serving", _run_replace_serving, "snapshots", "serving")
    add_command("archive", _run_archive, "snapshots")
    command = add_command("serve", _run_serve, *serving_options)
    command.add_argument(
        "--top",
        type=_parse_positive_int,
        default=DEFAULT_LIST_LENGTH,
        help="list length",
    )
    add_command("serve-filtered", _run_serve_filtered, *serving_options)
    add_command("ingest-events", _run_ingest_events, "event-files")
    add_command("ingest-snapshots", _run_ingest_snapshots, "snapshots")
    add_command("ingest-logs", _run_ingest_logs, "log-lines")
    command = add_command("metrics", _run_metrics, "request-log", "run-id")
    command.add_argument("--format", choices=metrics.FORMATS, default="both")
    command = add_command("stream", _run_stream, *_INPUT_OPTIONS)
    command.add_argument("job", choices=_STREAMS)
    command.add_argument("--files-per-batch", type=_parse_positive_int)
    command.add_argument("--interval", help="for instance '1 minute'")
    command = add_command("query", _run_query)
    command.add_argument("name", choices=sorted(named_queries()), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its summary as a JSON line and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    paths = {
        name.removeprefix("table_"): path
        for name, path in vars(options).items()
        if name.startswith("table_") and path
    }
    spark = SparkSession.getActiveSession() or build_session()
    try:
        tables = Tables(spark, options.data, **paths)
        output = Location(spark, options.output)
        summary = options.run(tables, output, options)
    except CartcastError as error:
        print(f"cartcast: {error}", file=sys.stderr)
        return 1
    print(json.dumps({"output": options.output, **(summary or {})}))
    return 0
