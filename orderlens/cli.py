"""Command-line interface for running any stage, report, stream or predefined query on its own."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame

from orderlens.jobs import anomaly, clean, dashboard, forecast, ingest, stages, update
from orderlens.operators.anomalies import ALL_STATES
from orderlens.plans.catalog import all_queries
from orderlens.session import build_session
from orderlens.settings import Settings
from orderlens.sources.csv_records import MalformedFileError
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.store import Store, TableNotReadyError
from orderlens.streaming.watch import STREAMS

REPORTS = {
    "headline": dashboard.headline,
    "forecast": dashboard.forecast_chart,
    "models": dashboard.model_ranking,
    "states": dashboard.state_choices,
    "categories": dashboard.category_chart,
    "overview": dashboard.monthly_overview,
}

Args = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result, if any."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orderlens").setLevel(logging.INFO)
    try:
        result = args.action(args)
    except (
        MalformedFileError,
        TableNotReadyError,
        stages.MissingArchiveError,
    ) as error:
        raise SystemExit(f"orderlens: {error}") from error
    if result is not None:
        result.show(args.rows, truncate=False)


def _run(args: Args) -> DataFrame:
    """Run the stages in order, from the CSV archive to the result tables."""
    return stages.run_stages(
        _build_store(args), args.archive, args.settings, args.start_at, args.manifest
    )


def _resume(args: Args) -> DataFrame:
    """Resume an interrupted run from the stage that did not finish."""
    return stages.resume_stages(
        _build_store(args), args.archive, args.settings, args.manifest
    )


def _ingest(args: Args) -> DataFrame:
    """Load the CSV archive into tables."""
    return ingest.run(_build_store(args), args.archive, args.manifest)


def _clean(args: Args) -> None:
    """Build the fact table from the loaded tables."""
    clean.run(_build_store(args), args.settings.clean)


def _anomaly(args: Args) -> None:
    """Detect anomalies in the fact table."""
    anomaly.run(_build_store(args), args.settings.anomaly)


def _forecast(args: Args) -> None:
    """Compare the models and forecast monthly revenue."""
    forecast.run(_build_store(args), args.settings.forecast, args.by)


def _update(args: Args) -> None:
    """Upsert changed and late-arriving orders into the order table and the fact table."""
    store = _build_store(args)
    update.run(store, _read_updates(store, args), args.settings.clean)


def _refresh(args: Args) -> DataFrame:
    """Upsert changed and late-arriving orders, refresh all results, and show the changes to the anomaly list."""
    store = _build_store(args)
    return update.renew(store, _read_updates(store, args), args.settings)


def _report(args: Args) -> DataFrame:
    """Show one of the dashboard tables."""
    if args.name == "categories":
        return dashboard.category_chart(_build_store(args), args.state)
    return REPORTS[args.name](_build_store(args))


def _stream(args: Args) -> None:
    """Run a streaming query on Parquet files as they arrive in a directory."""
    STREAMS[args.name](
        _build_store(args), args.data, args.every, args.settings
    ).awaitTermination()


def _query(args: Args) -> DataFrame:
    """Run a predefined query on a directory of raw Parquet tables."""
    result = all_queries()[args.name](build_session(args.master), args.data)
    if not args.output:
        return result
    store = _build_store(args)
    store.write(args.name, result)
    return store.read(args.name)


def _list(args: Args) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_store(args: Args) -> Store:
    return Store(build_session(args.master), args.output)


def _read_updates(store: Store, args: Args) -> DataFrame:
    return store.spark.read.schema(SCHEMAS["order_updates"]).parquet(args.updates)


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _read_manifest(path: str) -> list[ingest.ManifestEntry]:
    entries = {entry.table: entry for entry in ingest.MANIFEST}
    try:
        for table, config in json.loads(Path(path).read_text(encoding="utf-8")).items():
            overrides = {"file": config} if isinstance(config, str) else config
            entries[table] = replace(
                entries.get(table, ingest.ManifestEntry(table, f"{table}.csv")),
                **overrides,
            )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return list(entries.values())


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--output": {"help": "folder of the stored tables and exports"},
        "--archive": {"help": "folder of the CSV exports"},
        "--data": {
            "help": "folder of raw Parquet tables, named <table>.parquet, or the output folder of an ingest"
        },
        "--updates": {"help": "Parquet files of order updates"},
        "--manifest": {
            "type": _read_manifest,
            "default": ingest.MANIFEST,
            "help": "JSON file of {table: file name}",
        },
        "--settings": {
            "type": _read_settings,
            "default": Settings(),
            "help": "JSON file of settings by stage",
        },
        "--start-at": {"choices": stages.STAGES, "default": stages.STAGES[0]},
        "--by": {
            "nargs": "+",
            "default": (),
            "metavar": "COLUMN",
            "help": "forecast one series per value",
        },
        "--state": {
            "default": ALL_STATES,
            "help": "customer state, for the categories report",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "such as '5 minutes'; without it, catch up and end",
        },
        "--master": {"help": "Spark master, if not given to spark-submit"},
        "--rows": {"type": int, "default": 50, "help": "rows of the result to print"},
    }
    parser = argparse.ArgumentParser(
        prog="orderlens", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action: Callable,
        required: str = "",
        optional: str = "",
        names: Iterable[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if names:
            subparser.add_argument(
                "name", choices=list(names), metavar="NAME", help=", ".join(names)
            )
        for flag in [*required.split(), *optional.split(), "--master", "--rows"]:
            subparser.add_argument(
                flag, required=flag in required.split(), **options[flag]
            )

    add_command("run", _run, "--output", "--archive --manifest --settings --start-at")
    add_command("resume", _resume, "--output", "--archive --manifest --settings")
    add_command("ingest", _ingest, "--output --archive", "--manifest")
    add_command("clean", _clean, "--output", "--settings")
    add_command("anomaly", _anomaly, "--output", "--settings")
    add_command("forecast", _forecast, "--output", "--settings --by")
    add_command("update", _update, "--output --updates", "--settings")
    add_command("renew", _refresh, "--output --updates", "--settings")
    add_command("report", _report, "--output", "--state", names=REPORTS)
    add_command(
        "stream", _stream, "--output --data", "--every --settings", names=STREAMS
    )
    add_command("query", _query, "--data", "--output", names=all_queries())
    add_command("list", _list)
    return parser
