"""Command-line entry point with one subcommand per job and one option per job argument."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    evaluation,
    features,
    labels,
    monitoring,
    options,
    recurrent,
    signals,
    training,
)
from tickloom.settings import DEFAULT_SETTINGS
from tickloom.sources import instruments, ticks
from tickloom.sources.catalog import register_store_tables
from tickloom.streaming import bars, heartbeat, live, market, messages
from tickloom.streaming.feeds import FileFeed

MODULES = [
    instruments,
    ticks,
    features,
    options,
    labels,
    training,
    recurrent,
    signals,
    evaluation,
    monitoring,
]
MODULES += [market, bars, heartbeat, live, messages]

# Jobs are discovered by signature: any function whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one has row-group statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch reuses the same few hundred generated classes, but the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of each expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lets Spark coalesce the small partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Share the cluster fairly between concurrent training jobs and any streaming query running alongside them.
    "spark.scheduler.mode": "FAIR",
}


def utc_instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


JOB_OPTIONS = {
    "store_dir": {
        "help": "root folder of the store; without it the job writes to scratch space"
    },
    "features_path": {
        "help": "table to read in place of stored_features, such as STORE/features"
    },
    "ticks_path": {
        "help": "table to read in place of stored_ticks, such as STORE/ticks"
    },
    "signals_path": {
        "help": "table to read in place of stored_signals, such as STORE/signals"
    },
    "messages_dir": {"help": "folder of landed message files"},
    "feed": {
        "help": "folder in which the input lands as files; without it the recording is replayed"
    },
    "tick_feed": {"help": "folder in which flat ticks land as Parquet files"},
    "message_feed": {"help": "folder in which messages land as text files"},
    "day": {"type": date.fromisoformat, "help": "UTC day, as yyyy-mm-dd"},
    "now": {"type": utc_instant, "help": "end of the lookback"},
    "symbol": {"help": "trading symbol"},
    "symbols": {"nargs": "+", "help": "trading symbols"},
    "from_universe": {
        "action": "store_true",
        "help": "take the first options of the day's universe",
    },
    "own_models": {
        "action": "store_true",
        "help": "use a symbol's own models where the store has them",
    },
    "input_ends": {
        "action": "store_true",
        "help": "declare that no more files will land, and write the last rows",
    },
    "retrain": {
        "action": "store_true",
        "help": "retrain on the run's own data, and swap the models in",
    },
}


def session(job_name: str) -> SparkSession:
    active = SparkSession.getActiveSession()
    return (
        active
        or SparkSession.builder.appName(f"tickloom {job_name}")
        .config(map=SESSION_OPTIONS)
        .getOrCreate()
    )


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Index-option tick analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(
            set=[],
            poll_every=None,
            set_aside_in=None,
            bytes_per_batch=FileFeed.bytes_per_batch,
        )
        command.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it some rows are shown",
        )
        for parameter in filter(JOB_OPTIONS.__contains__, parameters):
            command.add_argument(
                f"--{parameter.replace('_', '-')}", **JOB_OPTIONS[parameter]
            )
        if "feed" in parameters:
            command.add_argument(
                "--poll-every",
                help="keep looking for new files so often, as in '500 milliseconds'",
            )
            command.add_argument(
                "--set-aside-in",
                help="folder for rows that land out of order, in place of failing",
            )
            command.add_argument(
                "--bytes-per-batch",
                type=int,
                help="the most bytes of landed files in one batch",
            )
        if "settings" in parameters:
            command.add_argument(
                "--set", action="append", metavar="NAME=VALUE", help="change a setting"
            )
    command = subparsers.add_parser(
        "sql", help="Run a Spark SQL query on the store's tables, which it can name."
    )
    command.add_argument("--store-dir", required=True, help="root folder of the store")
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it some rows are shown",
    )
    command.add_argument("query")
    args = parser.parse_args(argv)

    if args.job == "sql":
        spark = session(args.job)
        register_store_tables(spark, args.store_dir)
        write_or_show(spark.sql(args.query), args.output)
        return

    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in JOB_OPTIONS and value is not None
    }
    for name in job_kwargs.keys() & {"feed", "tick_feed", "message_feed"}:
        quarantine_dir = args.set_aside_in and f"{args.set_aside_in}/{name}"
        job_kwargs[name] = FileFeed(
            job_kwargs[name],
            None,
            args.poll_every,
            quarantine_dir,
            args.bytes_per_batch,
        )
    if "settings" in parameters:
        try:
            job_kwargs["settings"] = DEFAULT_SETTINGS.overridden(
                **dict(pair.split("=", 1) for pair in args.set)
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = session(args.job)
    if "stop" in parameters and args.poll_every:
        stop_event = job_kwargs["stop"] = threading.Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())

    write_or_show(job(spark, args.data_dir, **job_kwargs), args.output)


if __name__ == "__main__":
    main()
