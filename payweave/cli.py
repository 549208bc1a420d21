"""The ``payweave`` command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from payweave.feeds import parse_feed_settings
from payweave.plans.catalog import discover_batch_jobs
from payweave.plans.consolidation.batch_run import (
    ConsolidationRun,
    run_batch_consolidation,
)
from payweave.session import session_builder
from payweave.sources.csv_feeds import CsvDialect
from payweave.sources.deliveries import read_table_stream
from payweave.streaming.bursts import PayerBursts
from payweave.streaming.consolidation import run_streaming_consolidation
from payweave.streaming.intake import FileIngestion
from payweave.streaming.matching import PaymentDeduplicator, FraudReportMatcher
from payweave.streaming.monitoring import (
    HeavyHitterPayees,
    IngestProgress,
    WindowVolume,
)
from payweave.streaming.serving import FraudScoring, ServingBatches
from payweave.streaming.state import (
    CurrentAccounts,
    DueLabelState,
    LabelState,
    PaymentLog,
    RiskState,
)

STREAM_JOBS = {
    "payment_log": PaymentLog,
    "current_accounts": CurrentAccounts,
    "risk_state": RiskState,
    "label_state": LabelState,
    "label_release": DueLabelState,
    "file_intake": FileIngestion,
    "ingest_progress": IngestProgress,
    "window_volume": WindowVolume,
    "heavy_payees": HeavyHitterPayees,
    "first_deliveries": PaymentDeduplicator,
    "report_notices": FraudReportMatcher,
    "payer_bursts": PayerBursts,
    "serving_batches": ServingBatches,
    "fraud_scoring": FraudScoring,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, get or create a Spark session, and run the command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("payweave").setLevel(logging.INFO)
    arguments.command(session_builder().getOrCreate(), arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payweave", description="Payment data on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        subparser.set_defaults(command=handler)
        return subparser

    consolidate_parser = add_command("consolidate", _run_consolidate)
    stream_parser = add_command("stream", _run_stream)
    for command_parser in (consolidate_parser, stream_parser):
        command_parser.add_argument(
            "data_dir", help="the folder that holds the four feeds"
        )
        command_parser.add_argument(
            "output", help="the folder to export the unified table to"
        )
        command_parser.add_argument(
            "--as-of", type=datetime.fromisoformat, help="the label cutoff"
        )
        command_parser.add_argument(
            "--ordered", action="store_true", help="keep the payments' file order"
        )
        command_parser.add_argument(
            "--time-format",
            action="append",
            default=[],
            metavar="[FEED=]PATTERN",
            help="a Spark pattern for times that are not ISO text, for one feed or for all",
        )
    stream_parser.add_argument(
        "--state-dir", help="where to keep state, so that the next run resumes"
    )

    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_batch_jobs().items():
        job_parser = _add_job_parser(job_subparsers, name, job)
        job_parser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )

    job_subparsers = add_command("follow", _run_streaming_job).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in STREAM_JOBS.items():
        job_parser = _add_job_parser(job_subparsers, name, job)
        job_parser.add_argument(
            "state_dir", help="where the job keeps its checkpoint and tables"
        )
        job_parser.add_argument(
            "--every", help='keep running at an interval such as "15 minutes"'
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, help="the most files per micro-batch"
        )
    return parser


def _add_job_parser(
    subparsers: argparse.Action, name: str, job: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand for a job, with an option for each job parameter that has a default."""
    job_parser = subparsers.add_parser(
        name, help=_summary(job), description=inspect.getdoc(job)
    )
    job_parser.set_defaults(job=job)
    job_parser.add_argument("tables_dir", help="the folder of raw Parquet tables")
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is parameter.empty:
            continue
        is_tuple = isinstance(parameter.default, tuple)
        value_type = type(parameter.default[0] if is_tuple else parameter.default)
        job_parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type={datetime: datetime.fromisoformat, type(None): str}.get(
                value_type, value_type
            ),
            nargs="+" if is_tuple else None,
            default=parameter.default,
            help=(
                None
                if parameter.default is None or is_tuple
                else "default: %(default)s"
            ),
        )
    return job_parser


def _run_consolidate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build and export the unified table from four CSV feeds."""
    _print_run_summary(
        _call_with_matching_args(
            run_batch_consolidation,
            spark,
            arguments,
            dialect=_build_csv_dialect(arguments),
        )
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest new feed files, then refresh and export the unified table."""
    _print_run_summary(
        _call_with_matching_args(
            run_streaming_consolidation,
            spark,
            arguments,
            dialect=_build_csv_dialect(arguments),
        )
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a batch job on the raw tables."""
    result_df = _call_with_matching_args(arguments.job, spark, arguments)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on the files that are added to the raw tables."""
    job = _call_with_matching_args(arguments.job, spark, arguments)
    streams = [
        read_table_stream(
            spark,
            f"{arguments.tables_dir}/{table}.parquet",
            table,
            arguments.files_per_batch,
        )
        for table in job.inputs
    ]
    job.start(*streams, every=arguments.every).awaitTermination()
    job.result().show(truncate=40)


def _call_with_matching_args(
    func: Callable, spark: SparkSession, arguments: argparse.Namespace, **extra_kwargs
):
    """Call ``func`` with the parsed arguments that match its parameter names."""
    parameters = inspect.signature(func).parameters
    kwargs = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    return func(spark, **kwargs, **extra_kwargs)


def _build_csv_dialect(arguments: argparse.Namespace) -> CsvDialect:
    return CsvDialect(time_formats=parse_feed_settings(arguments.time_format))


def _print_run_summary(run: ConsolidationRun) -> None:
    run.preview.show(truncate=40)
    for name, value in run.summary.items():
        print(f"{name}: {value}")


def _summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")
