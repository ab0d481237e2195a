"""Command-line interface to generate synthetic raw tables, print the sales reports, or run any job."""

import argparse
import inspect
import logging
import signal
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import DEFAULT_SEED
from tallyhouse.jobs import (
    customers,
    estimates,
    ingest,
    models,
    products,
    quality,
    sales,
    streams,
    synthesis,
)
from tallyhouse.session import get_or_create_session
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.sinks import publish
from tallyhouse.synthesis.settings import Settings, Sizes
from tallyhouse.synthesis.star import land_star, audit_star_schema
from tallyhouse.synthesis.vocabulary import make_word_lists

EXIT_FAILED = 1
EXIT_INTERRUPTED = 130

logger = logging.getLogger("tallyhouse")


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions in ``tallyhouse.jobs``, keyed by name."""
    modules = (
        sales,
        customers,
        products,
        quality,
        estimates,
        models,
        ingest,
        streams,
        synthesis,
    )
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code so that a scheduler can detect the outcome."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        spark = get_or_create_session(
            f"tallyhouse {args.command}", args.master, dict(args.conf)
        )
        # PySpark's SIGINT handler calls into the JVM, which fails if the signal arrives during another JVM call.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        args.action(spark, args)
    except (Exception, KeyboardInterrupt) as error:
        return _report_failure(args.command, error)
    logger.info("%s took %.1f s", args.command, time.monotonic() - start_time)
    return 0


def _report_failure(command: str, error: BaseException) -> int:
    # SIGINT also kills the JVM, so KeyboardInterrupt often appears as the context of a connection error.
    cause = error
    while cause is not None and not isinstance(cause, KeyboardInterrupt):
        cause = cause.__context__
    if cause is not None:
        logger.warning("%s was interrupted", command)
        return EXIT_INTERRUPTED
    is_expected_error = isinstance(
        error, AnalysisException | FileNotFoundError | ValueError
    )
    logger.error("%s failed: %s", command, error, exc_info=not is_expected_error)
    return EXIT_FAILED


def _synthesize(spark: SparkSession, args: argparse.Namespace) -> None:
    word_lists = (
        spark.read.parquet(args.words)
        if args.words
        else make_word_lists(spark, args.seed)
    )
    target = RawFolder(spark, args.folder, args.prefix)
    settings = Settings(seed=args.seed)
    land_star(
        word_lists, target, Sizes(args.customers, args.products, args.orders), settings
    )
    audit_star_schema(target, settings).show(truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    sales.sales_report_run(
        spark,
        args.folder,
        args.prefix,
        customer_rows=args.top,
        daily_rows=args.daily_rows,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: _parse_option_value(text) for name, text in args.options}
    result = get_all_jobs()[args.job](spark, args.folder, **options)
    if args.save:
        result = publish(result, args.save)
    result.show(args.rows, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_option_value(text: str) -> bool | int | float | date | str:
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for convert in (int, float, date.fromisoformat):
        with suppress(ValueError):
            return convert(text)
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    assignment_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_spark_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--master", help="where Spark runs; by default the deployment decides"
        )
        subparser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
        subparser.set_defaults(action=action)
        return subparser

    synthesize_parser = add_spark_command(
        "synthesize", _synthesize, "write synthetic customers, products and orders"
    )
    synthesize_parser.add_argument("--customers", type=int, default=Sizes.customers)
    synthesize_parser.add_argument("--products", type=int, default=Sizes.products)
    synthesize_parser.add_argument("--orders", type=int, default=Sizes.orders)
    synthesize_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    synthesize_parser.add_argument(
        "--words", help="a Parquet word list; by default the words are invented"
    )

    report_parser = add_spark_command(
        "report", _report, "print the three sales reports"
    )
    report_parser.add_argument(
        "--top", type=int, default=10, help="how many customers to list"
    )
    report_parser.add_argument(
        "--daily-rows", type=int, default=20, help="how many daily results to list"
    )

    for subparser in (synthesize_parser, report_parser):
        subparser.add_argument("folder", help="the raw folder")
        subparser.add_argument(
            "--prefix", help="what the tables' names start with; usually store_"
        )

    run_parser = add_spark_command(
        "run", _run, "run one job and print the start of its result"
    )
    run_parser.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name from the 'jobs' command",
    )
    run_parser.add_argument("folder", help="the raw folder")
    run_parser.add_argument(
        "--set", dest="options", help="an option of the job", **assignment_kwargs
    )
    run_parser.add_argument(
        "--save", help="also write the whole result to this Parquet dataset"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    subparsers.add_parser("jobs", help="list the jobs")
    return parser
