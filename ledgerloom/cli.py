"""Run a ledger job, stream or query. A command's options are its function's arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import loading
from ledgerloom.plans.conversion import run_conversion
from ledgerloom.plans.forecast import run_forecast
from ledgerloom.plans.full_run import run_all
from ledgerloom.plans.importing import run_import
from ledgerloom.plans.income import run_income
from ledgerloom.plans.onboarding import run_onboarding
from ledgerloom.plans.reconciliation import run_reconciliation
from ledgerloom.plans.refresh import run_refresh
from ledgerloom.plans.report import run_report
from ledgerloom.plans.sync import run_sync
from ledgerloom.queries.listing import all_queries
from ledgerloom.session import build_session
from ledgerloom.sources.table_folder import TableFolder
from ledgerloom.streaming import bookkeeping, monitors
from ledgerloom.streaming.batches import StreamSettings

JOBS = {
    "all": run_all,
    "sync": run_sync,
    "income": run_income,
    "convert": run_conversion,
    "reconcile": run_reconciliation,
    "forecast": run_forecast,
    "report": run_report,
    "onboard": run_onboarding,
    "import": run_import,
    "refresh": run_refresh,
    "load-json": loading.load_json_feed,
    "load-rates": loading.load_rates,
    "copy": loading.copy_ledger,
}

STREAMS = {
    "sync": bookkeeping.start_sync,
    "reporting": bookkeeping.start_reporting,
    "income": bookkeeping.start_income,
    "pricing": bookkeeping.start_pricing,
    "rates": monitors.start_rates,
    "debts": monitors.start_debts,
    "spending": monitors.start_spending,
    "edit-activity": monitors.start_edit_activity,
    "monthly-totals": monitors.start_monthly_totals,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    handler = options.pop("handler")
    handler(SparkSession.getActiveSession() or build_session(), **options)


def _run_job(spark: SparkSession, function: Callable, **arguments: object) -> None:
    function(spark, **arguments)


def _run_stream(
    spark: SparkSession,
    function: Callable,
    interval: str | None,
    max_files_per_batch: int | None,
    **arguments: object,
) -> None:
    function(
        spark, pace=StreamSettings(interval, max_files_per_batch), **arguments
    ).awaitTermination()


def _run_query(
    spark: SparkSession,
    function: Callable,
    save: str | None,
    rows: int,
    **arguments: object,
) -> None:
    _save_or_show(function(spark, **arguments), save, rows)


def _show_table(
    spark: SparkSession, table: str, folder: str, save: str | None, rows: int
) -> None:
    _save_or_show(TableFolder(spark, folder)[table], save, rows)


def _save_or_show(df: DataFrame, save: str | None, rows: int) -> None:
    if save:
        df.write.parquet(save)
    else:
        df.show(rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    output_options.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )
    stream_options = argparse.ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream_options.add_argument("--max-files-per-batch", type=int)

    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    _add_subcommands(commands.add_parser("run", help="run a batch job"), JOBS, _run_job)
    _add_subcommands(
        commands.add_parser("stream", help="run a stream"),
        STREAMS,
        _run_stream,
        stream_options,
    )
    query_parser = commands.add_parser(
        "query", help="ask a question of a folder of tables"
    )
    _add_subcommands(query_parser, all_queries(), _run_query, output_options)
    show_parser = commands.add_parser(
        "show", help="read a published table", parents=[output_options]
    )
    show_parser.add_argument("table")
    show_parser.add_argument("--folder", required=True)
    show_parser.set_defaults(handler=_show_table)
    return parser


def _add_subcommands(
    parser: argparse.ArgumentParser,
    functions: Mapping[str, Callable],
    handler: Callable,
    *shared_options: argparse.ArgumentParser,
) -> None:
    type_converters = {
        str: str,
        int: int,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            parents=shared_options,
        )
        subparser.set_defaults(handler=handler, function=function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.annotation in type_converters:
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    type=type_converters[parameter.annotation],
                    required=is_required,
                    default=argparse.SUPPRESS,
                    help=None if is_required else f"default: {parameter.default}",
                )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
