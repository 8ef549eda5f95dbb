"""Command-line interface: ``python -m tallyloom COMMAND``. Each command prints its output directory."""

import argparse
import json
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tallyloom.operators.picks import SELECTORS
from tallyloom.plans import scheduled
from tallyloom.plans.analysis import analyze_table
from tallyloom.plans.auto import report_table
from tallyloom.plans.downloads import bundle_workbook, report_workbooks
from tallyloom.plans.outbox import dispatch, dispatch_due
from tallyloom.plans.reports import run_report
from tallyloom.queries import discover_jobs
from tallyloom.session import build_session
from tallyloom.sinks.shards import FORMATS, export_table
from tallyloom.sinks.store import Store
from tallyloom.sources.csv_documents import SEPARATORS
from tallyloom.sources.paths import (
    SOURCE_ROW_COL,
    UnreadableSourceError,
    UnsupportedFormatError,
    load_table,
    load_text_table,
)
from tallyloom.sources.tables import read_table
from tallyloom.specs import ChartSpec, ReportSpec
from tallyloom.staging import staging_scope


def report(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Run the report that a JSON config defines."""
    spec = ReportSpec.from_config(json.loads(args.config.read_text(encoding="utf-8")))
    bundle = run_report(spark, spec, args.run_time, args.output, args.max_record_bytes)
    return bundle_workbook(bundle) if args.workbook else bundle


def analyze(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Write a table's shape, statistics, preview and chart data as one JSON document."""
    specs = [ChartSpec.from_config(chart) for chart in args.charts]
    table = load_table(spark, args.source, SEPARATORS[args.separator])
    return analyze_table(table, SOURCE_ROW_COL, args.output, specs).store


def auto(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Report on a table without any config."""
    table = load_text_table(spark, args.source, SEPARATORS[args.separator])
    return report_table(
        table, SOURCE_ROW_COL, args.output, args.category, args.value, args.time
    )


def export(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Convert a table to ordered, typed shards."""
    table = load_table(spark, args.source, SEPARATORS[args.separator])
    store = export_table(
        table, SOURCE_ROW_COL, args.output, args.format, keep_order=False
    )
    for folder in store.superseded("shards"):
        print(f"Superseded, and safe to expire: {folder}", file=sys.stderr)
    return store


def run_all(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Run every stored definition once, and queue its message and workbook. Repeat the run time to resume."""
    input_dfs = [
        read_table(spark, args.data_dir, name)
        for name in ("report_configs", "source_files")
    ]
    store, _ = dispatch(*input_dfs, args.run_time, args.output)
    return report_workbooks(store) if args.workbook else store


def catch_up(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Deliver the reports that the stored definitions' schedules have made due since the last call."""
    input_dfs = [
        read_table(spark, args.data_dir, name)
        for name in ("report_configs", "source_files")
    ]
    return (dispatch_due if args.mail else scheduled.deliver)(
        *input_dfs, args.run_time, args.output
    )


def query(spark: SparkSession, args: argparse.Namespace) -> Store:
    """Run a ready-made job on the service's tables and store its result."""
    return (
        Store(spark, args.output)
        .write({args.name: discover_jobs()[args.name](spark, args.data_dir)})
        .commit()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Tabular reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (report, analyze, auto, export, run_all, catch_up, query):
        name = command.__name__.replace("_", "-")
        parsers[command] = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parsers[command].add_argument(
            "--output", required=True, help="the folder to publish in"
        )
        parsers[command].set_defaults(command=command)

    parsers[report].add_argument(
        "config", type=Path, help="a JSON file with data_source, report_name and charts"
    )
    parsers[report].add_argument(
        "--max-record-bytes", type=int, help="quarantine longer records in fragments"
    )
    parsers[query].add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of: %(choices)s",
    )
    parsers[analyze].add_argument(
        "--charts", type=json.loads, default=[], help="a JSON list of chart specs"
    )
    parsers[export].add_argument("--format", choices=FORMATS, default="xlsx")
    parsers[catch_up].add_argument(
        "--mail", action="store_true", help="queue each firing's workbook and message"
    )
    for role in SELECTORS:
        parsers[auto].add_argument(
            f"--{role}", help=f"the {role} column, instead of the guessed one"
        )
    for command in (analyze, auto, export):
        parsers[command].add_argument(
            "source", help="a .csv or .xlsx file, or a folder of CSV files"
        )
        parsers[command].add_argument(
            "--separator", choices=SEPARATORS, default="comma"
        )
    for command in (run_all, catch_up, query):
        parsers[command].add_argument(
            "data_dir", help="the folder that holds the service's tables"
        )
    for command in (report, run_all, catch_up):
        parsers[command].add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="an ISO time; by default now",
        )
    for command in (report, run_all):
        parsers[command].add_argument(
            "--workbook", action="store_true", help="write every report as .xlsx too"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        with staging_scope():
            print(
                args.command(
                    SparkSession.getActiveSession() or build_session(), args
                ).folder
            )
    except (FileNotFoundError, UnreadableSourceError, UnsupportedFormatError) as error:
        raise SystemExit(f"tallyloom: {error}") from error


if __name__ == "__main__":
    main()
