"""Run a schedule of load specs from the command line, as one step of any scheduler."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import SparkSession

from quayside import storage
from quayside.loading.loader import FAILED, REFUSED, LoadResult
from quayside.loading.schedule import run_in_order
from quayside.loading.specs import make_file_source_factory, task_from_spec
from quayside.plans.templates import daily, every
from quayside.session import session_builder
from quayside.warehouse.tables import Warehouse

_REPORT_FIELDS = (
    "table",
    "outcome",
    "records",
    "rejected_rows",
    "added_columns",
    "load_id",
    "message",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the schedule, printing one JSON line per load. Return 1 if any was refused or failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.through and not (args.date and args.date <= args.through):
        parser.error("--through needs a --date that is not later")
    if args.every is not None and not (args.date and args.every > 0):
        parser.error("--every needs a --date and a positive number of minutes")
    logging.basicConfig(level=logging.WARNING)
    spark = spark or session_builder().getOrCreate()

    if not storage.is_file(spark, args.schedule):
        parser.error(f"there is no schedule at {args.schedule}")
    try:
        specs = json.loads(storage.read_text(spark, args.schedule))
    except ValueError as error:
        parser.error(f"the schedule is not JSON: {error}")
    if not (isinstance(specs, list) and all(isinstance(spec, dict) for spec in specs)):
        parser.error("a schedule is a JSON list of objects")

    loads = [(spec, run) for run in _runs(args) for spec in specs]
    source_factory = make_file_source_factory(args.landing)
    tasks = [
        task_from_spec(spec, source_factory, args.landing, run) for spec, run in loads
    ]

    def report_result(index: int, result: LoadResult) -> None:
        _, run = loads[index]
        fields = {name: getattr(result, name) for name in _REPORT_FIELDS}
        sys.stdout.write(json.dumps({"run": run and str(run), **fields}) + "\n")
        sys.stdout.flush()

    results = run_in_order(
        Warehouse(spark, args.warehouse), tasks, on_result=report_result
    )
    return int(any(result.outcome in (FAILED, REFUSED) for result in results))


def _runs(args: argparse.Namespace) -> list[date | None]:
    if not args.date:
        return [None]
    start, end = args.date, args.through or args.date
    if not args.every:
        return daily(start, end)
    interval = timedelta(minutes=args.every)
    return every(
        interval, datetime.combine(start, time.min), datetime.combine(end, time.max)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    parser.add_argument("schedule", help="a JSON file with a list of load specs")
    parser.add_argument(
        "--landing", required=True, help="the folder that keys are relative to"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder for the tables' files"
    )
    parser.add_argument(
        "--date", type=date.fromisoformat, help="the run date, filled into {ds}"
    )
    parser.add_argument(
        "--through", type=date.fromisoformat, help="also run each day up to this"
    )
    parser.add_argument(
        "--every", type=int, help="minutes between a day's runs, filled into {ts}"
    )
    return parser
