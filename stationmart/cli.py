"""Command-line interface: `python -m stationmart <command>`. Exits with an error if any step fails."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationmart.functions.readings import readings_to_json
from stationmart.plans.catalog import JOBS
from stationmart.session import build_session
from stationmart.sources.folders import Folder
from stationmart.warehouse.cleaning import Adjacency
from stationmart.warehouse.loading import LoadOptions, load_csv_folder
from stationmart.warehouse.reporting import report_store
from stationmart.warehouse.store import StarStore


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationmart").setLevel(logging.INFO)
    arguments = _parser().parse_args(argv)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stationmart", description="A warehouse for weather-station reports."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load = subparsers.add_parser(
        "load", help="load batches of CSV files into a store, then report"
    )
    load.add_argument(
        "csv_folder", help="holds the files weather.<batch>.csv, at any depth"
    )
    load.add_argument("store", help="the folder of the star schema; created if need be")
    load.add_argument("batches", nargs="+", metavar="yyyyMMdd")
    load.add_argument(
        "--strict",
        action="store_true",
        help="refuse a faulty batch instead of quarantining rows",
    )
    load.add_argument(
        "--replace-month",
        action="store_true",
        help="displace other batches' rows of the same month",
    )
    load.add_argument(
        "--within-site",
        action="store_true",
        help="never fill a gap from the adjacent site's report",
    )
    load.add_argument(
        "--by-header",
        action="store_true",
        help="find columns by name, and accept 8.0 as an integer",
    )
    load.set_defaults(command=_load)

    report = subparsers.add_parser(
        "report", help="write and show the hottest site-day of a store"
    )
    report.add_argument("store")
    report.set_defaults(command=_report)
    for subparser in (load, report):
        subparser.add_argument(
            "--delivered-names",
            action="store_true",
            help="head the report like the CSV files",
        )

    run = subparsers.add_parser(
        "run", help="run a named job on a folder of input tables"
    )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the named jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    adjacency = Adjacency(across_sites=not arguments.within_site)
    options = LoadOptions(
        arguments.strict, arguments.replace_month, adjacency, arguments.by_header
    )
    load_csv_folder(
        Folder(spark, arguments.csv_folder),
        StarStore(spark, arguments.store),
        arguments.batches,
        options,
    )
    _report(arguments)


def _report(arguments: argparse.Namespace) -> None:
    report = report_store(
        StarStore(build_session(arguments.master), arguments.store),
        arguments.delivered_names,
    )
    readings_column = "Temperature" if arguments.delivered_names else "temperature"
    report.withColumn(readings_column, readings_to_json(readings_column)).show(
        truncate=False, vertical=True
    )


def _run(arguments: argparse.Namespace) -> None:
    result: DataFrame = JOBS[arguments.job](
        build_session(arguments.master), arguments.data_dir
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    print("\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()))
