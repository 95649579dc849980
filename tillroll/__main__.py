"""Command-line interface: ``python -m tillroll list | run | take-in``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import JOBS
from tillroll.plans.drops.intake import ingest_deliveries
from tillroll.session import get_session
from tillroll.sources.drop_folders import ENCODINGS
from tillroll.sources.jdbc import SqlDatabase
from tillroll.sources.warehouse import ROOT_SETTING, Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if any("=" not in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    options = _parse_job_options(parser, args) if args.command == "run" else {}
    spark = get_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    if args.command == "take-in":
        result = ingest_deliveries(spark, args.drop_root, args.data, args.encoding)
    else:
        result = _run_job(spark, args, options)
    result.show(args.show)


def _parse_job_options(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> dict:
    parameters = inspect.signature(JOBS[args.job]).parameters
    options = {}
    if args.as_of_year is not None:
        if "rules" not in parameters:
            parser.error(f"{args.job} takes no --as-of-year")
        options["rules"] = replace(
            parameters["rules"].default, as_of_year=args.as_of_year
        )
    if args.mirror:
        if "mirror" not in parameters:
            parser.error(f"{args.job} takes no --mirror")
        options["mirror"] = SqlDatabase(args.mirror)
    return options


def _run_job(spark: SparkSession, args: argparse.Namespace, options: dict) -> DataFrame:
    """Run the selected job, saving its output if an output directory is configured.

    Jobs that accept a warehouse write their own tables. Otherwise the result is saved as a table.
    """
    job = JOBS[args.job]
    if not (root := args.output or spark.conf.get(ROOT_SETTING, None)):
        return job(spark, args.data, **options)
    warehouse = Warehouse(spark, root, args.database)
    if "warehouse" in inspect.signature(job).parameters:
        return job(spark, args.data, warehouse=warehouse, **options)
    return warehouse.replace_table(args.job, job(spark, args.data, **options))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    parser = argparse.ArgumentParser(prog="tillroll")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", parents=[common], help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB", help="a name from the list")
    run.add_argument(
        "--output", help="folder for results; without it nothing outlasts the run"
    )
    run.add_argument("--database", help="catalog database for the output tables")
    run.add_argument(
        "--as-of-year", type=int, metavar="YEAR", help="the year that ages refer to"
    )
    run.add_argument(
        "--mirror", metavar="JDBC_URL", help="a SQL database to load as well"
    )
    ingest = commands.add_parser(
        "take-in", parents=[common], help="read real drop folders"
    )
    ingest.add_argument("drop_root", help="folder with one subfolder per organization")
    ingest.add_argument(
        "--encoding", choices=ENCODINGS, default="UTF-8", help="of the text files"
    )
    return parser


if __name__ == "__main__":
    main()
