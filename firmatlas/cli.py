"""Command-line interface: ``ingest``, plus one subcommand per job that exposes its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from firmatlas.jobs import JOBS
from firmatlas.plans.ingestion import ingest
from firmatlas.session import build_session
from firmatlas.sources.remote import Service, make_remote_lookup
from firmatlas.sources.sinks import sink_csv, sink_parquet
from firmatlas.sources.storage import exists


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="firmatlas", description="Spark jobs for French business registry data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    ingest_cmd = _add_command(subparsers, ingest)
    ingest_cmd.add_argument(
        "files", nargs="+", type=_table_and_path, metavar="TABLE=PATH"
    )
    ingest_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on a CSV line that does not fit its header",
    )
    ingest_cmd.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in quotes (one task per file)",
    )
    ingest_cmd.add_argument(
        "--separator", help="the CSV separator (default: detected from each header)"
    )

    for job in JOBS:
        command = _add_command(subparsers, job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, optionally save its result, and print a preview."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save")
    num_rows = options.pop("show")
    if job is ingest:
        options["files"] = dict(options["files"])

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("firmatlas").setLevel(logging.INFO)
    spark = build_session()
    if result_path and exists(spark, result_path):
        raise SystemExit(f"firmatlas: {result_path} exists already")
    try:
        result_df = job(spark, **options)
    except (FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"firmatlas: {exc}") from exc
    if result_path:
        result_df = (
            sink_csv if result_path.lower().endswith(".csv") else sink_parquet
        )(result_df, result_path)
    result_df.show(num_rows, truncate=40)


def _add_command(subparsers, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    command.set_defaults(job=job)
    command.add_argument(
        list(inspect.signature(job).parameters)[1],
        help="the folder that the job works on",
    )
    command.add_argument(
        "--save",
        metavar="PATH",
        help="a new path for the result: CSV if *.csv, else Parquet",
    )
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    return command


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "lookup":
        command.add_argument(
            "--service",
            dest="lookup",
            type=lambda url_template: make_remote_lookup(Service(url_template)),
            metavar="URL",
            help="ask a live service, at an address with {siret} in it, instead of the request log",
        )
        return
    annotated_types = get_args(parameter.annotation) or (parameter.annotation,)
    required = parameter.default is parameter.empty
    command.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=next(
            arg_type for arg_type in (int, float, str) if arg_type in annotated_types
        ),
        required=required,
        default=parameter.default,
        help=(
            None
            if required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )


def _table_and_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected TABLE=PATH, not {text!r}")
    return table, path
