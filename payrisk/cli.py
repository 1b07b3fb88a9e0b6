"""Command-line interface to ``list`` or ``run`` queries and jobs, and to inspect table stores."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from payrisk.catalog import entry_points
from payrisk.session import build_session
from payrisk.settings import Settings, SourceNames
from payrisk.sources.jdbc import read_database_table
from payrisk.sources.normalised import make_denormalising_reader
from payrisk.sources.schemas import SHEET_SCHEMAS
from payrisk.sources.sheets import write_sheet
from payrisk.sources.store import MissingTableError, TableStore, Version
from payrisk.sources.tables import OpenTable, Tables, read_export
from payrisk.streaming.runner import TriggerConfig

# argparse options for query-specific parameters.
_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "the folder under which the job keeps its tables",
    },
    "namespace": {"help": "the name under which the run is staged"},
    "staged_dir": {"help": "the output folder of the staging run to check"},
    "keep_new_shops": {
        "action": "store_true",
        "help": "also show shops that only the new report lists",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first day to cover"},
    "last_day": {"type": date.fromisoformat, "help": "the last day to cover"},
    "strict": {"action": "store_true", "help": "fail on any unreadable date or amount"},
    "column": {"help": "the report column to compare"},
    "tag": {"help": "the tag of the shops to show: WL, BL or NONE"},
    "bids": {"nargs": "+", "help": "the shops to show, instead of a tag"},
    "reasons": {
        "type": lambda path: Settings.from_mapping(
            _load_toml(path)
        ).policy.bounce_reasons,
        "help": "a TOML file of settings with the bounce reasons to try",
    },
    "top": {"type": int, "help": "shops per locality"},
    "segments": {"type": int, "help": "the number of segments"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that the process exits with a non-zero status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("payrisk").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="payrisk", description="Cheque and trade-credit risk on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list_entry_points
    )

    run_parsers = subparsers.add_parser(
        "run", help="run a query or job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in entry_points().items():
        _add_query_options(
            run_parsers.add_parser(name, description=inspect.getdoc(query)), query
        )

    read_parser = subparsers.add_parser("read", help="show or export a stored table")
    read_parser.add_argument(
        "store", help="the folder of a report or of a job's tables"
    )
    read_parser.add_argument("table", nargs="?", help="leave out to list the tables")
    _add_result_options(read_parser)
    read_parser.set_defaults(command=_read_store)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that a store no longer needs"
    )
    superseded_parser.add_argument(
        "store", help="the folder of a report or of a job's tables"
    )
    superseded_parser.set_defaults(command=_list_superseded_folders)
    return parser


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(query).parameters
    parser.add_argument("--data", required=True, help="the folder of exports")
    parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )
    parser.add_argument(
        "--settings", type=_load_toml, default={}, help="a TOML file of settings"
    )
    parser.add_argument(
        "--headers",
        type=_load_toml,
        default={},
        help="a TOML file that maps CSV headers to column names",
    )
    for name in filter(_OPTIONS.__contains__, parameters):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=parameters[name].default,
            **_OPTIONS[name],
        )

    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
        )
        parser.add_argument(
            "--interval",
            help='keep running and look for files this often, e.g. "1 minute"',
        )
    if "source" in parameters:
        warehouse_group = parser.add_mutually_exclusive_group()
        warehouse_group.add_argument(
            "--snapshot", help="read the warehouse from this stored snapshot"
        )
        warehouse_group.add_argument(
            "--jdbc",
            type=_load_toml,
            help="or from a database: a TOML file of JDBC options",
        )
        parser.add_argument(
            "--stored",
            nargs="+",
            default=[],
            help="prefer the input tables kept in these stores",
        )
        parser.add_argument(
            "--normalised", action="store_true", help="the warehouse is in normal form"
        )
    _add_result_options(parser)
    parser.set_defaults(command=partial(_run_query, query))


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet", help="write the result to this new folder instead of showing it"
    )
    output_group.add_argument("--to-csv", help="the same as CSV")


def _load_toml(path: str) -> dict:
    try:
        return tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _list_entry_points(arguments: argparse.Namespace) -> None:
    for name, query in entry_points().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(query: Callable[..., DataFrame], arguments: argparse.Namespace) -> None:
    settings = replace(Settings.from_mapping(arguments.settings), as_of=arguments.as_of)
    settings = replace(
        settings,
        names=replace(
            settings.names, columns=settings.names.columns | arguments.headers
        ),
    )
    options = {
        name: value for name, value in vars(arguments).items() if name in _OPTIONS
    }
    if "interval" in arguments:
        options["pace"] = TriggerConfig(arguments.files_per_batch, arguments.interval)
    spark = build_session()
    source = (
        _load_tables(spark, arguments, settings.names)
        if "jdbc" in arguments
        else arguments.data
    )
    _output_result(query(spark, source, settings, **options), arguments)


def _load_tables(
    spark: SparkSession, arguments: argparse.Namespace, names: SourceNames
) -> Tables:
    export_reader: OpenTable = partial(read_export, spark, arguments.data, names=names)
    warehouse_reader = export_reader
    if arguments.snapshot:
        warehouse_reader = TableStore(spark, arguments.snapshot).current().read
    elif arguments.jdbc:
        warehouse_reader = partial(
            read_database_table, spark, arguments.jdbc, names=names
        )
    if arguments.normalised:
        warehouse_reader = make_denormalising_reader(warehouse_reader)
    tables = Tables(
        lambda table: (
            export_reader(table) if table in SHEET_SCHEMAS else warehouse_reader(table)
        )
    )
    for version in map(partial(_load_stored_version, spark), arguments.stored):
        tables = tables.replacing(
            **{table: version.read(table) for table in version.tables}
        )
    return tables


def _load_stored_version(spark: SparkSession, path: str) -> Version:
    version = TableStore(spark, path).current()
    if not version.number:
        raise MissingTableError(f"nothing is stored in {path}")
    return version


def _read_store(arguments: argparse.Namespace) -> None:
    version = _load_stored_version(build_session(), arguments.store)
    if arguments.table:
        _output_result(version.read(arguments.table), arguments)
    else:
        print(*version.tables, sep="\n")


def _list_superseded_folders(arguments: argparse.Namespace) -> None:
    for folder in TableStore(build_session(), arguments.store).superseded_folders():
        print(folder)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.to_parquet:
        result.write.parquet(arguments.to_parquet)
    elif arguments.to_csv:
        write_sheet(result, arguments.to_csv)
    else:
        result.show()
