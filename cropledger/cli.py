"""Command-line interface. See ``python -m cropledger --help``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from cropledger.catalog import all_jobs
from cropledger.jobs.build import build_tables
from cropledger.jobs.ingest import load_workbooks
from cropledger.jobs.publish import BY_RELEASE, export_release_tables
from cropledger.presets import coffee_lookups
from cropledger.session import get_session
from cropledger.sources.tables import Lookups
from cropledger.storage import files
from cropledger.storage.csv_parts import FIRST_PART
from cropledger.storage.exports import READ_OPTIONS
from cropledger.storage.raw_sheets import UNCLAIMED_SHEETS
from cropledger.storage.store import TableStore, publish


def _print_table_locations(store: TableStore) -> None:
    """Print the paths of the store's committed tables and any CSV output in the same directory."""
    for name in sorted(files.list_names(store.spark, store.path)):
        if name in store.tables:
            print(name, *store.folders(name), sep="\t")
        elif name in (BY_RELEASE, UNCLAIMED_SHEETS) or files.exists(
            store.spark, f"{store.path}/{name}/{FIRST_PART}"
        ):
            print(name, f"{store.path}/{name}", sep="\t")


def _build(arguments: argparse.Namespace) -> None:
    spark = get_session(arguments.master)
    lookups = (
        Lookups.read(spark, arguments.lookups)
        if arguments.lookups
        else coffee_lookups(spark)
    )
    build_tables(
        spark,
        arguments.raw,
        arguments.external,
        arguments.interim,
        arguments.output,
        lookups,
    )
    _print_table_locations(TableStore(spark, arguments.output))
    for name in ("rejected_releases", "quarantined_workbooks", "cut_rows"):
        excluded_df = spark.read.options(**READ_OPTIONS).csv(
            f"{arguments.interim}/{name}"
        )
        if count := excluded_df.count():
            print(
                f"{name}: {count}, such as {excluded_df.first().asDict()}",
                file=sys.stderr,
            )


def _ingest(arguments: argparse.Namespace) -> None:
    spark = get_session(arguments.master)
    load_workbooks(spark, arguments.raw, arguments.archive)
    store = TableStore(spark, arguments.archive)
    missing_lookups = {
        name: table
        for name, table in vars(coffee_lookups(spark)).items()
        if name not in store.tables
    }
    with store.transaction() as txn:
        txn.replace_all(missing_lookups)
    _print_table_locations(store)


def _export(arguments: argparse.Namespace) -> None:
    spark = get_session(arguments.master)
    export_release_tables(spark, arguments.tables, arguments.output, arguments.release)
    _print_table_locations(TableStore(spark, arguments.output))


def _run(arguments: argparse.Namespace) -> None:
    spark = get_session(arguments.master)
    job = all_jobs()[arguments.job]
    if not arguments.output:
        job(spark, arguments.tables).show(truncate=40)
        return
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, arguments.tables, output_dir=arguments.output)
    else:
        publish(job(spark, arguments.tables), arguments.job, arguments.output)
    _print_table_locations(TableStore(spark, arguments.output))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _list_tables(arguments: argparse.Namespace) -> None:
    store = TableStore(get_session(arguments.master), arguments.folder)
    if arguments.unused:
        print(*store.unused_folders(), sep="\n")
    else:
        _print_table_locations(store)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cropledger", description="Tidy coffee statistics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build", help="turn workbooks and population files into CSV tables"
    )
    build.add_argument("raw", help="folder of workbooks")
    build.add_argument("external", help="folder of population CSV files")
    build.add_argument("interim", help="folder for the tidy tables and the quarantine")
    build.add_argument("output", help="folder for the published tables")
    build.add_argument(
        "--lookups", help="folder of lookup tables; by default the built-in ones"
    )
    build.set_defaults(command=_build)

    ingest = subparsers.add_parser(
        "ingest", help="decode workbooks into an archive with the built-in lookups"
    )
    ingest.add_argument("raw", help="folder of workbooks")
    ingest.add_argument("archive", help="folder for the archive's tables")
    ingest.set_defaults(command=_ingest)

    export = subparsers.add_parser(
        "export", help="write each release's published tables as CSV of their own"
    )
    export.add_argument("tables", help="folder of the archive's tables")
    export.add_argument("output", help="folder to write to")
    export.add_argument(
        "--release",
        nargs=2,
        type=int,
        metavar=("PUBLISHER", "RELEASE"),
        help="write only this one",
    )
    export.set_defaults(command=_export)

    run = subparsers.add_parser(
        "run", help="run one job on an archive of Parquet tables"
    )
    run.add_argument(
        "job", choices=sorted(all_jobs()), metavar="job", help="see the jobs command"
    )
    run.add_argument("tables", help="folder of the archive's tables")
    run.add_argument(
        "--output", help="folder to write to; without it the first rows are shown"
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    tables = subparsers.add_parser(
        "tables", help="show where the current tables of an output folder lie"
    )
    tables.add_argument("folder")
    tables.add_argument(
        "--unused", action="store_true", help="list the folders that may be expired"
    )
    tables.set_defaults(command=_list_tables)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except FileNotFoundError as error:
        parser.error(str(error))
