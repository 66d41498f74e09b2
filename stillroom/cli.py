"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stillroom import loading
from stillroom.archiving import archive_withdrawn
from stillroom.catalog import ENTITIES, Feeds
from stillroom.folding import deduplicate_flavors, deduplicate_vendors, folded_ids
from stillroom.jobs import Job, discover_jobs
from stillroom.operators.differences import diff_catalogs
from stillroom.operators.keys import union_by_name
from stillroom.operators.merge import MATCH_SCOPES, MergeOptions
from stillroom.operators.unique_keys import UniqueKey
from stillroom.plans.publishing import publish_cleaned_catalog
from stillroom.plans.sheet_files import ingest_sheets
from stillroom.schemas import FEED_SUPPLIER
from stillroom.scratch import clear_scratch
from stillroom.session import build_session
from stillroom.sources.catalog_store import CatalogStore, read_catalog
from stillroom.sources.database import Database
from stillroom.sources.database_tables import write_database_catalog
from stillroom.sources.page_audit import (
    EXPECTED_PAGE_COUNTS,
    audit_pages,
    backfill_download,
)
from stillroom.sources.pages import (
    BAD_FILE_POLICIES,
    PAGE_PREFIX,
    BadPage,
    Download,
    IncompleteFeed,
    get_bad_pages,
)
from stillroom.sources.sheets import SheetFolder
from stillroom.sources.tables import table_path
from stillroom.sources.versions import VersionConflict
from stillroom.streaming.daily_import import sync_stream

Command = Callable[[SparkSession, argparse.Namespace], None]

_HANDLED_ERRORS = (
    loading.LoadRefused,
    BadPage,
    IncompleteFeed,
    VersionConflict,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session, then clean up its scratch tables."""
    arguments = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stillroom").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        return run_command(spark, arguments)
    finally:
        clear_scratch(spark)


def run_command(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the command and return its exit code: 1 if rejected with no changes made, else 0."""
    try:
        arguments.command(spark, arguments)
    except _HANDLED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    arguments = parser.parse_args(argv)
    try:
        if "unique_key" in arguments:
            arguments.options = _get_merge_options(arguments)
        if arguments.command is _run:
            arguments.job = jobs[arguments.job]
            arguments.settings = _parse_job_settings(arguments.job, arguments.settings)
    except ValueError as error:
        parser.error(str(error))
    return arguments


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stillroom")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    for import_parser in (
        add_command("import", _import, "feed_folder", "catalog"),
        add_command(
            "import-database", _import_database, "feed_folder", "url", "report_folder"
        ),
    ):
        _add_merge_options(import_parser, MergeOptions())
        import_parser.add_argument(
            "--strict", action="store_true", help="load all records or none"
        )
        import_parser.add_argument(
            "--on-bad-file", choices=BAD_FILE_POLICIES, default="quarantine"
        )
    stream_parser = add_command(
        "stream-import", _stream_import, "feed_folder", "catalog", "progress"
    )
    _add_merge_options(stream_parser, MergeOptions())
    sheets_parser = add_command(
        "import-sheets", _import_sheets, "sheet_folder", "vendor_directory", "catalog"
    )
    _add_merge_options(sheets_parser, loading.SHEET_OPTIONS)
    sheets_parser.add_argument(
        "--index", help="Parquet table of each file_name's vendor_code and layout"
    )
    add_command("append-vendors", _append_vendors, "pages", "catalog")
    add_command("tidy", _tidy, "catalog")
    fold_parser = add_command("fold", _fold, "catalog")
    archive_parser = add_command(
        "archive", _archive, "feed_folder", "earlier_folder", "catalog", "archive"
    )
    archive_parser.add_argument("--supplier", type=int, default=FEED_SUPPLIER)
    add_command("copy-to-database", _copy_to_database, "catalog", "url")

    audit_parser = add_command("audit-pages", _audit_pages, "feed_folder")
    _add_page_plan_options(audit_parser, dict.fromkeys(EXPECTED_PAGE_COUNTS, 0))
    repair_parser = add_command(
        "repair-download", _repair_download, "feed_folder", "earlier_folder", "output"
    )
    _add_page_plan_options(repair_parser, EXPECTED_PAGE_COUNTS)
    ingest_parser = add_command(
        "ingest-sheets", _ingest_sheets, "sheet_folder", "vendor_directory", "output"
    )
    diff_parser = add_command("diff", _diff, "catalog")
    diff_parser.add_argument("versions", type=int, nargs=2)
    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=jobs, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="the job's other parameters"
    )
    run_parser.epilog = "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    run_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    for report_parser in (
        fold_parser,
        archive_parser,
        audit_parser,
        repair_parser,
        ingest_parser,
        diff_parser,
        run_parser,
    ):
        report_parser.add_argument(
            "--report", help="write the result to this new Parquet folder"
        )
    return parser


def _add_merge_options(parser: argparse.ArgumentParser, defaults: MergeOptions) -> None:
    parser.add_argument("--supplier", type=int, default=defaults.supplier)
    parser.add_argument(
        "--match-scope", choices=MATCH_SCOPES, default=defaults.match_scope
    )
    parser.add_argument(
        "--unique-key",
        type=UniqueKey.parse,
        action="append",
        default=[],
        metavar="NAME=COLUMNS",
        help="skip new flavors that break this key, such as name=vendor_id,lower(name)",
    )


def _get_merge_options(arguments: argparse.Namespace) -> MergeOptions:
    unique_keys = tuple(arguments.unique_key)
    return MergeOptions(
        arguments.supplier, arguments.match_scope, unique_keys=unique_keys
    )


def _add_page_plan_options(
    parser: argparse.ArgumentParser, defaults: Mapping[str, int]
) -> None:
    parser.add_argument(
        "--prefix", default=PAGE_PREFIX, help="what precedes a page's number"
    )
    for feed, page_count in defaults.items():
        parser.add_argument(
            f"--{feed}", type=int, default=page_count, help="pages planned for it"
        )


def _get_page_plan(arguments: argparse.Namespace) -> dict[str, int]:
    return {feed: getattr(arguments, feed) for feed in EXPECTED_PAGE_COUNTS}


def _parse_job_settings(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` pairs, casting to each parameter default's type (``str`` for None)."""
    _, _, *optional_params = inspect.signature(job).parameters.values()
    param_types = {
        p.name: str if p.default is None else type(p.default) for p in optional_params
    }
    settings = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in param_types:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it has {list(param_types)}"
            )
        settings[name] = param_types[name](value)
    return settings


def _write_or_show(df: DataFrame, report_path: str | None) -> None:
    if report_path:
        df.write.parquet(report_path)
    else:
        df.show(truncate=40)


def _report_problem_files(files_df: DataFrame, message: str) -> None:
    if not files_df.isEmpty():
        print(f"{files_df.count()} files {message}:")
        files_df.show(truncate=False)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job on a folder of tables."""
    _write_or_show(
        arguments.job(spark, arguments.data_dir, **arguments.settings), arguments.report
    )


def _import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Import downloaded JSON pages into a catalog."""
    result = loading.import_download(
        spark,
        arguments.feed_folder,
        arguments.catalog,
        arguments.options,
        strict=arguments.strict,
        on_bad_file=arguments.on_bad_file,
    )
    print(result.report)


def _import_database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Import downloaded JSON pages into the catalog in a database."""
    report = loading.import_into_database(
        Database(spark, arguments.url),
        arguments.feed_folder,
        arguments.report_folder,
        arguments.options,
        strict=arguments.strict,
        on_bad_file=arguments.on_bad_file,
    )
    print(report)


def _stream_import(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Take in newly landed flavor pages, and load each day that is over."""
    locations = (arguments.feed_folder, arguments.catalog, arguments.progress)
    for result in sync_stream(spark, *locations, arguments.options):
        print(result.report)


def _import_sheets(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Import a folder of vendors' sheets into a catalog."""
    index_df = spark.read.parquet(arguments.index) if arguments.index else None
    _, result = loading.import_sheet_folder(
        SheetFolder(spark, arguments.sheet_folder, index_df),
        spark.read.parquet(arguments.vendor_directory),
        arguments.catalog,
        arguments.options,
    )
    print(result.report)
    skipped_df = spark.read.parquet(*result.version.folders["unrecognised_files"])
    _report_problem_files(skipped_df, "were not read")


def _append_vendors(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append the vendors in a page file or folder under their own ids."""
    outcomes_df = loading.append_vendor_pages(spark, arguments.pages, arguments.catalog)
    outcomes_df.groupBy("outcome").count().show()


def _tidy(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Publish a catalog again without its repeated and dangling links."""
    print(
        f"Published version {publish_cleaned_catalog(CatalogStore(spark, arguments.catalog)).number}"
    )


def _fold(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fold a catalog's duplicate vendors and flavors, and list where each folded id leads."""
    read_catalog(spark, arguments.catalog)
    store = CatalogStore(spark, arguments.catalog)
    deduplicate_vendors(store)
    deduplicate_flavors(store)
    id_mappings = (
        folded_ids(store, e).select(lit(e.name).alias("entity"), "*") for e in ENTITIES
    )
    _write_or_show(union_by_name(id_mappings), arguments.report)


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Move the vendors and flavors that the source has withdrawn from a catalog to an archive."""
    read_catalog(spark, arguments.catalog)
    downloads = []
    for folder in (arguments.earlier_folder, arguments.feed_folder):
        vendors, flavors = Download(spark, folder).feeds()
        _report_problem_files(
            get_bad_pages(vendors, flavors), f"of {folder} gave no records"
        )
        downloads.append(Feeds(vendors.records(), flavors.records()))
    stores = (
        CatalogStore(spark, location)
        for location in (arguments.catalog, arguments.archive)
    )
    _write_or_show(
        archive_withdrawn(*stores, downloads, arguments.supplier), arguments.report
    )


def _audit_pages(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the pages of a download that are missing, bad, short or possibly not the last."""
    pages = Download(spark, arguments.feed_folder).pages()
    audit_df = audit_pages(pages, _get_page_plan(arguments), prefix=arguments.prefix)
    _write_or_show(
        audit_df.filter("status <> 'full' OR maybe_cut_off"), arguments.report
    )


def _repair_download(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Complete the feeds of a download that lost pages from an earlier download."""
    latest_download = Download(spark, arguments.feed_folder)
    earlier_feeds = Feeds(
        *(feed.records() for feed in Download(spark, arguments.earlier_folder).feeds())
    )
    page_plan = _get_page_plan(arguments)
    output_dir = arguments.output
    prefix = arguments.prefix
    records_df = backfill_download(
        latest_download, earlier_feeds, page_plan, output_dir, prefix
    )
    ignored_df = spark.read.parquet(table_path(output_dir, "ignored_files"))
    _report_problem_files(
        ignored_df, f"are not named {prefix}N.json and were ignored; see --prefix"
    )
    _write_or_show(records_df, arguments.report)


def _ingest_sheets(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Read a folder of sheets without an index, and say what each file was taken for."""
    sheets = SheetFolder(spark, arguments.sheet_folder)
    vendor_directory_df = spark.read.parquet(arguments.vendor_directory)
    _write_or_show(
        ingest_sheets(sheets, vendor_directory_df, arguments.output), arguments.report
    )


def _diff(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the values and links that differ between two versions of a catalog."""
    store = CatalogStore(spark, arguments.catalog)
    before, after = (store.read(store.version(number)) for number in arguments.versions)
    _write_or_show(diff_catalogs(before, after), arguments.report)


def _copy_to_database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replace the catalog tables of a database with the current catalog."""
    write_database_catalog(
        Database(spark, arguments.url), read_catalog(spark, arguments.catalog)
    )
