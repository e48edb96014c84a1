"""Command-line interface. See `python -m mostrador --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from mostrador.audits.files import check_landing_folders
from mostrador.catalogue import discover_runnable_functions
from mostrador.entities import ENTITIES
from mostrador.jobs.backfill import backfill
from mostrador.jobs.exports import EXPORT_FORMAT_OPTIONS, export_query, run_query
from mostrador.jobs.gold import refresh_wide_sales
from mostrador.jobs.merges import merge_all
from mostrador.jobs.readers import gold_dashboard
from mostrador.jobs.refresh import ingest, refresh
from mostrador.jobs.releases import (
    summarize_release_changes,
    release_history,
    roll_back,
)
from mostrador.jobs.upkeep import (
    compact_tables,
    keep_up,
    replaced_folders,
    rewrite_small_files,
)
from mostrador.operators.quality import RuleViolationError
from mostrador.plans.model import StoredModel
from mostrador.session import build_session
from mostrador.sources.journal import RuleRevisionStore, rules_from_json
from mostrador.sources.storage import Location
from mostrador.sources.tables import list_superseded_versions
from mostrador.sources.update_log import UpdateLog
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.live_views import update_live_views
from mostrador.streaming.silver import OnViolation

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100
SILVER_TABLES = {entity.name: entity for entity in ENTITIES}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mostrador", description="Retail sales analytics on Spark."
    )
    parser.set_defaults(max_batches=None)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="the warehouse's root folder"
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="goes before the names of its catalog namespaces",
        )
        subparser.add_argument(
            "--landing",
            help="the folder with the entities' landing folders, if not in the root",
        )
        return subparser

    def add_validating_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = add_command(name, summary)
        subparser.add_argument(
            "--on-violation",
            type=OnViolation,
            choices=list(OnViolation),
            default=OnViolation.STOP,
            help="what to do about rows that break a fail rule, such as lines without an order id (default: stop)",
        )
        return subparser

    def add_maintenance_option(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--max-batches",
            type=int,
            help="then pack or compact tables with so many loose batches",
        )
        return subparser

    def add_ingest_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = add_maintenance_option(add_validating_command(name, summary))
        subparser.add_argument(
            "--strict-types",
            action="store_true",
            help="fail on a value that cannot be read",
        )
        return subparser

    add_command("setup", "Create the namespaces and landing folders.")
    subparser = add_command(
        "check",
        "Show the landed files with faults that ingestion would pass in silence.",
    )
    subparser.add_argument(
        "--output",
        help="a new folder for all of them as Parquet; else the first are shown",
    )
    subparser = add_ingest_command(
        "refresh", "Take newly landed files through bronze, silver and gold."
    )
    subparser.add_argument(
        "--force-gold",
        action="store_true",
        help="recompute gold even if silver has not changed",
    )
    subparser.add_argument(
        "--wide-sales",
        action="store_true",
        help="also store the sales that reports read",
    )
    add_ingest_command(
        "merge",
        "Take newly landed files into silver, and merge them into the incremental tables.",
    )
    add_maintenance_option(
        add_command("live", "Bring the live views up to date with bronze.")
    )
    add_command("compact", "Net out the change logs of the merged tables.")
    subparser = add_command(
        "pack", "Rewrite the small files that updates have left in the growing tables."
    )
    subparser.add_argument(
        "--file-mb",
        type=int,
        help="the file size to aim for; by default 8 to 128, to use all cores",
    )
    subparser = add_command("rules", "Print the rules of a silver table, as JSON.")
    subparser.add_argument("table", choices=SILVER_TABLES)
    subparser = add_validating_command(
        "backfill",
        "Give a silver table other rules, and apply them to its history and to gold.",
    )
    subparser.add_argument("table", choices=SILVER_TABLES)
    subparser.add_argument(
        "--rules",
        required=True,
        help="a JSON file like the output of the rules command",
    )
    add_command(
        "dashboard", "Show the four dashboard reports from gold as it is stored."
    )
    subparser = add_command(
        "sql", "Run a SQL query over the stored tables, with gold as of one refresh."
    )
    subparser.add_argument(
        "statement", help="such as: SELECT count(*) FROM gold.fact_ventas"
    )
    subparser.add_argument(
        "--output",
        help="a folder for the whole result, replacing the last; else its start is shown",
    )
    subparser.add_argument(
        "--format",
        choices=EXPORT_FORMAT_OPTIONS,
        default="parquet",
        help="that of the output (default: parquet)",
    )
    subparser.add_argument(
        "--release",
        type=int,
        help="the release that gold tables named without `gold.` show",
    )
    add_command(
        "releases", "Show the releases of the star schema and their table versions."
    )
    subparser = add_command(
        "changes", "Count the rows that were added and removed between two releases."
    )
    subparser.add_argument("before", type=int, help="a release, or 0 for nothing")
    subparser.add_argument("after", type=int)
    subparser = add_command(
        "rollback", "Give readers an earlier release again, until the next refresh."
    )
    subparser.add_argument("release", type=int)
    add_command(
        "superseded",
        "Print the folders of table versions and batches that are no longer needed.",
    )
    subparser = add_command(
        "run", "Run a job, audit, report or model by name.", needs_warehouse=False
    )
    subparser.add_argument(
        "name",
        choices=discover_runnable_functions(),
        metavar="NAME",
        help="see the list command",
    )
    subparser.add_argument(
        "--data", help="a folder of raw tables; without it, reports read the warehouse"
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its start is shown",
    )
    subparsers.add_parser("list", help="Print the names that run accepts.")
    return parser


def _run_list_command() -> None:
    for name, function in discover_runnable_functions().items():
        print(f"{name:28} {inspect.getdoc(function).splitlines()[0]}")


def _run_check_command(warehouse: Warehouse, output_path: str | None) -> None:
    bad_files_df = check_landing_folders(warehouse).filter(
        "status != 'ok' OR ragged_records > 0 OR copy_of IS NOT NULL"
    )
    if output_path:
        bad_files_df.write.parquet(output_path)
    else:
        bad_files_df.orderBy("path").show(MAX_DISPLAY_ROWS, truncate=False)


def _run_refresh_command(warehouse: Warehouse, args: argparse.Namespace) -> None:
    refresh(warehouse, args.on_violation, args.strict_types, args.force_gold)
    if args.wide_sales:
        refresh_wide_sales(warehouse)
    UpdateLog(warehouse).row_counts().orderBy("dataset").show(truncate=False)


def _run_sql_command(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if not args.output:
        run_query(warehouse, args.statement, args.release).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    elif backup_path := export_query(
        warehouse, args.statement, args.output, args.format, args.release
    ):
        print(f"The previous export is kept as {backup_path}")


def _run(
    spark: SparkSession, warehouse: Warehouse | None, args: argparse.Namespace
) -> None:
    function = discover_runnable_functions()[args.name]
    parameters = inspect.signature(function).parameters
    if not args.data and not (warehouse and "source" in parameters):
        raise SystemExit(
            f"{args.name} needs --data"
            + (" or --warehouse" if "source" in parameters else "")
        )
    kwargs = {"warehouse": warehouse} if "warehouse" in parameters else {}
    result_df = function(spark, args.data or StoredModel(warehouse), **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code, which is 1 if a fail rule violation aborted an update."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _run_list_command()
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    warehouse = (
        Warehouse(spark, args.warehouse, args.prefix, args.landing)
        if args.warehouse
        else None
    )
    try:
        match args.command:
            case "setup":
                warehouse.set_up()
            case "check":
                _run_check_command(warehouse, args.output)
            case "refresh":
                _run_refresh_command(warehouse, args)
            case "merge":
                ingest(warehouse, args.on_violation, args.strict_types)
                merge_all(warehouse)
            case "live":
                update_live_views(warehouse)
            case "compact":
                compact_tables(warehouse)
            case "pack":
                rewrite_small_files(warehouse, args.file_mb and args.file_mb << 20)
            case "rules":
                _, rules = RuleRevisionStore(
                    warehouse, SILVER_TABLES[args.table]
                ).current()
                print(json.dumps(list(map(asdict, rules)), indent=2))
            case "backfill":
                rules = rules_from_json(
                    json.loads(Location(spark, args.rules).read_text())
                )
                backfill(warehouse, SILVER_TABLES[args.table], rules, args.on_violation)
            case "dashboard":
                dashboard_df = gold_dashboard(warehouse).orderBy(
                    "report", "position", "label"
                )
                dashboard_df.show(MAX_DISPLAY_ROWS, truncate=40)
            case "sql":
                _run_sql_command(warehouse, args)
            case "releases":
                release_history(warehouse).show(MAX_DISPLAY_ROWS)
            case "changes":
                summarize_release_changes(warehouse, args.before, args.after).show()
            case "rollback":
                print(
                    f"Release {roll_back(warehouse, args.release)} shows the tables of release {args.release}"
                )
            case "superseded":
                for folder in (
                    *list_superseded_versions(warehouse),
                    *replaced_folders(warehouse),
                ):
                    print(folder)
            case "run":
                _run(spark, warehouse, args)
    except RuleViolationError as violation:
        log.error("%s. Gold was left as it was; see --on-violation.", violation)
        return 1
    if args.max_batches is not None:
        keep_up(warehouse, args.max_batches)
    return 0
