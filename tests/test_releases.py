"""Tests for releases: consistent reads across the four gold tables, rollbacks and query exports."""

from __future__ import annotations

import itertools
import re
from threading import Event

import pytest
from pyspark.errors import ParseException, SparkRuntimeException

from mostrador import Warehouse, refresh
from mostrador.cli import main
from mostrador.jobs.exports import export_query, run_query
from mostrador.jobs.gold import refresh_gold
from mostrador.jobs.refresh import ingest
from mostrador.jobs.releases import open_release, summarize_release_changes, roll_back
from mostrador.plans.model import resolve_in_single_release
from mostrador.plans.tables import FACT, STAR_TABLES
from mostrador.session import run_concurrently
from mostrador.sources import views
from mostrador.sources.tables import SnapshotTable
from mostrador.sources.update_log import UpdateLog
from tests.compare import get_executed_plan, collect_sorted_rows
from tests.shop import customer, land_records, line, local_path, order, product

ROW_COUNTS_SQL = f"SELECT {', '.join(f'(SELECT count(*) FROM {table.spec.name})' for table in STAR_TABLES)}"
OLD, NEW = (1, 1, 1, 1), (2, 2, 2, 2)


@pytest.fixture
def outdated(warehouse) -> Warehouse:
    """Return a warehouse whose next gold refresh adds one row to each table."""
    land_records(warehouse, "first", customer(1), product(1), order(1), line(1))
    refresh(warehouse)
    land_records(
        warehouse,
        "second",
        customer(2),
        product(2),
        order(2, 2, fecha_pedido="2024-02-29"),
        line(2, 2, 2),
    )
    ingest(warehouse)
    return warehouse


def get_logged_row_counts(warehouse: Warehouse) -> tuple[int, ...]:
    counts_by_dataset = dict(
        UpdateLog(warehouse).row_counts().select("dataset", "rows_kept").collect()
    )
    return tuple(counts_by_dataset[table.spec.name] for table in STAR_TABLES)


def inject_failure(patch, target: type, method_name: str, fail_on_call: int) -> None:
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == fail_on_call:
            raise ConnectionError("made up for the test")
        return original(*args)

    patch.setattr(target, method_name, fail_on_nth_call)


def catalog_only_session(warehouse: Warehouse):
    """Return a new session that reads gold tables only through the catalog, as a BI tool would."""
    session = warehouse.spark.newSession()
    session.sql(f"USE {warehouse.namespace('gold')}")
    return session


def test_query_resolves_against_single_release_during_concurrent_rollbacks(
    spark, outdated
):
    refresh_gold(outdated)
    client = catalog_only_session(outdated)
    finished = Event()
    keys_sql = " UNION ALL ".join(
        f"SELECT {next(iter(table.spec.columns))} FROM {table.spec.name}"
        for table in STAR_TABLES
    )

    def alternate_releases() -> None:
        try:
            for release in [1, 2] * 10:
                roll_back(outdated, release)
        finally:
            finished.set()

    def poll_resolved_versions() -> set[frozenset[str]]:
        version_sets = set()
        while not finished.is_set():
            version_sets.add(
                frozenset(
                    re.findall(
                        r"/version-(\d+)/", " ".join(client.sql(keys_sql).inputFiles())
                    )
                )
            )
        return version_sets

    assert run_concurrently(spark, alternate_releases, poll_resolved_versions)[1] == {
        frozenset("0"),
        frozenset("1"),
    }


def test_release_view_uses_single_scan_with_predicate_pushdown_and_column_pruning(
    outdated,
):
    df = catalog_only_session(outdated).sql(
        "SELECT monto_total FROM fact_ventas WHERE order_id = 1"
    )
    plan = get_executed_plan(df)
    assert plan.count("FileScan") == 1 and "Union" not in plan and "struct(" not in plan
    assert (
        "EqualTo(order_id,1)" in plan
        and "struct<order_id:bigint,monto_total:decimal(27,2)>" in plan
    )


def test_catalog_retains_two_releases_and_older_data_files_are_kept(spark, outdated):
    for _ in range(2):
        refresh_gold(outdated, force=True)
    table_names = {
        table.name
        for table in spark.catalog.listTables(outdated.namespace("gold", "_versions"))
    }
    assert table_names == {
        views.RELEASE_VIEW,
        *(
            f"{table.spec.name}_{version}"
            for table in STAR_TABLES
            for version in (1, 2)
        ),
    }
    roll_back(outdated, 1)
    assert tuple(catalog_only_session(outdated).sql(ROW_COUNTS_SQL).first()) == OLD


def test_refresh_replaces_view_pinned_to_one_version(spark, outdated):
    fact_table = SnapshotTable(outdated, FACT.spec)
    spark.sql(f"ALTER VIEW {fact_table.name} AS SELECT * FROM {fact_table.as_sql(0)}")
    refresh_gold(outdated)
    assert tuple(catalog_only_session(outdated).sql(ROW_COUNTS_SQL).first()) == NEW


def test_warehouse_rebuilt_at_same_path_does_not_return_stale_rows(
    spark, outdated, tmp_path
):
    fact_name = SnapshotTable(outdated, FACT.spec).name
    assert spark.table(fact_name).count() == 1
    for folder in ("gold", "releases"):
        local_path(outdated.root / folder).rename(tmp_path / f"earlier_{folder}")
    refresh_gold(outdated)
    assert spark.table(fact_name).count() == 2


def test_query_stays_pinned_to_its_release_and_retries_if_it_spans_two(spark, outdated):
    pinned_df = run_query(outdated, ROW_COUNTS_SQL)
    attempts = []

    def read_tables_across_refresh():
        customers_df = spark.table(f"{outdated.namespace('gold')}.dim_cliente")
        attempts.append(refresh_gold(outdated))
        return customers_df, spark.table(f"{outdated.namespace('gold')}.fact_ventas")

    assert [
        df.count()
        for df in resolve_in_single_release(outdated, read_tables_across_refresh)
    ] == [2, 2] and len(attempts) == 2
    assert tuple(pinned_df.first()) == OLD


def test_rejects_unknown_or_deleted_release(outdated):
    refresh_gold(outdated)
    for release in (0, 3):
        with pytest.raises(ValueError, match="no release"):
            roll_back(outdated, release)
    assert (SnapshotTable(outdated, FACT.spec).folder / "version-0").remove_if_own()
    for operation in (roll_back, open_release):
        with pytest.raises(FileNotFoundError, match="fact_ventas"):
            operation(outdated, 1)
    assert tuple(run_query(outdated, ROW_COUNTS_SQL).first()) == NEW


def test_cli_manages_releases_and_compaction(outdated, capsys):
    def run_cli(*args: str) -> str:
        assert (
            main(
                [
                    *args,
                    "--warehouse",
                    str(outdated.root),
                    "--prefix",
                    "release_commands_",
                ]
            )
            == 0
        )
        return capsys.readouterr().out.replace(" ", "")

    packs_dir = outdated.root / "silver" / "clientes" / "_packs"
    assert run_cli("refresh", "--max-batches", "3") and not packs_dir.exists()
    assert run_cli("refresh", "--max-batches", "2") and packs_dir.exists()
    assert "|2|1|1|1|1|" in run_cli("releases")
    assert "|fact_ventas|1|0|10.00|" in run_cli("changes", "1", "2")
    assert "|1|1|1|1|" in run_cli("sql", ROW_COUNTS_SQL, "--release", "1")
    assert run_cli("rollback", "1") and "|1|1|1|1|" in run_cli("sql", ROW_COUNTS_SQL)


def test_export_is_all_or_nothing_and_backs_up_previous_output(
    spark, outdated, tmp_path
):
    output_path = str(tmp_path / "exports" / "sales")
    fact_name = f"{outdated.namespace('gold')}.fact_ventas"
    cross_join_sql = f"SELECT id, ' ' AS blank, '' AS empty, monto_total FROM {fact_name}, range(500)"
    assert export_query(outdated, f"{cross_join_sql};", output_path) is None
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (row_id, " ", "", 10) for row_id in range(500)
    ]

    with pytest.raises(SparkRuntimeException, match="made to fail"):
        export_query(
            outdated,
            "SELECT string(raise_error('made to fail')) FROM dim_fecha",
            output_path,
        )
    with pytest.raises(ParseException):
        export_query(outdated, "DROP VIEW fact_ventas", output_path)
    with pytest.raises(FileExistsError):
        export_query(outdated, cross_join_sql, str(outdated.root))
    assert spark.read.parquet(output_path).count() == 500

    names_sql = "WITH names AS (SELECT nombre_producto || ' ' AS name FROM dim_producto) SELECT * FROM names -- all"
    backup_path = export_query(outdated, names_sql, output_path, "csv")
    assert [
        row.asDict() for row in spark.read.csv(output_path, header=True).collect()
    ] == [{"name": "Taza, roja "}]
    assert spark.read.parquet(str(backup_path)).count() == 500


def test_release_diff_skips_hash_shuffle_for_first_release_and_reuses_exchange_for_rollback(
    outdated,
):
    refresh_gold(outdated)
    roll_back(outdated, 1)
    changes_df = summarize_release_changes(outdated, 0, 1)
    assert "hashpartitioning" not in get_executed_plan(changes_df) and (
        "fact_ventas",
        1,
        0,
        10,
    ) in collect_sorted_rows(changes_df)
    changes_df = (
        summarize_release_changes(outdated, 1, 2)
        .union(summarize_release_changes(outdated, 2, 3))
        .filter("dataset = 'fact_ventas'")
    )
    assert "ReusedExchange" in get_executed_plan(changes_df)
    assert collect_sorted_rows(changes_df) == [
        ("fact_ventas", 0, 1, -10),
        ("fact_ventas", 1, 0, 10),
    ]
