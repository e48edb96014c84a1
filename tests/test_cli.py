"""End-to-end CLI tests, from warehouse setup to report output."""

from __future__ import annotations

from decimal import Decimal

import pytest

from mostrador import Warehouse
from mostrador.cli import main
from tests.compare import collect_sorted_rows
from tests.shop import customer, land_records, line, order, product


def test_end_to_end_from_landing_files_to_live_views_and_report(
    spark, tmp_path, capsys
):
    root, landing, output = (
        str(tmp_path / name) for name in ("warehouse", "inbox", "report")
    )
    common_args = ["--warehouse", root, "--prefix", "cli_", "--landing", landing]
    assert main(["setup", *common_args]) == 0
    assert len(list((tmp_path / "inbox").iterdir())) == 4

    records = [
        customer(1),
        product(1, stock_actual=3),
        order(1),
        line(1),
        line(2, product_id=None),
    ]
    land_records(Warehouse(spark, root, "cli_", landing), "day-1", *records)
    assert main(["refresh", *common_args]) == 1
    assert (
        main(["refresh", *common_args, "--on-violation", "set-aside", "--wide-sales"])
        == 0
    )
    assert "fact_ventas" in capsys.readouterr().out

    (tmp_path / "inbox" / "pedidos" / "cut-short.json").write_text('[{"order_id": 2')
    assert main(["check", *common_args]) == 0
    assert "bad_json" in capsys.readouterr().out
    assert main(["check", *common_args, "--output", str(tmp_path / "faults")]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "faults")).select("status")
    ) == [("bad_json",)]
    assert main(["merge", *common_args]) == 0
    assert main(["compact", *common_args]) == 0
    assert collect_sorted_rows(
        spark.table("cli_gold.fact_ventas_incremental").select("order_item_id")
    ) == [(1,)]

    assert main(["live", *common_args]) == 0
    assert collect_sorted_rows(
        spark.table("cli_live.alertas_de_stock").select("product_id", "stock_actual")
    ) == [(1, 3)]
    assert collect_sorted_rows(
        spark.table("cli_live.ventas_por_canal_al_dia").select("unidades")
    ) == [(1,)]
    assert main(["dashboard", *common_args]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT 'lines: ' || count(*) FROM cli_gold.fact_ventas",
                *common_args,
            ]
        )
        == 0
    )
    assert {"top_products", "lines:"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    assert main(["run", "sales_by_channel", *common_args, "--output", output]) == 0
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        ("web", Decimal("10.00"))
    ]

    assert main(["pack", *common_args]) == 0
    capsys.readouterr()
    assert main(["rules", "productos", *common_args]) == 0
    (tmp_path / "rules.json").write_text(
        capsys.readouterr().out.replace('"warn"', '"drop"').replace(">= 0", ">= 10")
    )
    assert (
        main(
            [
                "backfill",
                "productos",
                "--rules",
                str(tmp_path / "rules.json"),
                *common_args,
            ]
        )
        == 0
    )
    query = "SELECT product_id, (SELECT count(*) FROM fact_ventas) AS sold FROM cli_quality.productos_dropped"
    assert (
        main(["sql", query, *common_args, "--output", str(tmp_path / "dropped")]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "dropped"))) == [
        (1, 0)
    ]

    for _ in range(2):
        assert main(["refresh", *common_args, "--force-gold"]) == 0
    assert main(["superseded", *common_args]) == 0
    stdout = capsys.readouterr().out
    assert stdout.count("version-0") == 4 and "bronze/clientes_raw/batch-0" in stdout


def test_list_shows_jobs_and_run_requires_input(spark, capsys):
    assert main(["list"]) == 0
    assert "top_products " in capsys.readouterr().out
    with pytest.raises(SystemExit, match="needs --data"):
        main(["run", "silver_orders"])
