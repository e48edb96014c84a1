"""Tests for the physical plan properties that determine whether the jobs scale on a large cluster."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mostrador import Model, Warehouse
from mostrador.audits import amounts, files, keys
from mostrador.crosscheck import crosscheck_sql
from mostrador.entities import CUSTOMERS, ENTITIES, LINES, ORDERS, PRODUCTS
from mostrador.jobs import gold
from mostrador.jobs.refresh import rebuild_without_bad_files
from mostrador.operators.joins import salted_anti_join
from mostrador.operators.scratch import materialize
from mostrador.plans.tables import FACT, silver_spec
from mostrador.reports import customers, dashboard, orders, products
from mostrador.sources.raw import RawTables
from mostrador.sources.tables import AppendTable
from mostrador.streaming.incremental import deduplicate_against_history
from mostrador.streaming.silver import SilverTable
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tests.shop import line, local_path, build_raw_table

# Lower the thresholds so that Spark plans the small test tables as it would very large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4kb",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.maxMetadataStringLength": "10000",
}
SKEWED_ROW_COUNT = 50_000


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def hot_shop(spark):
    """Build a skewed model where one customer, one product and one order each get a third of the referencing rows."""

    def build_skewed_key_expr(seed, num_keys):
        return f"if(pmod(xxhash64(id, {seed}), 3) = 0, 0, pmod(xxhash64(id, {seed}, 1), {num_keys}))"

    measures = {"cantidad": "1", "precio_unitario": "id", "descuento": "0"}
    table_specs = {
        CUSTOMERS: (500, {"segmento": "'Retail'"}),
        PRODUCTS: (500, {"precio_unitario": "1"}),
        ORDERS: (
            9_000,
            {
                "customer_id": build_skewed_key_expr(1, 500),
                "fecha_pedido": "'2024-01-01'",
                "estado_pedido": "'completado'",
            },
        ),
        LINES: (
            30_000,
            {
                "order_id": build_skewed_key_expr(2, 9_000),
                "product_id": build_skewed_key_expr(3, 500),
                **measures,
            },
        ),
    }
    tables = {}
    for entity, (row_count, overrides) in table_specs.items():
        columns = {
            **dict.fromkeys(entity.fields, "NULL"),
            entity.key: "id",
            **overrides,
        }
        tables[entity] = materialize(
            spark.range(row_count).selectExpr(
                *(f"string({v}) AS {k}" for k, v in columns.items())
            )
        )
    return Model(tables.get)


@pytest.fixture(scope="module")
def flooded_shop(spark, sample_dir):
    """Build a model of the sample tables, adding `SKEWED_ROW_COUNT` duplicates of one valid row to each."""
    tables = {}
    for entity in ENTITIES:
        raw_df = RawTables(spark, sample_dir).read(entity)
        valid_df = (
            entity.valid(raw_df, *raw_df.columns[len(entity.fields) :])
            .dropna()
            .orderBy(entity.key)
            .limit(1)
        )
        template_df = valid_df.withColumns(
            {name: F.col(name).cast("string") for name in entity.fields}
        )
        duplicates_df = template_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(SKEWED_ROW_COUNT)))
        ).drop("copy")
        tables[entity] = materialize(raw_df.unionByName(duplicates_df))
    return Model(tables.get)


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory, sample_dir):
    """Copy the sample data and add two synthetic files of `SKEWED_ROW_COUNT` lines each, for one order and product.

    Half of each file's lines are duplicates of one line. One of the files also has a line with a null order ID.
    """
    output_dir = tmp_path_factory.mktemp("flooded")
    for table_path in Path(sample_dir).glob("*.parquet"):
        shutil.copyfile(table_path, output_dir / table_path.name)
    # A line whose parents have several versions fans out to several fact rows, so duplicate one that yields only one.
    template_line_sql = """
        SELECT * FROM detalle_pedidos_raw
        WHERE cantidad = '1' AND try_cast(order_item_id AS bigint) IN (
            SELECT order_item_id FROM fact GROUP BY order_item_id HAVING count(*) = 1
        )
        ORDER BY ALL LIMIT 1
    """
    connection = connect_duckdb(sample_dir)
    connection.sql(crosscheck_sql(gold.fact_sales)).create_view("fact")
    connection.sql(f"""
        SELECT * FROM detalle_pedidos_raw
        UNION ALL
        SELECT sold.* REPLACE (
            CAST(1000000000 + step * if(step % 4 < 2, 0, 1) AS varchar) AS order_item_id,
            if(step = 1, NULL, order_id) AS order_id,
            'flood-' || step % 2 AS _source_file
        )
        FROM ({template_line_sql}) AS sold, range({2 * SKEWED_ROW_COUNT}) AS steps(step)
    """).write_parquet(str(output_dir / "detalle_pedidos_raw.parquet"))
    return str(output_dir)


def get_shuffle_row_counts(node):
    """Yield the number of rows written by each shuffle in an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from get_shuffle_row_counts(child)


@pytest.mark.parametrize(
    "query",
    [
        keys.repeated_key_report,
        keys.orphan_key_report,
        keys.fact_rejected_lines,
        files.source_file_audit,
        amounts.order_total_reconciliation,
        amounts.list_price_check,
        dashboard.sales_by_segment,
        orders.cancellation_rate,
    ],
    ids=lambda query: query.__name__,
)
def test_duplicates_are_aggregated_before_any_shuffle(
    spark, as_if_huge, flooded_shop, query
):
    result_df = query(spark, flooded_shop)
    assert result_df.collect()
    assert (
        0
        < max(get_shuffle_row_counts(result_df._jdf.queryExecution().executedPlan()))
        < SKEWED_ROW_COUNT
    )


@pytest.mark.parametrize(
    "fact",
    [lambda model: model.gold(FACT), lambda model: model.sales()],
    ids=["star", "sales"],
)
def test_all_three_fact_joins_split_skewed_partitions(as_if_huge, hot_shop, fact):
    plan = get_executed_plan(fact(hot_shop))
    assert plan.count("SortMergeJoin(skew=true)") == 3
    assert "Broadcast" not in plan


def test_reports_avoid_python_udfs_prune_lineage_columns_and_use_partial_aggregation(
    spark, as_if_huge, sample_dir
):
    for report in (
        dashboard.sales_by_channel,
        dashboard.top_products,
        orders.cancellation_rate,
    ):
        plan = get_executed_plan(report(spark, sample_dir))
        assert not re.search("Python|Cartesian|NestedLoop|Broadcast|_source_file", plan)
        assert "partial_" in plan


def test_top_products_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(products.top_products_by_country(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*, Partial", plan)


def test_deduplication_pushes_batch_date_filter_down_to_history_scan(
    spark, warehouse, as_if_huge, sample_dir
):
    lines_df = LINES.valid(spark.read.parquet(f"{sample_dir}/{LINES.raw_name}.parquet"))
    table = AppendTable(warehouse, silver_spec(LINES))
    table.append(lines_df, 0)
    plan = get_executed_plan(
        deduplicate_against_history(
            lines_df.filter("date(audit_timestamp) = '2023-05-01'"), [table], 1
        )
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(audit_timestamp,2023-05-01", plan
    )
    assert plan.count("Exchange") == 1


def test_late_duplicate_is_dropped_and_scans_only_its_own_partition(spark, tmp_path):
    isolated_session = spark.newSession()
    isolated_session.conf.unset("spark.sql.parquet.outputTimestampType")
    silver = SilverTable(
        Warehouse(isolated_session, str(tmp_path), prefix="periods_"), LINES
    )
    old_line = line(1, audit_timestamp="2023-03-01 10:00:00")
    undated_line = line(2, audit_timestamp=None)
    history = [
        old_line,
        undated_line,
        *(
            line(month, audit_timestamp=f"2023-{month:02}-15 10:00:00")
            for month in range(6, 13)
        ),
    ]
    late_df = isolated_session.createDataFrame(
        build_raw_table(LINES, [old_line, undated_line])
    )
    silver.append(isolated_session.createDataFrame(build_raw_table(LINES, history)), 0)
    scanned_files = deduplicate_against_history(
        LINES.typed(late_df), [silver.table], 1
    ).inputFiles()
    silver.append(late_df, 1)

    assert silver.table.read().count() == len(history)
    assert len(scanned_files) == 2 < len(silver.table.read().inputFiles())
    timestamp_index = list(LINES.fields).index("audit_timestamp")
    assert all(
        pq.read_metadata(local_path(path))
        .row_group(0)
        .column(timestamp_index)
        .physical_type
        == "INT64"
        for path in scanned_files
    )


def test_purchase_days_match_sales_and_avoid_order_and_customer_join_skew(
    as_if_huge, hot_shop, flooded_shop
):
    for model in (hot_shop, flooded_shop):
        assert collect_sorted_rows(model.purchase_days()) == collect_sorted_rows(
            model.sales().select("customer_key", "fecha").distinct()
        )
    plan = get_executed_plan(hot_shop.purchase_days())
    # Only the product join needs skew handling, since the inputs to the order and customer joins are pre-aggregated.
    assert plan.count("SortMergeJoin") == 3 and re.search(
        r"SortMergeJoin\(skew=true\) \[product_id", plan
    )
    assert re.search(r"HashAggregate\(keys=\[order_id#\d+L\]", plan)
    assert re.search(r"HashAggregate\(keys=\[customer_id#\d+L, fecha_pedido", plan)


def test_salted_anti_join_distributes_skewed_key_and_deduplicates(spark, as_if_huge):
    skewed_df = spark.range(3 * SKEWED_ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id) AS value", "if(id % 3 = 2, id % 100, -1) AS file"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = salted_anti_join(
            skewed_df, spark.range(50).toDF("file")
        ).withColumn("task", F.spark_partition_id())
        partition_ids = [row.task for row in result_df.collect()]
    assert collect_sorted_rows(result_df.drop("task")) == collect_sorted_rows(
        skewed_df.filter("file NOT BETWEEN 0 AND 49").distinct()
    )
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4


def test_rebuild_keeps_valid_skewed_file_and_excludes_invalid_one(
    spark, as_if_huge, flooded_dir, sample_dir
):
    rebuilt_df = rebuild_without_bad_files(spark, flooded_dir)
    query = crosscheck_sql(rebuild_without_bad_files)
    assert_same_rows(
        collect_sorted_rows(rebuilt_df),
        connect_duckdb(flooded_dir).sql(query).fetchall(),
    )
    baseline_count = sum(
        fact_rows
        for _, fact_rows, _ in connect_duckdb(sample_dir).sql(query).fetchall()
    )
    added_count = rebuilt_df.agg(F.sum("fact_rows")).first()[0] - baseline_count
    assert added_count == SKEWED_ROW_COUNT // 2 + 1


def test_lapsed_customers_are_unaffected_by_data_skew(
    spark, as_if_huge, flooded_dir, flooded_shop, sample_dir
):
    expected = (
        connect_duckdb(sample_dir)
        .sql(crosscheck_sql(customers.lapsed_customers))
        .fetchall()
    )
    assert expected
    for source in (flooded_dir, flooded_shop):
        assert_same_rows(
            collect_sorted_rows(customers.lapsed_customers(spark, source)), expected
        )
