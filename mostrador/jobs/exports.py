"""Run ad hoc SQL queries against the warehouse tables and export the full results to files."""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from mostrador.jobs.gold import refresh_gold
from mostrador.jobs.readers import new_reader, open_tables
from mostrador.jobs.refresh import update_silver
from mostrador.jobs.releases import open_release
from mostrador.plans.model import resolve_in_single_release
from mostrador.session import configure, scratch_path
from mostrador.sources.raw import RawTables
from mostrador.sources.storage import StagingDir, Location
from mostrador.sources.warehouse import Warehouse
from mostrador.streaming.silver import OnViolation

EXPORT_MARKER_FILE = "_exported.sql"
# Writer options per file format that preserve column names, nulls and leading or trailing whitespace.
EXPORT_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}

QUARTERLY_SALES_SQL = """
SELECT anio, trimestre, ciudad, proveedor,
       count(DISTINCT order_id) AS pedidos, sum(cantidad) AS unidades, sum(monto_total) AS ventas
FROM fact_ventas
JOIN dim_fecha USING (date_key)
JOIN dim_cliente USING (customer_key)
JOIN dim_producto USING (product_key)
GROUP BY ALL
"""


def run_query(
    warehouse: Warehouse, statement: str, release: int | None = None
) -> DataFrame:
    """Run a read-only SQL query against the warehouse, reading the star schema from a single release.

    Reference tables as `layer.table`; gold tables can also be unqualified. Statements that would modify anything
    fail to parse. The result stays pinned to its release, even if refreshes run before it is read.
    If `release` is given, unqualified names resolve to that release, while `gold.table` still resolves to the latest.
    """
    open_tables(warehouse)
    session = configure(warehouse.spark.newSession())
    session.sql(
        f"USE {warehouse.namespace('gold') if release is None else open_release(warehouse, release)}"
    )
    statement = statement.strip().rstrip(";")
    if not re.match(r"(?i)(show|describe|explain)\b", statement):
        statement = f"(\n{statement}\n)"
    return resolve_in_single_release(warehouse, lambda: session.sql(statement))


def export_query(
    warehouse: Warehouse,
    statement: str,
    output_dir: str,
    file_format: str = "parquet",
    release: int | None = None,
) -> Location | None:
    """Write the full result of `run_query` to `output_dir`, along with the SQL statement.

    The result is staged and then renamed into place, so a failed query leaves the previous export intact.
    A previous export is never deleted: it is moved to a backup path next to `output_dir`, and that path is returned.
    Raises `FileExistsError` if the directory is non-empty and is not a previous export.
    """
    target = Location(warehouse.spark, output_dir).qualified()
    if target.names() and not (target / EXPORT_MARKER_FILE).exists():
        raise FileExistsError(f"{target} holds something other than an earlier export")
    result_df = run_query(warehouse, statement, release)
    backup_dir = None
    with StagingDir(target.parent) as staging_dir:
        result_df.write.format(file_format).options(
            **EXPORT_FORMAT_OPTIONS[file_format]
        ).save(str(staging_dir / "result"))
        (staging_dir / "result").add_file(EXPORT_MARKER_FILE, statement)
        if target.exists():
            backup_dir = Location(
                warehouse.spark, f"{target}.until-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
            target.move_to(backup_dir)
        (staging_dir / "result").move_to(target)
    return backup_dir


def gold_sql_export(
    spark: SparkSession, data_dir: str, statement: str = QUARTERLY_SALES_SQL
) -> DataFrame:
    """Build and store the gold layer, export a SQL query from a new reader, and return the exported rows.

    The default query aggregates orders, units and sales by quarter, city and supplier. Its joins fan out fact rows
    again when a customer or product has multiple versions.
    """
    warehouse = Warehouse.scratch(spark)
    output_dir = scratch_path(spark, "export")
    update_silver(
        warehouse, OnViolation.RECOVER, RawTables(spark, data_dir).read_stream
    )
    refresh_gold(warehouse)
    export_query(new_reader(warehouse), statement, output_dir)
    return spark.read.parquet(output_dir)
