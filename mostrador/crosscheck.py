"""Independent reference queries in DuckDB SQL, which the tests use to verify the Spark jobs.

A function's query is the file with the same name in the `sql` directory next to its module. It builds on
the CTEs in `plans/sql` and expects the raw tables and the file archive to be registered as views under
their own names.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# Functions that read from the archived files. All others read from the raw tables.
FILE_BASED_FUNCTIONS = (
    "landing_to_star_job",
    "incremental_file_refresh",
    "bronze_customers",
    "bronze_products",
    "bronze_orders",
    "bronze_order_lines",
    "ingest_resume",
    "landing_file_check",
    "schema_drift_report",
    "ingest_csv",
    "ingest_json_array",
    "ingest_lineage",
    "incremental_refresh",
)


def _get_sql_path(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def prepend_model_ctes(query: str, from_files: bool = False) -> str:
    """Prepend the CTEs of every model layer to `query`."""
    sql_names = ("file_records" if from_files else "raw_records", "layers")
    ctes = ",\n".join(
        _get_sql_path("mostrador.plans", name).read_text("utf-8").rstrip()
        for name in sql_names
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def crosscheck_sql(function: Callable) -> str | None:
    """Return a function's full reference query, or None if it has none (estimates, samples and models)."""
    sql_path = _get_sql_path(function.__module__.rpartition(".")[0], function.__name__)
    if not sql_path.is_file():
        return None
    return prepend_model_ctes(
        sql_path.read_text("utf-8"), function.__name__ in FILE_BASED_FUNCTIONS
    )
