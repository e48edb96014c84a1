"""Schemas, file formats and data-quality rules for the four source entities.

Table, column and rule names are in Spanish to match the source systems.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mostrador.functions.parsing import parse_columns
from mostrador.functions.predicates import (
    matches,
    is_non_negative,
    is_one_of,
    positive,
    present,
)
from mostrador.operators.quality import Rule, Severity, filter_valid_rows

# Values expected from the source systems.
SEGMENTS = ("Retail", "Premium")
ORDER_STATUSES = ("completado", "en_proceso", "cancelado")
CHANNELS = ("web", "app_movil", "tienda_fisica")
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

COMPLETED, IN_PROGRESS, CANCELLED = ORDER_STATUSES
AUDIT_TIME = "audit_timestamp"
PRICE_TYPE = "decimal(12,2)"


@dataclass(frozen=True, eq=False)
class Entity:
    """A source record type. `fields` maps column names to data types in file order, starting with the key."""

    name: str
    label: str
    file_format: str
    fields: Mapping[str, str]
    rules: tuple[Rule, ...]

    @property
    def key(self) -> str:
        """The business key column. It is not unique, because a record can have multiple versions."""
        return next(iter(self.fields))

    @property
    def raw_name(self) -> str:
        """The name of the raw table, which holds the unparsed source records."""
        return f"{self.name}_raw"

    @property
    def raw_fields(self) -> dict[str, str]:
        """The raw schema, in which every field is a string."""
        return dict.fromkeys(self.fields, "string")

    def typed(
        self, raw_df: DataFrame, *extra_columns: str, strict: bool = False
    ) -> DataFrame:
        """Cast each raw field to its declared type and pass through `extra_columns` after them."""
        return parse_columns(raw_df, self.fields, *extra_columns, strict=strict)

    def valid(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the typed rows that pass the drop and fail rules, without deduplicating."""
        return filter_valid_rows(self.typed(raw_df, *extra_columns), self.rules)


CUSTOMERS = Entity(
    name="clientes",
    label="customers",
    file_format="csv",
    fields={
        "customer_id": "bigint",
        "nombre": "string",
        "apellido": "string",
        "email": "string",
        "ciudad": "string",
        "pais": "string",
        "fecha_registro": "date",
        "segmento": "string",
        AUDIT_TIME: "timestamp",
    },
    rules=(
        Rule("pk_customer_id_no_nulo", present("customer_id"), Severity.DROP),
        Rule("email_formato_valido", matches("email", EMAIL_PATTERN), Severity.WARN),
        Rule("segmento_permitido", is_one_of("segmento", SEGMENTS), Severity.DROP),
    ),
)

PRODUCTS = Entity(
    name="productos",
    label="products",
    file_format="csv",
    fields={
        "product_id": "bigint",
        "nombre_producto": "string",
        "categoria": "string",
        "subcategoria": "string",
        "precio_unitario": PRICE_TYPE,
        "proveedor": "string",
        "stock_actual": "int",
        AUDIT_TIME: "timestamp",
    },
    rules=(
        Rule("pk_product_id_no_nulo", present("product_id"), Severity.DROP),
        Rule("precio_mayor_a_cero", positive("precio_unitario"), Severity.DROP),
        Rule("stock_no_negativo", is_non_negative("stock_actual"), Severity.WARN),
    ),
)

ORDERS = Entity(
    name="pedidos",
    label="orders",
    file_format="json",
    fields={
        "order_id": "bigint",
        "customer_id": "bigint",
        "fecha_pedido": "date",
        "canal_venta": "string",
        "estado_pedido": "string",
        "total_pedido": PRICE_TYPE,
        AUDIT_TIME: "timestamp",
    },
    rules=(
        Rule("pk_order_id_no_nulo", present("order_id"), Severity.DROP),
        Rule(
            "estado_pedido_permitido",
            is_one_of("estado_pedido", ORDER_STATUSES),
            Severity.DROP,
        ),
        Rule(
            "total_pedido_no_negativo", is_non_negative("total_pedido"), Severity.WARN
        ),
    ),
)

LINES = Entity(
    name="detalle_pedidos",
    label="order lines",
    file_format="json",
    fields={
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "cantidad": "int",
        "precio_unitario": PRICE_TYPE,
        "descuento": "decimal(5,4)",
        AUDIT_TIME: "timestamp",
    },
    rules=(
        Rule("pk_order_item_id_no_nulo", present("order_item_id"), Severity.DROP),
        Rule("cantidad_mayor_a_cero", positive("cantidad"), Severity.DROP),
        # A null order or product key indicates a broken export rather than a single bad record.
        Rule("fks_no_nulas", present("order_id", "product_id"), Severity.FAIL),
    ),
)

ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, LINES)
