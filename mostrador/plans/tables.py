"""Table specs for the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from mostrador.entities import (
    AUDIT_TIME,
    CUSTOMERS,
    ENTITIES,
    LINES,
    ORDERS,
    PRICE_TYPE,
    PRODUCTS,
    Entity,
)
from mostrador.functions.money import LINE_AMOUNT_TYPE
from mostrador.functions.predicates import present
from mostrador.operators.quality import Rule, Severity
from mostrador.plans import star
from mostrador.sources.raw import LINEAGE_COLUMNS
from mostrador.sources.tables import TableSpec

CleanRowsReader = Callable[[Entity], DataFrame]


def bronze_spec(entity: Entity) -> TableSpec:
    """Return the spec of the bronze table that holds an entity's raw records."""
    comment = f"Raw {entity.label}: one row per record in a {entity.file_format.upper()} file, with its lineage"
    high_cardinality_cols = tuple(
        name
        for name, data_type in entity.fields.items()
        if data_type in ("bigint", "timestamp")
    )
    return TableSpec(
        "bronze",
        entity.raw_name,
        comment,
        {**entity.raw_fields, **LINEAGE_COLUMNS},
        varied=high_cardinality_cols,
    )


def silver_spec(entity: Entity) -> TableSpec:
    """Return the spec of the silver table that holds an entity's clean rows."""
    comment = f"Clean {entity.label}: typed, without exact repeats, and past the quality rules"
    keys = (LINES.key, ORDERS.key) if entity is LINES else (entity.key,)
    return TableSpec(
        "silver", entity.name, comment, entity.fields, time=AUDIT_TIME, keys=keys
    )


def dedup_state_spec(
    entity: Entity, name: str, comment: str, *parents: Entity
) -> TableSpec:
    """Return the spec of a live view's deduplication state, looked up by the entity's key or the keys of `parents`."""
    keys = tuple(key_entity.key for key_entity in (entity, *parents))
    return TableSpec("live", name, comment, entity.fields, time=AUDIT_TIME, keys=keys)


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A table recomputed from the clean rows of `inputs`. `candidates` builds its rows before `rules` are applied."""

    spec: TableSpec
    rules: tuple[Rule, ...]
    candidates: Callable[[CleanRowsReader], DataFrame]
    inputs: tuple[Entity, ...] = ENTITIES


def _build_fact_candidates(clean: CleanRowsReader) -> DataFrame:
    headers = star.build_order_headers(
        clean(ORDERS), star.build_customer_dimension(clean(CUSTOMERS))
    )
    return star.fact_candidates(
        clean(LINES), headers, star.build_product_dimension(clean(PRODUCTS))
    )


DIM_CUSTOMER = GoldTable(
    TableSpec(
        "gold",
        "dim_cliente",
        "Customer dimension: one row per clean version of a customer",
        {
            "customer_key": "bigint",
            "customer_id": "bigint",
            "nombre": "string",
            "apellido": "string",
            "email": "string",
            "ciudad": "string",
            "pais": "string",
            "fecha_registro": "date",
            "segmento": "string",
        },
        released=True,
    ),
    (Rule("pk_customer_key_no_nulo", present("customer_key"), Severity.DROP),),
    lambda clean: star.build_customer_dimension(clean(CUSTOMERS)),
    (CUSTOMERS,),
)

DIM_PRODUCT = GoldTable(
    TableSpec(
        "gold",
        "dim_producto",
        "Product dimension: one row per clean version of a product",
        {
            "product_key": "bigint",
            "product_id": "bigint",
            "nombre_producto": "string",
            "categoria": "string",
            "subcategoria": "string",
            "precio_lista": PRICE_TYPE,
            "proveedor": "string",
            "stock_actual": "int",
        },
        released=True,
    ),
    (Rule("pk_product_key_no_nulo", present("product_key"), Severity.DROP),),
    lambda clean: star.build_product_dimension(clean(PRODUCTS)),
    (PRODUCTS,),
)

DIM_DATE = GoldTable(
    TableSpec(
        "gold",
        "dim_fecha",
        "Calendar: every day from the first order to the last",
        {
            "date_key": "int",
            "fecha": "date",
            "anio": "int",
            "trimestre": "int",
            "mes": "int",
            "nombre_mes": "string",
            "dia": "int",
            "nombre_dia": "string",
            "es_fin_de_semana": "boolean",
        },
        released=True,
    ),
    (Rule("pk_date_key_no_nulo", present("date_key"), Severity.DROP),),
    lambda clean: star.build_date_dimension(clean(ORDERS)),
    (ORDERS,),
)

FACT_COLUMNS = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "canal_venta": "string",
    "estado_pedido": "string",
    "customer_key": "bigint",
    "product_key": "bigint",
    "date_key": "int",
    "cantidad": "int",
    "precio_unitario": PRICE_TYPE,
    "descuento": LINES.fields["descuento"],
    "monto_total": LINE_AMOUNT_TYPE,
}

FACT = GoldTable(
    TableSpec(
        "gold",
        "fact_ventas",
        "Sales fact: order lines with their dimension keys and net amount",
        FACT_COLUMNS,
        released=True,
        varied=("order_item_id", "order_id", "customer_key", "product_key"),
    ),
    star.FACT_RULES,
    _build_fact_candidates,
)

STAR_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT)

CURRENT_FACT = TableSpec(
    "gold",
    "fact_ventas_actual",
    "Sales fact from current versions: one row per order line",
    FACT_COLUMNS,
)

WIDE_SALES = TableSpec(
    "gold",
    "ventas_ancha",
    "Sales with their calendar, customer and product attributes, in folders by month",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "fecha": "date",
        "anio": "int",
        "trimestre": "int",
        "mes": "int",
        "es_fin_de_semana": "boolean",
        "canal_venta": "string",
        "estado_pedido": "string",
        "customer_key": "bigint",
        "segmento": "string",
        "pais": "string",
        "ciudad": "string",
        "product_key": "bigint",
        "nombre_producto": "string",
        "categoria": "string",
        "subcategoria": "string",
        "proveedor": "string",
        "precio_lista": PRICE_TYPE,
        "cantidad": "int",
        "monto_total": LINE_AMOUNT_TYPE,
        "date_key": "int",
        "precio_unitario": PRICE_TYPE,
        "descuento": LINES.fields["descuento"],
    },
    partition_by=("anio", "mes"),
)
