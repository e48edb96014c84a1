"""Building raw records, files and tables. All names, addresses and damage here are made up for the tests."""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from mostrador import Warehouse
from mostrador.entities import CUSTOMERS, ENTITIES, LINES, ORDERS, PRODUCTS, Entity

DEFAULT_AUDIT_TIME = "2024-03-01 10:00:00"


@dataclass(frozen=True)
class Record:
    """A raw source record in which every field is a string or None."""

    entity: Entity
    fields: dict[str, str | None]
    lote: int = 1
    file: int = 0

    def changed(self, **fields: object) -> Record:
        string_fields = {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        assert string_fields.keys() <= self.entity.fields.keys()
        return replace(self, fields={**self.fields, **string_fields})

    def delivered(self, lote: int, file: int = 0) -> Record:
        return replace(self, lote=lote, file=file)


def _make_record(entity: Entity, values: list, changes: dict) -> Record:
    return Record(entity, {}).changed(
        **{
            **dict(zip(entity.fields, [*values, DEFAULT_AUDIT_TIME], strict=True)),
            **changes,
        }
    )


def customer(key: object, **changes: object) -> Record:
    values = [
        key,
        "Ana",
        "Ñandú",
        f"c{key}@example.com",
        "Brenaluz",
        "Orvania",
        "2023-01-15",
        "Retail",
    ]
    return _make_record(CUSTOMERS, values, changes)


def product(key: object, **changes: object) -> Record:
    return _make_record(
        PRODUCTS, [key, "Taza, roja", "Hogar", "Cocina", "10.00", "Norvi", 50], changes
    )


def order(key: object, customer_id: object = 1, **changes: object) -> Record:
    return _make_record(
        ORDERS, [key, customer_id, "2024-02-28", "web", "completado", "10.00"], changes
    )


def line(
    key: object, order_id: object = 1, product_id: object = 1, **changes: object
) -> Record:
    return _make_record(LINES, [key, order_id, product_id, 1, "10.00", "0"], changes)


def serialize_records(entity: Entity, records: Iterable[Record]) -> str:
    """Serialize records in the entity's file format (JSON or CSV)."""
    if entity.file_format == "json":
        return json.dumps(
            [record.fields for record in records], indent=2, ensure_ascii=False
        )
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [entity.fields, *(record.fields.values() for record in records)]
    )
    return buffer.getvalue()


def local_path(location: object) -> Path:
    return Path(urlparse(str(location)).path)


def land_records(warehouse: Warehouse, name: str, *records: Record) -> None:
    """Write the records to the warehouse's landing folders, one file per entity."""
    for entity in {record.entity for record in records}:
        text = serialize_records(
            entity, (record for record in records if record.entity is entity)
        )
        (
            local_path(warehouse.landing_folder(entity))
            / f"{name}.{entity.file_format}"
        ).write_bytes(text.encode())


def build_raw_table(entity: Entity, records: Iterable[Record]) -> pa.Table:
    """Build the entity's raw table, with batches ingested 100 days apart and files within a batch 10 days apart."""
    rows = [
        {
            **record.fields,
            "_source_file": f"landing/{entity.name}/{record.lote}-{record.file}",
            "_ingested_at": datetime(2023, 9, 1, 12)
            + timedelta(days=100 * record.lote + 10 * record.file),
            "lote": record.lote,
        }
        for record in records
        if record.entity is entity
    ]
    columns = [(name, pa.string()) for name in (*entity.fields, "_source_file")]
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [*columns, ("_ingested_at", pa.timestamp("us")), ("lote", pa.int32())]
        ),
    )


def _build_archive(records: list[Record]) -> list[tuple[str, int, str]]:
    records_by_file: dict[tuple, list[Record]] = {}
    for record in records:
        records_by_file.setdefault(
            (record.entity, record.lote, record.file), []
        ).append(record)
    archive = [
        (entity.name, lote, serialize_records(entity, rows))
        for (entity, lote, _), rows in records_by_file.items()
    ]
    if not archive:
        return []
    header = ",".join(CUSTOMERS.fields)
    return [
        *archive,
        archive[0],
        ("clientes", 1, ""),
        ("clientes", 1, f"\n  \n{header}\r\n"),
        (
            "clientes",
            1,
            'id,name\n900,"Cut, short"\n \t\n901,a,b,c,d,e,2023-01-01,Retail,,surplus\n#902, x ,"",\n',
        ),
        ("pedidos", 1, " \n"),
        ("pedidos", 1, "[]"),
        (
            "pedidos",
            1,
            '[{"order_id": 7001, "total_pedido": 12345678.9, "Customer_Id": 1, "nota": {"a": [1]}}, {}]',
        ),
        ("pedidos", 1, '[{"order_id": 7002}] and more'),
        (
            "detalle_pedidos",
            1,
            '[{"order_item_id": 7003, "order_id": 1, "product_id": 1}, {"order_',
        ),
        ("proveedores", 9, "not one of the entities"),
    ]


def write_tables(folder: Path, records: list[Record]) -> str:
    """Write the records as four raw tables and as a file archive that also includes some malformed files."""
    for entity in ENTITIES:
        pq.write_table(
            build_raw_table(entity, records), folder / f"{entity.raw_name}.parquet"
        )
    schema = pa.schema(
        {
            "archivo_id": pa.int64(),
            "entidad": pa.string(),
            "lote": pa.int32(),
            "contenido": pa.string(),
        }
    )
    files = [
        dict(zip(schema.names, (file_id, *file), strict=True))
        for file_id, file in enumerate(_build_archive(records), -3)
    ]
    pq.write_table(pa.Table.from_pylist(files, schema), folder / "archivos.parquet")
    return str(folder)


def generate_edge_case_shop(seed: int = 7) -> list[Record]:
    """Generate a small shop dataset that covers edge cases.

    Includes hot keys, one very large order, ties, multiple record versions, duplicates, late-arriving parent
    records and invalid values.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 0.33 else rng.randint(1, max_key)

    def random_audit_timestamp(day: date) -> str:
        return f"{day + timedelta(days=choice([0, 0, 0, 7, 8, 40]))}{choice(' T')}{choice(['00:00:00', '23:59:59'])}"

    def random_date() -> date:
        return date(2023, 10, 1) + timedelta(days=rng.randint(0, 430))

    def random_version(record: Record) -> Record:
        changes = {
            CUSTOMERS: {
                "email": choice(
                    [
                        f"c{rng.randint(1, 70)}@example.com",
                        " C3@Example.COM ",
                        "a@b.c",
                        "K@example.com",
                    ]
                ),
                "pais": choice(["Orvania", "ORVANIA", "Marenía", "Ｚ", "😀"]),
                "segmento": choice(
                    ["Retail", "Retail", "Premium", "Premium", "retail"]
                ),
            },
            PRODUCTS: {
                "nombre_producto": choice(["Taza", "Balón rojo", "Taza azul"]),
                "categoria": choice(["Hogar", "Deporte"]),
                "subcategoria": choice(["Cocina", "Río"]),
                "precio_unitario": choice(
                    ["10", "10.00", "12.505", "9.99", "7", "0.004"]
                ),
                "stock_actual": choice([-1, 0, 9, 10, 2147483647]),
            },
            ORDERS: {
                "canal_venta": choice(
                    ["web", "web", "app_movil", "tienda_fisica", "web ", "otros"]
                ),
                "estado_pedido": choice(
                    ["completado"] * 5
                    + ["en_proceso", "cancelado", "cancelado", "devuelto"]
                ),
                "total_pedido": choice(["10.00", "0", "-3.50", "20", "9999999999.995"]),
            },
            LINES: {
                "cantidad": choice([1, 1, 1, 2, 3, 5, "+2", 0]),
                "precio_unitario": choice(
                    ["10.00"] * 4 + ["1.15", "12.5", "12.50", "-10"]
                ),
                "descuento": choice(
                    ["0"] * 4 + ["0.1", "0.12345", "1", "1.5", "-0.05"]
                ),
            },
        }
        day = (
            date.fromisoformat(order_dates[record.fields["order_id"]])
            if "order_id" in record.fields
            else random_date()
        )
        return record.changed(
            **changes[record.entity], audit_timestamp=random_audit_timestamp(day)
        )

    def corrupt_random_field(record: Record) -> Record:
        name = choice(list(record.fields))
        value = record.fields[name]
        return record.changed(
            **{
                name: choice(
                    [
                        None,
                        None,
                        "",
                        "n/a",
                        "1,5",
                        "2023-02-30",
                        "9" * 20,
                        f" 0{value} ",
                    ]
                )
            }
        )

    order_dates = {str(key): str(random_date()) for key in range(1, 511)}
    records = [
        *(customer(key) for key in range(1, 61)),
        *(product(key) for key in range(1, 401)),
        *(
            order(key, random_skewed_key(55), fecha_pedido=order_dates[str(key)])
            for key in range(2, 501)
        ),
        *(
            line(key, rng.randint(2, 510), random_skewed_key(choice([4, 4, 12, 410])))
            for key in range(1, 2001)
        ),
    ]
    records = [
        random_version(record)
        for record in [*records, *rng.choices(records, k=500), *[product(1)] * 12]
    ]
    records += [
        customer(1),
        order(1),
        *(line(5000 + key, 1, key) for key in range(1, 401)),
    ]
    records += [
        line(
            9000,
            2,
            1,
            cantidad=2147483647,
            precio_unitario="9999999999.99",
            descuento="0.0001",
        )
    ]
    records = [
        corrupt_random_field(record) if rng.random() < 0.06 else record
        for record in records
    ]
    records += [*rng.choices(records, k=300), *[line(1, 2, 1)] * 200]
    # Order lines without a valid foreign key arrive only in the second batch, so that one update can succeed first.
    invalid_key_mask = [
        record.entity is LINES and not _has_valid_keys(record) for record in records
    ]
    return [
        (
            record.delivered(2, 0)
            if has_invalid_key
            else record.delivered(choice([1, 2, 4]), rng.randint(0, 4))
        )
        for record, has_invalid_key in zip(records, invalid_key_mask, strict=True)
    ]


def _has_valid_keys(record: Record) -> bool:
    keys = [(record.fields[name] or "").strip() for name in ("order_id", "product_id")]
    return all(key.isdigit() and len(key) < 19 for key in keys)
