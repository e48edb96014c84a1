"""Schema drift audit: capture unknown or miscased JSON keys and extra CSV fields that the fixed bronze schemas drop."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.audits.files import LINE_END
from mostrador.entities import ENTITIES, Entity
from mostrador.functions.json_arrays import (
    BYTE_ORDER_MARK,
    STRICT_JSON_OPTIONS,
    with_json_objects,
)
from mostrador.operators.frames import union_all
from mostrador.operators.joins import lookup_join
from mostrador.sources.archive import read_archive
from mostrador.sources.raw import DELIVERY_COLUMN
from mostrador.sources.tables import AppendTable, TableSpec
from mostrador.sources.warehouse import Warehouse

CSV_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
UNDECLARED_VALUES = TableSpec(
    "quality",
    "valores_no_declarados",
    "Delivered values for which bronze has no column, with their file and the place of their record from 1",
    {
        "archivo_id": "bigint",
        "entidad": "string",
        DELIVERY_COLUMN: "int",
        "record_position": "int",
        "field_name": "string",
        "value": "string",
    },
)


def _extract_extra_csv_values(files: DataFrame, entity: Entity) -> DataFrame:
    def extract_extra_fields(line: Column) -> Column:
        fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
        named_fields = F.transform(
            fields,
            lambda value, index: F.struct(F.format_string("#%d", index + 1), value),
        )
        return F.filter(named_fields, lambda _, index: index >= len(entity.fields))

    lines = F.filter(F.split("contenido", LINE_END), lambda line: line.rlike(r"\S"))
    return files.withColumn(
        "records",
        F.transform(F.filter(lines, lambda _, index: index > 0), extract_extra_fields),
    )


def _extract_extra_json_values(files: DataFrame, entity: Entity) -> DataFrame:
    def extract_extra_fields(record: Column) -> Column:
        return F.filter(
            F.map_entries(record), lambda entry: ~entry["key"].isin(*entity.fields)
        )

    objects = F.from_json(
        F.ltrim("contenido", F.lit(BYTE_ORDER_MARK)),
        "array<map<string, string>>",
        STRICT_JSON_OPTIONS,
    )
    files = with_json_objects(files, "contenido", [], "objects")
    return files.withColumn(
        "records",
        F.when(
            F.col("objects").isNotNull(), F.transform(objects, extract_extra_fields)
        ),
    )


def find_undeclared_values(archive_df: DataFrame) -> DataFrame:
    """Extract `UNDECLARED_VALUES` rows from archived files, skipping JSON that is not a single array of objects."""

    def find_for_entity(entity: Entity) -> DataFrame:
        extract_extra_values = (
            _extract_extra_csv_values
            if entity.file_format == "csv"
            else _extract_extra_json_values
        )
        files = extract_extra_values(
            archive_df.filter(F.col("entidad") == entity.name), entity
        )
        records = F.col("records").cast(
            "array<array<struct<field_name: string, value: string>>>"
        )
        df = files.select(
            "archivo_id",
            "entidad",
            DELIVERY_COLUMN,
            F.posexplode_outer(records).alias("place", "extras"),
        )
        position = (F.col("place") + 1).alias("record_position")
        return df.select(
            "archivo_id", "entidad", DELIVERY_COLUMN, position, F.inline("extras")
        )

    return union_all(map(find_for_entity, ENTITIES))


def schema_drift_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the undeclared values found in archived files and count them by entity and field name.

    Extra CSV fields are named by position, such as `#10`. `resembles` is the declared field that matches the name
    case-insensitively. Files whose values are already stored are skipped.
    """
    table = AppendTable(warehouse or Warehouse.scratch(spark), UNDECLARED_VALUES)
    undeclared_df = find_undeclared_values(read_archive(spark, data_dir))
    processed_files_df = table.read().select("archivo_id").distinct()
    table.append(
        lookup_join(undeclared_df, processed_files_df, "archivo_id", "left_anti"),
        table.next_number(),
    )

    lower_name = F.translate(
        "field_name", string.ascii_uppercase, string.ascii_lowercase
    )
    is_declared = (
        (F.col("entidad") == entity.name) & lower_name.isin(*entity.fields)
        for entity in ENTITIES
    )
    matching_field = F.coalesce(
        *(F.when(condition, lower_name) for condition in is_declared)
    )
    grouped_by_file = table.read().groupBy(
        "entidad", "field_name", "archivo_id", DELIVERY_COLUMN
    )
    return (
        grouped_by_file.agg(F.count_distinct("record_position").alias("records"))
        .groupBy("entidad", "field_name")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("files"),
            F.min(DELIVERY_COLUMN).alias("first_lote"),
            F.max(DELIVERY_COLUMN).alias("last_lote"),
        )
        .withColumn("resembles", matching_field)
    )
