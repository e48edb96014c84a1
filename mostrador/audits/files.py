"""File-level audits of source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import AUDIT_TIME, ENTITIES, Entity
from mostrador.functions.json_arrays import with_json_objects
from mostrador.operators.frames import union_all
from mostrador.operators.joins import lookup_join
from mostrador.operators.quality import is_valid
from mostrador.plans.model import ModelSource, open_model
from mostrador.sources.archive import read_archive
from mostrador.sources.landing import read_whole_files
from mostrador.sources.raw import LINEAGE_COLUMNS
from mostrador.sources.warehouse import Warehouse

LINE_END = r"\r\n?|\n"
QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"?'


def _check_csv(files_df: DataFrame, entity: Entity) -> DataFrame:
    def is_ragged(line: Column) -> Column:
        return F.regexp_count(
            F.regexp_replace(line, QUOTED_FIELD, "$1"), F.lit(",")
        ) + 1 != len(entity.fields)

    files_df = files_df.withColumn(
        "lines",
        F.filter(F.split("contenido", LINE_END), lambda line: line.rlike(r"\S")),
    )
    records = F.slice("lines", 2, F.size("lines"))
    return files_df.select(
        "archivo_id",
        F.when(F.size("lines") == 0, "empty")
        .when(F.get("lines", 0) != ",".join(entity.fields), "bad_header")
        .when(F.size("lines") == 1, "no_records")
        .otherwise("ok")
        .alias("status"),
        F.size(records).cast("bigint").alias("records"),
        F.size(F.filter(records, is_ragged)).cast("bigint").alias("ragged_records"),
    )


def _check_json(files_df: DataFrame) -> DataFrame:
    return with_json_objects(files_df, "contenido", [], "objects").select(
        "archivo_id",
        F.when(~F.col("contenido").rlike(r"\S"), "empty")
        .when(F.col("objects").isNull(), "bad_json")
        .when(F.array_size("objects") == 0, "no_records")
        .otherwise("ok")
        .alias("status"),
        F.array_size("objects").cast("bigint").alias("records"),
        F.lit(None).cast("bigint").alias("ragged_records"),
    )


def check_files(archive_df: DataFrame) -> DataFrame:
    """Return each file's status, record counts and the file it duplicates, if any, for the four entities.

    `archive_df` has one row per file, with `entidad`, `contenido` and an `archivo_id` of any type.
    File contents are never shuffled.
    """
    files_df = archive_df.filter(
        F.col("entidad").isin(*(entity.name for entity in ENTITIES))
    )
    findings_df = union_all(
        (
            _check_csv(entity_files_df, entity)
            if entity.file_format == "csv"
            else _check_json(entity_files_df)
        )
        for entity in ENTITIES
        for entity_files_df in [files_df.filter(F.col("entidad") == entity.name)]
    )
    digests_df = files_df.select(
        "archivo_id", "entidad", F.sha2("contenido", 256).alias("digest")
    )
    originals_df = digests_df.groupBy("entidad", "digest").agg(
        F.min("archivo_id").alias("original")
    )
    duplicate_map_df = lookup_join(
        digests_df, originals_df, ["entidad", "digest"]
    ).select(
        "archivo_id",
        "entidad",
        F.nullif(F.col("original"), F.col("archivo_id")).alias("copy_of"),
    )
    return findings_df.join(duplicate_map_df, "archivo_id").select(
        "archivo_id", "entidad", "status", "records", "ragged_records", "copy_of"
    )


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archived files for problems that ingestion silently ignores.

    `status` is the first of empty, bad_header, bad_json and no_records that applies, otherwise ok.
    `ragged_records` counts CSV lines with too many or too few fields, and `copy_of` identifies the first
    file with the same content.
    """
    return check_files(read_archive(spark, data_dir))


def check_landing_folders(warehouse: Warehouse) -> DataFrame:
    """Run the checks of `landing_file_check` on a warehouse's landing folders, identifying files by `path`."""
    files_df = union_all(
        read_whole_files(warehouse.spark, str(warehouse.landing_folder(entity)))
        .toDF("archivo_id", "contenido")
        .withColumn("entidad", F.lit(entity.name))
        for entity in ENTITIES
    )
    return check_files(files_df).withColumnRenamed("archivo_id", "path")


def _audit_files(raw_df: DataFrame, entity: Entity) -> DataFrame:
    typed_df = entity.typed(raw_df, *LINEAGE_COLUMNS)
    file_stats_df = typed_df.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count("*").alias("raw_rows"),
        F.min("_ingested_at").alias("ingested_at"),
        F.max(F.timestamp_diff("SECOND", AUDIT_TIME, "_ingested_at")).alias(
            "max_delay_seconds"
        ),
    )
    new_row_counts_df = (
        typed_df.groupBy(*entity.fields)
        .agg(F.min(F.struct("_ingested_at", "_source_file")).alias("first_copy"))
        .groupBy(F.col("first_copy._source_file").alias("source_file"))
        .agg(
            F.count("*").alias("new_rows"),
            F.count_if(is_valid(entity.rules)).alias("kept_rows"),
        )
    )
    return (
        file_stats_df.join(new_row_counts_df, "source_file", "left")
        .fillna(0, ["new_rows", "kept_rows"])
        .select(
            F.lit(entity.name).alias("dataset"),
            *(
                "source_file",
                "raw_rows",
                "new_rows",
                "kept_rows",
                "ingested_at",
                "max_delay_seconds",
            ),
        )
    )


def source_file_audit(spark: SparkSession, source: ModelSource) -> DataFrame:
    """Report each source file's raw, first-seen and valid first-seen row counts, and its maximum ingestion delay."""
    model = open_model(spark, source)
    return union_all(_audit_files(model.raw(entity), entity) for entity in ENTITIES)
