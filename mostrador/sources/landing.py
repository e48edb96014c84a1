"""Streaming readers for CSV and JSON landing files. Every field is read as a string, and lineage columns are added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import Entity
from mostrador.functions.json_arrays import with_json_objects
from mostrador.operators.frames import create_local_df
from mostrador.sources.raw import LINEAGE_COLUMNS
from mostrador.sources.tables import NO_FILE_EXPIRY_OPTIONS, to_ddl

# The CSV parser allocates a new buffer per file, a million characters by default. Longer lines simply refill it.
SMALL_CSV_BUFFER = {"inputBufferSize": "32768"}


def with_lineage(df: DataFrame) -> DataFrame:
    """Add source file path and ingestion timestamp columns to a DataFrame read from a file source."""
    return df.withColumns(
        {
            "_source_file": F.col("_metadata.file_path"),
            "_ingested_at": F.current_timestamp(),
        }
    )


def read_csv_files(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    """Stream records from the CSV files in `folder`. The header is skipped and fields are mapped by position."""
    reader = spark.readStream.schema(to_ddl(dict.fromkeys(fields, "string"))).options(
        **NO_FILE_EXPIRY_OPTIONS
    )
    return with_lineage(
        reader.options(**SMALL_CSV_BUFFER).csv(folder, header=True, escape='"')
    )


def read_json_files(
    spark: SparkSession, folder: str, fields: Sequence[str]
) -> DataFrame:
    """Stream records from the files in `folder`, each containing a single JSON array of objects.

    A malformed file yields one row of nulls so that it is not silently dropped. A JSON array is not
    splittable across tasks, so large batches should be delivered as many files.
    """
    files = with_lineage(
        spark.readStream.options(**NO_FILE_EXPIRY_OPTIONS).text(folder, wholetext=True)
    )
    files = with_json_objects(files, "value", fields, "objects")
    records = files.select(
        F.explode(F.coalesce("objects", F.array(F.lit(None)))).alias("record"),
        *LINEAGE_COLUMNS,
    )
    return records.select(
        *(F.col("record")[field].alias(field) for field in fields), *LINEAGE_COLUMNS
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read the `path` and `text` of every file currently in `folder`."""
    files = spark.read.format("binaryFile").load(folder)
    non_empty_files = files.selectExpr(
        "_metadata.file_path AS path", "string(content) AS text"
    )
    # Spark lists zero-byte files but returns no rows for them, so add them back with empty text.
    all_paths = create_local_df(
        spark,
        ([uri.replace("file:///", "file:/")] for uri in files.inputFiles()),
        "path string",
    )
    return non_empty_files.union(
        all_paths.join(non_empty_files, "path", "left_anti").withColumn(
            "text", F.lit("")
        )
    )


def read_landing_files(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Stream an entity's records from `folder` using the reader for its file format."""
    read_files = {"csv": read_csv_files, "json": read_json_files}[entity.file_format]
    return read_files(spark, folder, list(entity.fields))
