"""Reader for a directory of raw tables: `<entity>_raw.parquet`, one row per delivered record.

In addition to the string-typed source fields, each row has its source file, its ingestion timestamp
and `lote`, the number of the delivery it arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import ENTITIES, Entity
from mostrador.operators.frames import union_all
from mostrador.session import configure
from mostrador.sources.storage import Location
from mostrador.sources.tables import NO_FILE_EXPIRY_OPTIONS, to_ddl

LINEAGE_COLUMNS = {"_source_file": "string", "_ingested_at": "timestamp"}
DELIVERY_COLUMN = "lote"


def raw_columns(entity: Entity) -> dict[str, str]:
    """Return the column names and types of an entity's raw table."""
    return {**entity.raw_fields, **LINEAGE_COLUMNS, DELIVERY_COLUMN: "int"}


def list_delivery_numbers(*dfs: DataFrame) -> list[int]:
    """Return the sorted, distinct delivery numbers in the DataFrames. There is one per update run."""
    deliveries_df = union_all(df.select(DELIVERY_COLUMN) for df in dfs).distinct()
    return sorted(row[DELIVERY_COLUMN] for row in deliveries_df.collect())


class RawTables:
    """Reader for the raw tables in `directory`. Each is a single Parquet file or a directory of Parquet files."""

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = configure(spark)
        self._folder = Location(spark, directory)

    def read(self, entity: Entity) -> DataFrame:
        """Read all rows of an entity's raw table."""
        table_path = self._folder / f"{entity.raw_name}.parquet"
        return self.spark.read.schema(to_ddl(raw_columns(entity))).parquet(
            str(table_path)
        )

    def read_delivery(self, entity: Entity, delivery_number: int) -> DataFrame:
        """Read an entity's rows for a single delivery."""
        return self.read(entity).filter(F.col(DELIVERY_COLUMN) == delivery_number)

    def read_stream(self, entity: Entity) -> DataFrame:
        """Read an entity's raw table as a file stream."""
        # A file stream accepts a single file only as a glob pattern; this one matches just the table.
        pattern = self._folder / f"{{{entity.raw_name}.parquet}}"
        reader = self.spark.readStream.schema(to_ddl(raw_columns(entity))).options(
            **NO_FILE_EXPIRY_OPTIONS
        )
        return reader.parquet(str(pattern))

    def deliveries(self, *entities: Entity) -> list[int]:
        """Return the sorted delivery numbers of the given entities, or of all four by default."""
        return list_delivery_numbers(*map(self.read, entities or ENTITIES))
