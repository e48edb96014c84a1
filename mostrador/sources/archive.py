"""The file archive `archivos.parquet`: one row per delivered file, with its whole content.

Landing its rows as real files replays past deliveries through the same readers as new ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.entities import ENTITIES, Entity
from mostrador.session import configure
from mostrador.sources.storage import Location
from mostrador.sources.warehouse import Warehouse

ARCHIVE_SCHEMA = "archivo_id bigint, entidad string, lote int, contenido string"


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file archive in `folder`."""
    return (
        configure(spark)
        .read.schema(ARCHIVE_SCHEMA)
        .parquet(str(Location(spark, folder) / "archivos.parquet"))
    )


def extract_archive_id(path_col: str = "_source_file") -> Column:
    """Extract the `archivo_id` from a landing file's path."""
    return F.regexp_extract(path_col, r"_(-?\d+)\.\w+$", 1).try_cast("bigint")


def land_files(
    archive: DataFrame, warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Write the archived files for `entities` to their landing folders from the executors.

    Each file is written to a temporary path and then renamed, so partial files are never visible.
    Existing files are skipped, which makes task retries and reruns idempotent.
    """
    targets = {
        entity.name: (str(warehouse.landing_folder(entity)), entity.file_format)
        for entity in entities
    }

    # Nested and self-contained so that executors can run it without this package installed.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid
        from urllib.parse import quote

        from pyarrow import fs

        locations = {
            entity: fs.FileSystem.from_uri(
                quote(folder, safe=":/@").replace("s3a://", "s3://", 1)
            )
            for entity, (folder, _) in targets.items()
        }
        for batch in batches:
            for row in batch.to_pylist():
                entity = row["entidad"]
                filesystem, folder = locations[entity]
                path = f"{folder}/{entity}_{row['archivo_id']}.{targets[entity][1]}"
                if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(row["contenido"].encode())
                    filesystem.move(temp_path, path)
            yield batch.select(["archivo_id"])

    files = archive.filter(F.col("entidad").isin(*targets)).select(
        "archivo_id", "entidad", "contenido"
    )
    files.mapInArrow(write_files, "archivo_id bigint").write.format("noop").mode(
        "append"
    ).save()
