"""Run a streaming query as a single update with the `availableNow` trigger."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mostrador.sources.storage import Location
from mostrador.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], None]

_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _override_stream_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config. A query started inside the block keeps its own copy of the overrides."""
    with _STREAM_START_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def start_update(
    stream: DataFrame,
    checkpoint: Location,
    start_query: Callable[[DataStreamWriter], StreamingQuery],
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that processes all data since its checkpoint and then stops. `start_query` chooses the sink."""
    writer = stream.writeStream.option("checkpointLocation", str(checkpoint)).trigger(
        availableNow=True
    )
    with _override_stream_settings(stream.sparkSession, settings or {}):
        return start_query(writer)


def run_update(
    stream: DataFrame,
    target: Table,
    batch_handler: BatchHandler,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass the data that arrived since the last update of `target` to `batch_handler`, and wait for completion.

    After a failure, the next update replays the same rows with the same batch id, so `batch_handler`
    must be idempotent. Any exception it raises is propagated to the caller unwrapped.
    """
    if not (target.checkpoint / "offsets").exists() and target.numbers():
        # Batch ids would restart at zero, and the table would skip those batches as already committed.
        raise ValueError(
            f"{target.name} has rows but no stream progress; rebuild it in an empty warehouse"
        )
    target.claim("a stream")
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    def start_query(writer: DataStreamWriter) -> StreamingQuery:
        return writer.outputMode(output_mode).foreachBatch(process_batch).start()

    try:
        start_update(
            stream, target.checkpoint, start_query, settings
        ).awaitTermination()
    except StreamingQueryException:
        if not errors:
            raise
    if errors:
        raise errors[0]
