"""Write a stream to a table with ``foreachBatch``, supporting all batch writer options."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowage.catalog import find_table, get_table
from stowage.sinks.once import append_once
from stowage.sinks.options import WriteOptions
from stowage.sinks.table import write_table


def _append_batch(
    batch: DataFrame, batch_id: int, name: str, options: dict[str, Any]
) -> None:
    """Append a micro-batch idempotently, using the query id as the writer id.

    The query id is stored in the checkpoint, so it is stable across restarts. Spark delivers
    batches in order, so the first batch received can be treated as the start of the sequence.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not append_once(batch, name, query_id, batch_id, first=batch_id, **options):
        # Stateful operators upstream commit their state only when the batch is consumed.
        batch.write.format("noop").mode("append").save()


def _overwrite_batch(
    batch: DataFrame, _: int, name: str, options: dict[str, Any]
) -> None:
    write_table(batch, name, "overwrite", **options)


_BATCH_WRITERS = {"append": _append_batch, "complete": _overwrite_batch}


def _validate_stream_write(
    stream_df: DataFrame, name: str, output_mode: str, write_options: WriteOptions
) -> None:
    """Fail fast on errors that the first batch would hit, before a checkpoint is created."""
    if write_options.staging and write_options.staging.keep:
        raise ValueError("a kept stage holds one load and cannot serve a stream")
    table = (find_table if write_options.create else get_table)(
        stream_df.sparkSession, name
    )
    if table and (output_mode == "append" or write_options.partition is not None):
        write_options.evolution_for(stream_df.schema, table)
    else:
        write_options.definition_for(stream_df.schema, table)


def stream_to_table(
    stream_df: DataFrame,
    name: str,
    checkpoint_dir: str,
    *,
    output_mode: str = "append",
    interval: str | None = None,
    after_batch: Callable[[int], None] | None = None,
    **options: Any,
) -> StreamingQuery:
    """Start a streaming query that writes to a table. Accepts the same options as ``write_table``.

    :param checkpoint_dir: a directory on shared storage. A restarted query resumes from this
        checkpoint, and replayed batches are written exactly once.
    :param output_mode: ``append`` appends each batch, and ``complete`` overwrites the table with it.
        ``update`` is not supported, because tables have no primary key to upsert on.
    :param interval: the processing-time trigger interval, such as ``"1 minute"``. If omitted, the
        query processes all available input and then stops.
    :param after_batch: a callback invoked with the batch id once its rows are visible in the table.
    """
    if output_mode not in _BATCH_WRITERS:
        raise ValueError(
            f"a table takes a stream in append or complete mode, not {output_mode!r}"
        )
    if not checkpoint_dir:
        raise ValueError("a stream needs a checkpoint folder")
    _validate_stream_write(stream_df, name, output_mode, WriteOptions(**options))
    spark = stream_df.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _BATCH_WRITERS[output_mode](batch, batch_id, name, options)
        # Batches run in a separate session, so the caller's cached file listing is now stale.
        spark.catalog.refreshTable(get_table(spark, name).storage)
        if after_batch:
            after_batch(batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
