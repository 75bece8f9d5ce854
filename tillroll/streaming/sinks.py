"""Streaming sinks that write micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans.merging import upsert_by_key
from tillroll.sources.tables import CommitMetadata, Table

Transform = Callable[[DataFrame], DataFrame]


def run_available_batches(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, CommitMetadata], object],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``write_batch(batch, metadata)`` for each available micro-batch, then return the table's rows.

    ``write_batch`` must end by committing to ``table`` with the metadata. The metadata holds the batch ID, so a
    batch that Spark replays after a restart is detected and skipped. The streaming checkpoint is stored in the
    table's folder, because batch IDs are only meaningful for that checkpoint.
    """

    def write_if_uncommitted(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.note().get("batch_id", -1):
            write_batch(batch, {"batch_id": batch_id})
        else:
            # Force evaluation: a stateful stream only commits its state when the batch is computed.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_if_uncommitted)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=f"{table.path}/_stream").awaitTermination()
    if not table.exists():
        write_batch(table.spark.createDataFrame([], stream.schema), {})
    return table.read()


def append_stream(stream: DataFrame, table: Table, transform: Transform) -> DataFrame:
    """Apply ``transform`` to each micro-batch and append the result to ``table``."""
    return run_available_batches(
        stream, table, lambda batch, metadata: table.append(transform(batch), metadata)
    )


def upsert_stream(
    stream: DataFrame, table: Table, key: str, merge_fn: Transform
) -> DataFrame:
    """Upsert each micro-batch into ``table``, using ``merge_fn`` to combine existing and new rows per ``key``."""
    return run_available_batches(
        stream,
        table,
        lambda batch, metadata: upsert_by_key(table, batch, key, merge_fn, metadata),
    )
