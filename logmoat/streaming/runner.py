"""Write a stream to a store, committing each micro-batch exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logmoat.scratch import materialize
from logmoat.sinks.store import Store, Table

Changes = Mapping[Table, DataFrame]


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every ``interval``, e.g. ``"5 seconds"``. If None, process the backlog and stop."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, checkpointing in the store."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    checkpoint = f"{store.root}/_checkpoints/{name}"
    return with_trigger(writer, interval).start(checkpointLocation=checkpoint)


def start_updates(
    stream: DataFrame,
    store: Store,
    name: str,
    compute_changes: Callable[[DataFrame], Changes],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``compute_changes`` on each micro-batch and commit the result to the store.

    The batch ID is committed with the rows, so a batch that Spark replays is not applied twice.
    """

    def commit_batch(micro_batch: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, because evaluating them updates Spark's state store.
        df = materialize(micro_batch)
        if batch_id > store.last_batch(name) and not df.isEmpty():
            store.commit(compute_changes(df), progress={name: batch_id})

    return start_foreach_batch(stream, store, name, commit_batch, interval)


def start_upserts(
    updates: DataFrame, store: Store, table: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into a keyed table."""
    return start_updates(updates, store, table.name, lambda df: {table: df}, interval)


def deduplicate_against_history(
    micro_batch: DataFrame, history: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate a micro-batch on ``id_column`` and drop rows already in ``history``."""
    return materialize(
        micro_batch.dropDuplicates([id_column]).join(history, id_column, "left_anti")
    )
