"""Streaming sinks that write each micro-batch to a lake exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockledger.sources.lake import Lake
from dockledger.sources.scratch import short_lived_scratch

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_into(
    lake: Lake,
    name: str,
    stream: DataFrame,
    apply: Callable[[Lake, DataFrame], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start or resume the query ``name``, calling ``apply`` on each micro-batch of ``stream``.

    Writes made by ``apply`` are committed atomically with the batch id, so a batch replayed after
    a restart either committed nothing or is detected and skipped. The query stops once it has
    processed all available data, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. Use ``lake.reopen()`` to see its results.

    With ``large_state``, state is kept in RocksDB on the executors' disks, unless the session
    already configures a state store provider.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        current_lake = lake.reopen()
        if batch_id <= current_lake.notes.get(last_batch_key, -1):
            # Already committed, but Spark only updates its state store if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(lake.spark):
            apply(current_lake, batch)
        current_lake.notes[last_batch_key] = batch_id
        current_lake.commit()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/_streams/{name}")
        .foreachBatch(commit_batch)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger)
    conf = stream.sparkSession.conf
    if not large_state or conf.get(STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    # A query copies the session config on start, so the override can be unset right afterwards.
    conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_KEY)


def upsert_into(
    lake: Lake,
    table: str,
    aggregates: DataFrame,
    key_columns: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into ``table`` using `stream_into`."""

    def upsert_batch(current_lake: Lake, updates: DataFrame) -> None:
        current_lake.upsert(table, updates, key_columns)

    return stream_into(
        lake, table, aggregates, upsert_batch, output_mode="update", every=every
    )
