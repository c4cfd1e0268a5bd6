"""Streaming sinks that write each micro-batch to a layer exactly once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.execution import session_settings
from orderlake.sources.layers import Draft, Layer, schema_ddl

# Options for DataStreamWriter.trigger. AVAILABLE_NOW processes all existing data, then stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Layer metadata key for the last committed batch ID.
LAST_BATCH = "last_batch"

# Store state that grows with key cardinality on disk instead of on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each shuffle partition has a state store that is committed after every batch, even when empty.
_STATE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "4"}


def write_batches(
    stream_df: DataFrame,
    layer: Layer,
    write_fn: Callable[[DataFrame, Draft], None],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft with ``write_fn`` and publishes it.

    The batch ID is committed together with the tables, which makes writes idempotent when Spark
    replays the last batch on restart: an unpublished batch is retried, a published one is skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = layer.draft()
        last_id = draft.notes.get(LAST_BATCH, -1)
        if batch_id == last_id + 1:
            write_fn(batch_df, draft)
            draft.publish(**{LAST_BATCH: batch_id})
        elif batch_id == last_id:
            # A stateful query commits its state only if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{layer.root} holds batch {last_id} but was sent batch {batch_id}"
            )

    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", layer.path("checkpoint")).start()


def start_append_sink(
    stream_df: DataFrame, layer: Layer, name: str, trigger: Trigger
) -> StreamingQuery:
    """Append every row of a stream to a table."""
    layer.create({name: schema_ddl(stream_df)})
    return write_batches(
        stream_df, layer, lambda df, draft: draft.append(name, df), trigger
    )


def start_upsert_sink(
    agg_df: DataFrame,
    layer: Layer,
    name: str,
    key_cols: Sequence[str],
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert the changed groups of a high-cardinality streaming aggregate into a table."""
    layer.create({name: schema_ddl(agg_df)})
    spark = agg_df.sparkSession
    state_conf = {
        key: spark.conf.get(key, default)
        for key, default in _ROCKSDB_STATE_CONF.items()
    }
    with session_settings(spark, state_conf):
        return write_batches(
            agg_df,
            layer,
            lambda df, draft: draft.upsert(name, df, key_cols),
            trigger,
            "update",
        )


def start_overwrite_sink(
    agg_df: DataFrame, layer: Layer, name: str, trigger: Trigger
) -> StreamingQuery:
    """Overwrite a table with a low-cardinality streaming aggregate on every micro-batch."""
    layer.create({name: schema_ddl(agg_df)})
    with session_settings(agg_df.sparkSession, _STATE_PARTITIONS_CONF):
        return write_batches(
            agg_df, layer, lambda df, draft: draft.write(name, df), trigger, "complete"
        )


def await_all(*queries: StreamingQuery) -> None:
    """Await each query in order. If the awaited query has failed, stop the rest and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
