"""Run a Structured Streaming query that writes to a job's store."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quakesift.sources.files import join_path, list_names
from quakesift.sources.store import Store

# Without a watermark the state grows unbounded, so keep it on disk in RocksDB with changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup for every new key.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, int], None],
    follow: str | None,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its batch number.

    Stops once all available input is processed, or runs indefinitely if ``follow`` sets a trigger interval.

    On restart Spark replays the last batch under the same number. ``write_batch`` uses that number as the version
    of every write, so each row is stored exactly once. Batch numbers start at 1; if no batch has ever been committed,
    an empty batch 0 creates the tables.
    """
    checkpoint_dir = join_path(store.folder, "_stream")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Counting runs the stateful operators once, and commits their state even if every write is skipped.
            batch_df.persist().count()
            write_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=follow)
        if follow
        else writer.trigger(availableNow=True)
    )
    conf = store.spark.conf
    defaults = {
        name: value
        for name, value in _STATE_STORE_CONFIG.items()
        if conf.get(name, None) is None
    }
    try:
        for name, value in defaults.items():
            conf.set(name, value)
        query = writer.start(checkpointLocation=checkpoint_dir)
    finally:
        for name in defaults:
            conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not list_names(store.spark, join_path(checkpoint_dir, "commits")):
        write_batch(store.spark.createDataFrame([], stream.schema), 0)
