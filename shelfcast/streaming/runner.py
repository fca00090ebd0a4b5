"""Run a streaming query with exactly-once writes to stored tables.

Spark replays an interrupted micro-batch from the checkpoint with the same batch ID, and the tables skip batches they
have already committed. A multi-table sink writes in a fixed order, so a replay performs only the remaining writes.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import scratch_folder, scratch_scope

# Called with the batch name and the micro-batch DataFrame.
BatchSink = Callable[[str, DataFrame], None]

# State has one entry per feed line seen, so keep it on disk (RocksDB) and checkpoint only each batch's changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHECKPOINT_DIR = "checkpoint"
_STREAM_METADATA_FILE = "stream.json"
_query_start_lock = threading.Lock()


def run_stream(
    stream_df: DataFrame,
    sink: BatchSink,
    folder: Folder,
    poll_interval: str | None = None,
) -> None:
    """Write new and updated rows of ``stream_df`` to ``sink``, resuming from the checkpoint in ``folder``.

    With a ``poll_interval``, run until stopped. Otherwise, return once all available data has been processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the stateful operators run exactly once, even if the sink rereads or skips it.
        # It is read back in the caller's session, where AQE can handle skew, unlike in the streaming session.
        with scratch_scope(folder.spark):
            sink(
                f"batch-{batch_id}",
                scratch_folder(folder.spark, "batch").write_table(batch_df),
            )

    if folder.contains(_STREAM_METADATA_FILE) and not folder.contains(_CHECKPOINT_DIR):
        raise FileNotFoundError(
            f"{folder.path} has lost its checkpoint, so new batches would be taken for old ones"
        )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = (
        {"availableNow": True}
        if poll_interval is None
        else {"processingTime": poll_interval}
    )
    with _query_start_lock, _apply_state_defaults(stream_df.sparkSession):
        query = writer.trigger(**trigger).start(
            checkpointLocation=(folder / _CHECKPOINT_DIR).path
        )
    try:
        if not folder.contains(_STREAM_METADATA_FILE):
            folder.write_record(_STREAM_METADATA_FILE, {"query_id": query.id})
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_STATE_DEFAULTS`` for unset keys while a starting query copies the session config."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark.sparkContext.master):
        # Streaming queries never coalesce small partitions, and each partition has its own state store.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
