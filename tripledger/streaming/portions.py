"""Write streams to a table store, committing once per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripledger.runtime import cached, default_settings
from tripledger.sinks.store import Store

# State never expires here, so store it on disk in RocksDB with changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Safe to disable: without watermarks, chained stateful operators never drop rows as late.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

_START_LOCK = Lock()


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store.

    The first run permanently fixes the state partition count at ``spark.sql.shuffle.partitions``,
    so set it for the expected state size. Only local sessions default to one partition per core.

    Explicit session settings override these defaults. The query copies its config at startup, so
    the session config is restored afterwards.
    """
    defaults = dict(_STATE_STORE_CONFIG)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _START_LOCK, default_settings(spark, defaults):
        return writer.start()


def build_store_writer(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, Store], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` per micro-batch and commits the store in ``folder``.

    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    applied exactly once. The caller sets the trigger and starts the writer.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(stream_df.sparkSession, folder)
        last_committed_id = store.notes.get("batch_no", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint in {folder} is older than the tables there."
            )
        if batch_id == last_committed_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.save(format="noop", mode="append")
            return
        with cached(batch_df):
            write_batch(batch_df, store)
        store.commit(batch_no=batch_id)

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(commit_batch)
    )


def build_upsert_writer(
    aggregated_df: DataFrame, folder: str, table_name: str, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate into ``table_name`` on ``key_columns``."""
    return build_store_writer(
        aggregated_df,
        folder,
        lambda batch_df, store: store.upsert(table_name, batch_df, key_columns),
        "update",
    )
