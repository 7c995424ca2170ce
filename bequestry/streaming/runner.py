"""Shared streaming helpers for deduplication and for writing micro-batches to tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bequestry.storage import files
from bequestry.storage.scratch import materialized_briefly

# Defaults, applied only to keys that the session has not set.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row to arrive.

    The state stores only keys. Rows are first deduplicated per input partition, which limits skew:
    however often a row is repeated, few of its duplicates reach the same task.
    """
    pre_deduped = stream.withColumn("_lane", F.spark_partition_id()).dropDuplicates(
        [*keys, "_lane"]
    )
    return pre_deduped.drop("_lane").dropDuplicates(list(keys))


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
) -> None:
    """Run a stream, calling ``write_batch(batch, version)`` with each batch's new or updated rows.

    Versions start at 1; version 0 is reserved for a table's initial state. A batch replayed after
    a restart has the same rows and version, and tables commit each version only once.
    """
    spark = stream.sparkSession

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the state, so materialize it once, however ``write_batch``
        # uses it. The copy belongs to the caller's session, where AQE is still enabled.
        with materialized_briefly(spark, df) as batch:
            write_batch(batch, batch_id + 1)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _rocksdb_state_store(spark):
        query = writer.option(
            "checkpointLocation", files.join(output, "checkpoint")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
