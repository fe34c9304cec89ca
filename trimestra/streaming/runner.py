"""Run streaming queries that write their micro-batches to tables.

None of the streams has a watermark: filings arrive months late and must still be counted. State
therefore grows with the number of keys, and is kept in RocksDB unless the session configures
another state store provider.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trimestra.session import is_local
from trimestra.storage import materialized

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _with_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and these partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    out_dir: str,
    every: str | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Apply ``condense`` to each micro-batch of ``stream_df`` and pass it to ``write_batch``.

    By default, the query stops once all available data is processed. If ``every`` is set, such as
    ``"5 minutes"``, it keeps running at that trigger interval instead. Progress is checkpointed
    under ``out_dir``, and a later call resumes from there. An interrupted batch is replayed with
    the same ID and rows, so ``write_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Compute the batch once and write it through the caller's session, which has AQE enabled.
        with materialized(spark, condense(batch_df)) as materialized_df:
            write_batch(materialized_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _with_stream_defaults(spark):
        query = writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
