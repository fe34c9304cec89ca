"""Lookup structures too large to broadcast, stored as one file per shard on shared storage.

Lookup requests are rows shuffled by shard. Any task can open any shard, so the requests for a hot
shard can be split across tasks like any other skewed partition.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trimestra import storage
from trimestra.llm import blocks
from trimestra.sources.decoding import FileSystemCache

Shard = TypeVar("Shard")

_BUILD_WAVES = 16
_MAX_REQUEST_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class ShardFiles:
    """A folder of ``count`` shard files, numbered from 0."""

    folder: str
    count: int

    @classmethod
    def in_scratch(cls, spark: SparkSession, count: int) -> "ShardFiles":
        """Create application-scoped scratch storage for ``count`` shards, at least one per core."""
        folder = storage.qualify_path(spark, storage.create_scratch_folder(spark))
        return cls(folder, max(count, spark.sparkContext.defaultParallelism))

    def _write(self, shard_id: int, content: bytes) -> None:
        """Write a shard to a temporary file and then rename it, so that task retries are safe."""
        file_system, path = FileSystemCache().locate(f"{self.folder}/{shard_id}")
        temp_path = f"{path}.{uuid4().hex}"
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(temp_path) as file:
            file.write(content)
        file_system.move(temp_path, path)

    def _read(self, shard_id: int) -> pa.Buffer:
        """Memory-map a shard on a local file system, or read it in full from a remote one."""
        file_system, path = FileSystemCache().locate(f"{self.folder}/{shard_id}")
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            return file.read_buffer()

    def build(
        self, df: DataFrame, serialize: Callable[[Iterator[pa.RecordBatch]], bytes]
    ) -> int:
        """Serialize the rows of each ``shard`` to its file, and return the total bytes written.

        Each shard also gets one row of nulls, so that empty shards still produce a file.
        """

        def write_shard(
            key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            content = serialize(batches)
            self._write(key[0].as_py(), content)
            yield pa.record_batch({"size": [len(content)]})

        spark = df.sparkSession
        all_shards = spark.range(self.count, numPartitions=1).toDF("shard")
        # Assign shards to partitions round-robin; hash partitioning would spread them unevenly.
        num_partitions = min(
            self.count, _BUILD_WAVES * spark.sparkContext.defaultParallelism
        )
        sizes = (
            df.unionByName(all_shards, allowMissingColumns=True)
            .withColumn("shard", col("shard").cast("int"))
            .repartitionById(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(write_shard, "size bigint")
        )
        return sizes.agg(F.sum("size")).collect()[0][0]

    def answer(
        self,
        requests: DataFrame,
        deserialize: Callable[[pa.Buffer], Shard],
        lookup: Callable[[pa.Array, Shard], pa.Array],
    ) -> DataFrame:
        """Replace each row's binary ``message`` with the ``lookup`` result from its ``shard``."""
        message_index = requests.columns.index("message")

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_shard = lru_cache(maxsize=1)(
                lambda shard_id: deserialize(self._read(shard_id))
            )
            for block in blocks.iter_row_blocks(
                batches, "message", _MAX_REQUEST_BATCH_BYTES
            ):
                shard_ids = block["shard"].to_numpy()
                for start, stop in pairwise(
                    [*blocks.find_run_starts(shard_ids), len(block)]
                ):
                    rows = block[start:stop]
                    responses = lookup(rows["message"], load_shard(shard_ids[start]))
                    yield rows.set_column(message_index, "message", responses)

        sorted_requests = requests.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        return blocks.map_batches(
            sorted_requests, process_partition, requests.schema.toDDL()
        )
