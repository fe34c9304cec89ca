"""A keyed merge-on-read table for streams, where each micro-batch writes only its changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from trimestra import storage
from trimestra.operators.columns import empty_table, deduplicate_by_key
from trimestra.operators.skew import null_safe_lookup_join
from trimestra.sinks.tables import replace_table

# After this many batches, changes are compacted into a snapshot and the batch folders are reused.
BATCHES_PER_SNAPSHOT = 64
# Maximum number of key values for predicate pushdown, which lets scans skip most of a sorted file.
_PUSHED_VALUES = 256


def filter_matching_rows(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``wanted``, using a null-safe semi join on its columns."""
    first_key = col(wanted.columns[0])
    key_values = [
        value
        for (value,) in wanted.select(first_key).distinct().take(_PUSHED_VALUES + 1)
    ]
    if len(key_values) <= _PUSHED_VALUES:
        df = df.filter(first_key.isin(key_values) | first_key.isNull())
    return null_safe_lookup_join(df, wanted.distinct(), wanted.columns, "left_semi")


@dataclass(frozen=True)
class ChangeLog:
    """A table of rows versioned by batch number; reads return the latest version of each key.

    The folder holds the recent batches and two alternating snapshots. Data is overwritten only
    after a completed batch has compacted it into a snapshot, so any batch can be retried safely.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]

    @classmethod
    def like(cls, rows: DataFrame, folder: str, keys: Sequence[str]) -> "ChangeLog":
        """Return a change log backed by ``folder``, with the schema of ``rows``."""
        return cls(rows.sparkSession, folder, rows.schema, keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._versions()).drop("batch_no")

    def look_up(self, wanted: DataFrame, before: int) -> DataFrame:
        """Return the latest rows written prior to batch ``before`` that match ``wanted``.

        ``wanted`` holds the values to look up for some or all of the key columns.
        """
        if before == 0:
            return empty_table(self.spark, self.schema)
        versions = self._versions().filter(col("batch_no") < before)
        return self._newest(filter_matching_rows(versions, wanted)).drop("batch_no")

    def write(self, changes: DataFrame, batch_no: int) -> None:
        """Write a batch of changes with one row per key.

        Batches must be written in order; the most recent one may be retried.
        """
        generation, slot = divmod(batch_no, BATCHES_PER_SNAPSHOT)
        columns = (col(field.name).cast(field.dataType) for field in self.schema)
        batch_df = changes.select(
            *columns, lit(batch_no).cast("bigint").alias("batch_no")
        )
        batch_df = batch_df.sortWithinPartitions(*self.keys)
        snapshot_segment = f"snapshot-{generation % 2}"
        batch_folder = self._folder_of(f"batch-{slot}")
        if storage.exists(self.spark, batch_folder):
            # Materialize first: the changes may depend on a lookup of the files being overwritten.
            with storage.materialized(self.spark, batch_df) as materialized_df:
                replace_table(materialized_df, batch_folder)
        else:
            replace_table(batch_df, batch_folder)
        if slot == 0 and generation > 1:
            replace_table(
                empty_table(self.spark, batch_df.schema),
                self._folder_of(snapshot_segment),
            )
        if slot == BATCHES_PER_SNAPSHOT - 1:
            latest_df = self._newest(self._versions(leaving_out=snapshot_segment))
            replace_table(
                latest_df.orderBy(*self.keys), self._folder_of(snapshot_segment)
            )

    def _folder_of(self, segment: str) -> str:
        return f"{self.folder}/segment={segment}"

    def _versions(self, leaving_out: str = "") -> DataFrame:
        read_schema = StructType(list(self.schema)).add("batch_no", "long")
        if not storage.exists(self.spark, self.folder):
            return empty_table(self.spark, read_schema)
        df = self.spark.read.schema(read_schema.add("segment", "string")).parquet(
            self.folder
        )
        return df.filter(col("segment") != leaving_out).drop("segment")

    def _newest(self, versions: DataFrame) -> DataFrame:
        return deduplicate_by_key(versions, self.keys, -col("batch_no"))
