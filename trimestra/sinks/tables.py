"""Parquet tables that support full and partition-level overwrites."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from trimestra import storage
from trimestra.functions.periods import QUARTERS
from trimestra.operators.columns import empty_table
from trimestra.operators.skew import null_safe_lookup_join
from trimestra.schemas import PARTITION_COLUMN


def replace_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` and read it back."""
    rows.write.parquet(folder, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def partition_by_period() -> Column:
    """Return a year-quarter partition expression, with values such as ``2025-1T``.

    Years outside 2000-2099 and invalid quarters map to ``other``, capping the partitions at 505.
    """
    year_int = col("ano").try_cast("int")
    year = when(year_int.between(2000, 2099), year_int.cast("string")).otherwise(
        "other"
    )
    quarter = when(col("trimestre").isin(QUARTERS), col("trimestre")).otherwise("other")
    return concat_ws("-", year, quarter)


def partition_by_hash(column: str, num_buckets: int = 8) -> Column:
    """Return a hash partition expression (e.g. ``bucket-3``) for tables without a period."""
    return concat(lit("bucket-"), pmod(xxhash64(column), num_buckets).cast("string"))


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table whose updates rewrite only the affected partitions.

    ``partition`` derives a row's partition value from its key. Concurrent writes are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: Column

    @classmethod
    def like(
        cls, rows: DataFrame, folder: str, partition: Column
    ) -> "PartitionedTable":
        """Return a table backed by ``folder``, with the schema of ``rows``."""
        return cls(rows.sparkSession, folder, rows.schema, partition)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. The result is empty before the first write."""
        if not storage.exists(self.spark, self.folder):
            return empty_table(self.spark, self.schema)
        read_schema = StructType(list(self.schema)).add(PARTITION_COLUMN, "string")
        df = self.spark.read.schema(read_schema).parquet(self.folder)
        if partitions is not None:
            df = df.filter(col(PARTITION_COLUMN).isin(list(partitions)))
        return df.drop(PARTITION_COLUMN)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``, sorted."""
        return sorted(
            name for (name,) in rows.select(self.partition).distinct().collect()
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, "STATIC")

    def create_if_missing(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, unless a previous run has already committed it."""
        if storage.glob_exists(self.spark, f"{self.folder}/*.parquet"):
            raise FileExistsError(f"{self.folder} holds a table without partitions")
        if not storage.is_committed(self.spark, self.folder):
            self.replace(rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, "DYNAMIC")

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> list[str]:
        """Upsert ``changes`` by ``keys`` and return the affected partitions.

        Partition overwrites are not atomic, so the new data first goes to a write-ahead journal,
        which ``recover`` replays after an interruption. The operation is idempotent.
        """
        self.recover()
        affected_partitions = self.partitions_of(changes)
        if any(
            storage.exists(self.spark, self._folder_of(name))
            for name in affected_partitions
        ):
            unchanged_df = null_safe_lookup_join(
                self.read(affected_partitions), changes.select(*keys), keys, "left_anti"
            )
            replace_table(unchanged_df.unionByName(changes), f"{self._journal}/rows")
            storage.set_flag(self.spark, f"{self._journal}/pending", True)
            self.recover()
        elif affected_partitions:
            self.replace_partitions(changes)
        return affected_partitions

    def recover(self) -> None:
        """Replay the upsert journal if it was fully written but has not been applied yet."""
        if storage.is_flag_set(self.spark, f"{self._journal}/pending"):
            journal_df = self.spark.read.schema(self.schema).parquet(
                f"{self._journal}/rows"
            )
            self.replace_partitions(journal_df)
            storage.set_flag(self.spark, f"{self._journal}/pending", False)

    @property
    def _journal(self) -> str:
        return f"{self.folder}/_journal"

    def _folder_of(self, partition: str) -> str:
        return f"{self.folder}/{PARTITION_COLUMN}={partition}"

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        columns = (col(field.name).cast(field.dataType) for field in self.schema)
        output_df = rows.select(*columns, self.partition.alias(PARTITION_COLUMN))
        # Rebalance to write each small partition as one file and split large ones across tasks.
        writer = output_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.folder, "overwrite"
        )
