"""Read a data folder's input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trimestra import storage
from trimestra.operators.registry import parse_registrations
from trimestra.schemas import INPUT_TABLE_SCHEMAS, PARTITION_COLUMN
from trimestra.sources.files import list_files

# The name column and path prefix to use when a file set is read from a folder.
# Published files are expected in a site mirror layout, <host>/<path>.
_FILE_SET_NAMING = {
    "filing_archives": ("url", "https://"),
    "registry_files": ("url", "https://"),
    "export_files": ("file_path", ""),
    "delivery_files": ("file_path", ""),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. Fails if the table does not exist."""
    path = f"{data_dir}/{table}.parquet"
    schema = INPUT_TABLE_SCHEMAS[table]
    if storage.glob_exists(spark, f"{path}/{PARTITION_COLUMN}=*"):
        # Tables maintained by the jobs have a partition column and may store sums in wider types.
        return spark.read.parquet(path).to(StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(path)


def read_files(
    spark: SparkSession, data_dir: str, table: str, files_dir: str | None = None
) -> DataFrame:
    """Read a file set from ``files_dir`` or the ``<table>/`` folder, falling back to the table."""
    folder = files_dir or f"{data_dir}/{table}"
    if files_dir or storage.exists(spark, folder):
        return list_files(spark, folder, *_FILE_SET_NAMING[table])
    return read_table(spark, data_dir, table)


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all registrations from the raw registry and parse their dates."""
    return parse_registrations(read_table(spark, data_dir, "registry_raw"))


def read_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expenses table, dropping the rarely populated tax ID column."""
    return read_table(spark, data_dir, "quarterly_expenses").drop("cnpj")


def read_warehouse(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the expenses and companies tables."""
    return read_expenses(spark, data_dir), read_table(spark, data_dir, "entities")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files in its folder."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[table])
    # The braces turn the path into a glob; otherwise a stream cannot read a single-file table.
    path_glob = f"{data_dir}/{{{table}}}.parquet"
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path_glob)


def stream_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a file set as a stream. This is the streaming equivalent of ``read_files``."""
    folder = f"{data_dir}/{table}"
    if storage.exists(spark, folder):
        return list_files(spark, folder, *_FILE_SET_NAMING[table], as_stream=True)
    return stream_table(spark, data_dir, table)
