"""Read deliveries: folders containing the three CSV datasets written by one enrichment job run.

A dataset is either a single ``<dataset>.csv`` file or, as written by ``publish_delivery``, a folder
of compressed part files that is listed in the delivery's manifest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    size,
    when,
)

from trimestra.datasets import CLEAN_REGISTRY, CONSOLIDATED, STATISTICS
from trimestra.functions.text import blank_to_null
from trimestra.schemas import (
    COMPANY_COLUMNS,
    EXPENSE_KEY,
    MART_HEADERS,
    STATISTIC_COLUMNS,
)
from trimestra.sources.files import land_files
from trimestra.sources.records import HeaderAliases, read_csv_records
from trimestra.storage import materialize

# Columns to import from each dataset, in import order.
DATASET_COLUMNS = {
    CLEAN_REGISTRY: COMPANY_COLUMNS,
    CONSOLIDATED: [*EXPENSE_KEY, "cnpj", "valor_despesas"],
    STATISTICS: ["registro_ans", "razao_social", "uf", *STATISTIC_COLUMNS],
}

_MANIFEST = "manifest"
_DATASET_FILE_PATTERN = (
    rf"(?s)^(?:(.*)/)?({'|'.join([*DATASET_COLUMNS, _MANIFEST])})"
    r"(?:\.csv|(/part-)[^/]*\.csv(\.gz)?)\z"
)


def _read_selected_records(
    files: DataFrame, selected_files: DataFrame, aliases: HeaderAliases
) -> DataFrame:
    """Read the records of ``selected_files``, with their ``file_path`` and ``record_no``."""
    landed_files = land_files(files.join(selected_files, "file_path", "left_semi"))
    records = read_csv_records(
        landed_files.withColumn("is_gzip", col("file_path").endswith(".gz")),
        aliases,
        keep=["file_path", "record_no"],
        encoding="utf-8-sig",
        header_case=lambda name: name.lower().replace("_", ""),
        delimiter=",",
    )
    return records.filter(isnotnull("record_no"))


def find_dataset_files(files: DataFrame) -> DataFrame:
    """Return the materialized ``file_path``, ``delivery`` and ``dataset`` of each dataset file."""
    path_parts = (
        regexp_extract("file_path", _DATASET_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_paths = files.select("file_path", *path_parts).toDF(
        "file_path", "delivery", "dataset", "part"
    )
    parsed_paths = materialize(parsed_paths.filter(col("dataset") != ""))
    is_part = col("part") != ""
    is_manifest = col("dataset") == _MANIFEST
    single_files = parsed_paths.filter(~is_part & ~is_manifest)
    manifests = parsed_paths.filter(is_part & is_manifest)
    if manifests.isEmpty():
        return single_files.drop("part")
    join_keys = ["delivery", "dataset"]
    manifest_entries = _read_selected_records(
        files, manifests, {"dataset": ["dataset"]}
    )
    manifest_entries = materialize(manifest_entries).join(
        manifests.drop("dataset"), "file_path"
    )
    published_parts = (
        parsed_paths.filter(is_part)
        .join(manifest_entries, join_keys, "left_semi")
        .join(single_files, join_keys, "left_anti")
    )
    return materialize(single_files.unionByName(published_parts).drop("part"))


def summarize_delivery_folders(dataset_files: DataFrame) -> DataFrame:
    """Group ``find_dataset_files`` rows by ``delivery`` and list missing datasets in ``lacking``."""
    missing_datasets = array_except(lit(list(DATASET_COLUMNS)), collect_set("dataset"))
    return dataset_files.groupBy("delivery").agg(missing_datasets.alias("lacking"))


def find_complete_deliveries(dataset_files: DataFrame) -> DataFrame:
    """Return the ``delivery`` folders that contain all three datasets."""
    return (
        summarize_delivery_folders(dataset_files)
        .filter(size("lacking") == 0)
        .select("delivery")
    )


def read_delivery_records(
    files: DataFrame, dataset_files: DataFrame, *wanted: str
) -> DataFrame:
    """Read the ``wanted`` datasets from all complete deliveries, with fields as strings.

    Each record includes its ``delivery``, ``dataset``, ``file_path`` and ``record_no``.
    ``is_over_long`` flags records with more fields than the header. Blank fields are null, as are
    columns missing from the file or its dataset.
    """
    selected_files = dataset_files.filter(col("dataset").isin(*wanted))
    selected_files = materialize(
        selected_files.join(find_complete_deliveries(dataset_files), "delivery")
    )
    records = _read_selected_records(
        files,
        selected_files,
        {c: [header.lower()] for c, header in MART_HEADERS.items()},
    )
    delivery, dataset = (
        regexp_extract("file_path", _DATASET_FILE_PATTERN, group) for group in (1, 2)
    )

    def project_column(column: str) -> Column:
        source_datasets = [
            name for name, columns in DATASET_COLUMNS.items() if column in columns
        ]
        return when(
            col("dataset").isin(source_datasets), blank_to_null(col(column))
        ).alias(column)

    return records.withColumns({"delivery": delivery, "dataset": dataset}).select(
        *("delivery", "dataset", "file_path", "record_no"),
        isnull("line_no").alias("is_over_long"),
        *map(project_column, MART_HEADERS),
    )
