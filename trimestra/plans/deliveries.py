"""Queries over the deliveries published by each installation across successive runs."""

from pyspark.sql import DataFrame, SparkSession

from trimestra.datasets import CLEAN_REGISTRY, CONSOLIDATED
from trimestra.jobs.deliveries import import_deliveries
from trimestra.operators.deliveries import (
    get_accepted_rows,
    validate_records,
    build_company_scd2,
    restatements,
)
from trimestra.sources.deliveries import (
    find_complete_deliveries,
    find_dataset_files,
    read_delivery_records,
)
from trimestra.sources.tables import read_files
from trimestra.storage import resolve_output_folder


def _load_accepted_rows(
    files: DataFrame, dataset_files: DataFrame, dataset: str
) -> DataFrame:
    return get_accepted_rows(
        validate_records(read_delivery_records(files, dataset_files, dataset)), dataset
    )


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Import each delivery's three datasets by column name and return the resulting mart.

    The mart has one row per accepted expense, joined to the company and statistics from the same
    delivery; statistics are never recomputed. A record is quarantined if it has an incomplete or
    duplicate key, an unparseable number, an overlong string, or more fields than its header.
    """
    files = read_files(spark, data_dir, "delivery_files", files_dir)
    return import_deliveries(files, resolve_output_folder(spark, out_dir, "deliveries"))


def track_restatements(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Track restated and withdrawn amounts across each installation's overlapping deliveries.

    A restatement is an amount that differs from the previously delivered one. A quarter that only
    aged out of the three-quarter rolling window does not count as withdrawn.
    """
    files = read_files(spark, data_dir, "delivery_files", files_dir)
    return restatements(
        _load_accepted_rows(files, find_dataset_files(files), CONSOLIDATED)
    )


def company_version_history(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each company's tax id, name, category and state.

    Each run overwrites the registry, so versions and the runs they were valid for are rebuilt from
    the deliveries. Reappearing after an absence or reverting to earlier values starts a new version.
    """
    files = read_files(spark, data_dir, "delivery_files", files_dir)
    dataset_files = find_dataset_files(files)
    companies = _load_accepted_rows(files, dataset_files, CLEAN_REGISTRY)
    return build_company_scd2(companies, find_complete_deliveries(dataset_files))
