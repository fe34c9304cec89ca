"""Streaming queries over the input tables.

Each query processes all available input and returns its output table. A rerun with the same
``out_dir`` reads only new files. Set the trigger interval ``every`` to keep the query running.
"""

from pyspark.sql import DataFrame, SparkSession

from trimestra.operators.registry import parse_registrations
from trimestra.sources.tables import read_table, stream_files, stream_table
from trimestra.storage import resolve_output_folder
from trimestra.streaming import archives, ledger, warehouse


def stream_consolidate_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate ledger lines by company and quarter, including all late data."""
    lines = stream_table(spark, data_dir, "ledger_lines")
    out_dir = resolve_output_folder(spark, out_dir, "stream-ledger")
    return ledger.maintain_quarter_totals(lines, out_dir, every)


def stream_filing_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally count ledger lines and companies by filing date and reported quarter.

    Lines are grouped by event time (the filing date), even if they arrive months late.
    """
    lines = stream_table(spark, data_dir, "ledger_lines")
    out_dir = resolve_output_folder(spark, out_dir, "stream-arrivals")
    return ledger.maintain_daily_filing_counts(lines, out_dir, every)


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest archives as they are published; a corrected archive replaces the previous version.

    For each folder and quarter, only the most recently published archive with lines is used.
    """
    archive_files = stream_files(spark, data_dir, "filing_archives")
    out_dir = resolve_output_folder(spark, out_dir, "stream-archives")
    return archives.maintain_archive_totals(archive_files, out_dir, every)


def stream_registry_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest registration for each tax id, handling out-of-order records."""
    registrations = parse_registrations(stream_table(spark, data_dir, "registry_raw"))
    out_dir = resolve_output_folder(spark, out_dir, "stream-registry")
    return warehouse.maintain_registry(registrations, out_dir, every)


def stream_state_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate quarterly expenses into each state's total and mean per company."""
    expenses = stream_table(spark, data_dir, "quarterly_expenses")
    companies = read_table(spark, data_dir, "entities")
    out_dir = resolve_output_folder(spark, out_dir, "stream-states")
    return warehouse.maintain_state_totals(expenses, companies, out_dir, every)


def stream_dedup_staged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate staged expenses across reruns and enrich them with company details."""
    staged = stream_table(spark, data_dir, "staged_expenses")
    companies = read_table(spark, data_dir, "entities")
    out_dir = resolve_output_folder(spark, out_dir, "stream-feed")
    return warehouse.maintain_expense_feed(staged, companies, out_dir, every)
