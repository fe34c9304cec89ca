"""Queries over published files: directory pages, filing archives, registries and exports."""

from pyspark.sql import DataFrame, SparkSession

from trimestra.datasets import CLEAN_REGISTRY
from trimestra.jobs.backfill import LOAD_BYTES, run_backfill
from trimestra.jobs.ingest import run_ingest
from trimestra.jobs.refresh import RefreshJob
from trimestra.operators.registry import get_current_companies
from trimestra.sinks.text_files import write_csv
from trimestra.sources.archives import (
    extract_failures,
    extract_ledger_lines,
    summarize_member_layouts,
    scan_archives,
)
from trimestra.sources.exports import read_raw_exports, load_exports
from trimestra.sources.files import land_files
from trimestra.sources.listings import extract_filing_links, get_latest_archives
from trimestra.sources.registry_files import parse_registrations, read_registry_records
from trimestra.sources.tables import read_files, read_table
from trimestra.storage import resolve_output_folder


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the resolved year-folder and archive links from all stored directory pages.

    Returns one row per link, including duplicates, numbered within its page. Anchors inside
    comments and scripts are ignored.
    """
    return extract_filing_links(read_table(spark, data_dir, "listing_pages"))


def select_latest_archives(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Select the latest ``count`` archives listed by each site, spanning years if needed.

    Archives are ordered lexicographically by year link, then by URL. The limit applies to files,
    not quarters, so a correction counts as a separate archive.
    """
    return get_latest_archives(read_table(spark, data_dir, "listing_pages"), count)


def scan_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines from every readable CSV member of every archive.

    Values are not modified. A missing column is null and an empty field is '', because cleaning
    treats the two differently. Records with too many fields are skipped.
    """
    return extract_ledger_lines(
        scan_archives(land_files(read_files(spark, data_dir, "filing_archives")))
    )


def archive_scan_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives and members that fail to load, with the reason for each.

    ``error_kind`` is ``bad_archive`` if the ZIP cannot be opened, ``bad_member`` if a member fails
    decompression or its checksum, and ``missing_column`` if it lacks the id or a balance column.
    """
    archives = read_files(spark, data_dir, "filing_archives")
    return extract_failures(scan_archives(archives, headers_only=True))


def archive_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delimiters and headers to detect layouts that need a column alias or drop lines."""
    return summarize_member_layouts(read_files(spark, data_dir, "filing_archives"))


def ingest_latest_quarters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 3
) -> DataFrame:
    """Publish expenses per company and quarter from each site's latest archives.

    The archives are fetched into a folder and each member is cleaned separately. The job overwrites
    the consolidated CSV and the error report; a failed file never blocks the others from loading.
    """
    pages = read_table(spark, data_dir, "listing_pages")
    archives = read_files(spark, data_dir, "filing_archives")
    return run_ingest(
        pages, archives, resolve_output_folder(spark, out_dir, "ingest"), count
    )


def backfill_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_bytes: int = LOAD_BYTES,
) -> DataFrame:
    """Append the lines of all archives not yet loaded and return the full manifest.

    The manifest records each archive's status and control totals. The job is idempotent and
    resumable for a given ``out_dir``; an interruption loses at most one batch.
    """
    archives = read_files(spark, data_dir, "filing_archives")
    return run_backfill(
        archives, resolve_output_folder(spark, out_dir, "backfill"), load_bytes
    )


def scan_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all registry files, normalizing column names and parsing dates.

    Blank fields and missing columns are null. Records with too many fields are skipped.
    """
    return read_registry_records(
        land_files(read_files(spark, data_dir, "registry_files"))
    )


def ingest_registry_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest registration for each tax id across all registry files.

    The job overwrites the clean registry CSV. Tax ids are compared verbatim, without validation.
    """
    files = land_files(read_files(spark, data_dir, "registry_files"))
    output_path = (
        f"{resolve_output_folder(spark, out_dir, 'registry')}/{CLEAN_REGISTRY}"
    )
    return write_csv(get_current_companies(parse_registrations(files)), output_path)


def scan_sniffed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all export files as string columns, detecting each file's delimiter and column order."""
    return read_raw_exports(land_files(read_files(spark, data_dir, "export_files")))


def load_mart_export(
    spark: SparkSession,
    data_dir: str,
    number_format: str = "brazilian",
    files_dir: str | None = None,
) -> DataFrame:
    """Load each installation's export as typed mart rows.

    Reads the first ``resultado_despesas*.csv`` in each folder and drops rows without a company
    name. The result is empty if no file matches; an unreadable file fails the job.
    """
    files = read_files(spark, data_dir, "export_files", files_dir)
    return load_exports(files, number_format).drop("has_state_column")


def refresh_mart_from_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and its mart from the published files.

    Runs ingest, enrichment, load and export in order. After an interruption, a call with the same
    ``out_dir`` resumes from the first incomplete stage. If no archive member is readable, the result
    is empty and the published tables are left unchanged.
    """
    return RefreshJob(
        spark,
        read_table(spark, data_dir, "listing_pages"),
        read_files(spark, data_dir, "filing_archives"),
        read_files(spark, data_dir, "registry_files"),
        resolve_output_folder(spark, out_dir, "refresh"),
    ).run()
