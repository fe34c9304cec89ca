"""Ingest job: build the consolidated CSV from directory listings and ZIP archives."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trimestra.datasets import ARCHIVE_FAILURES, CONSOLIDATED
from trimestra.operators.columns import union_batches
from trimestra.operators.ledger import (
    SCANNED_LINES,
    consolidate_sums,
    aggregate_per_file,
)
from trimestra.session import run_concurrently
from trimestra.sinks.tables import replace_table
from trimestra.sinks.text_files import write_csv
from trimestra.sources.archives import (
    any_member_loaded,
    extract_failures,
    scan_archives,
)
from trimestra.sources.files import land_files
from trimestra.sources.listings import get_latest_archives
from trimestra.storage import materialize

log = logging.getLogger(__name__)


def sum_latest_archives(
    pages: DataFrame, archives: DataFrame, count: int = 3, fetch: bool = False
) -> DataFrame:
    """Return per-file line totals and failure records for each site's latest ``count`` archives.

    If ``fetch`` is set, the archives are read from copies in a landing directory. No other archives
    are opened. Archives that are listed but missing from storage are reported as ``not_stored``.
    """
    latest_urls = materialize(
        get_latest_archives(pages, count).selectExpr("archive_url AS url").distinct()
    )
    latest_archives = archives.join(latest_urls, "url", "left_semi")
    latest_archives = land_files(latest_archives) if fetch else latest_archives
    missing = latest_urls.join(
        latest_archives.select("url"), "url", "left_anti"
    ).withColumns(
        {
            "member_no": lit(0),
            "error_kind": lit("not_stored"),
            "detail": lit("a directory page lists the archive, but it is not stored"),
        }
    )
    scanned = scan_archives(latest_archives)
    sums = aggregate_per_file(
        scanned, SCANNED_LINES, "member_name", "error_kind", "detail"
    )
    return union_batches([sums, missing])


def report_failures(sums: DataFrame, out_dir: str) -> None:
    """Overwrite the failure report with the archives and members that could not be loaded."""
    replace_table(extract_failures(sums), f"{out_dir}/{ARCHIVE_FAILURES}")


def run_ingest(
    pages: DataFrame, archives: DataFrame, out_dir: str, count: int = 3
) -> DataFrame:
    """Overwrite the failure report and the consolidated CSV, and return the consolidated rows.

    If no archive member can be read, any existing CSV is left unchanged and the result is empty.
    """
    sums = materialize(sum_latest_archives(pages, archives, count, fetch=True))

    def publish() -> DataFrame:
        consolidated = consolidate_sums(sums, SCANNED_LINES)
        if not any_member_loaded(sums):
            log.warning(
                "no archive member could be read; see %s/%s", out_dir, ARCHIVE_FAILURES
            )
            return consolidated
        return write_csv(consolidated, f"{out_dir}/{CONSOLIDATED}")

    published, _ = run_concurrently(
        sums.sparkSession, publish, partial(report_failures, sums, out_dir)
    )
    return published
