"""Resumable end-to-end pipeline: ingest, enrich, load and export."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trimestra import storage
from trimestra.jobs.ingest import report_failures, sum_latest_archives
from trimestra.jobs.warehouse import export_mart, read_mart, run_load
from trimestra.operators.columns import empty_table
from trimestra.operators.enrichment import registry_statistics
from trimestra.operators.ledger import SCANNED_LINES, consolidate_sums
from trimestra.operators.loading import check_consolidated
from trimestra.operators.registry import get_current_companies
from trimestra.schemas import MONEY_SUM_TYPE, AGGREGATED_MART_SCHEMA
from trimestra.session import run_concurrently
from trimestra.sinks.tables import replace_table
from trimestra.sources.archives import any_member_loaded
from trimestra.sources.registry_files import parse_registrations

log = logging.getLogger(__name__)


class NothingLoaded(Exception):
    """Raised when no archive member can be read, for example during a download outage."""


@dataclass(frozen=True)
class RefreshJob:
    """Rebuilds the warehouse in ``out_dir`` from published files.

    Intermediate results are checkpointed under ``stages``. After an interruption, ``run`` resumes
    from the first incomplete stage; after a complete run, it starts from the beginning.
    """

    spark: SparkSession
    pages: DataFrame
    archives: DataFrame
    registry_files: DataFrame
    out_dir: str

    def run(self) -> DataFrame:
        """Run the pending stages and return the resulting data mart.

        If no archive member can be read, the result is empty and nothing is published.
        """
        try:
            self._run_stages()
        except NothingLoaded:
            log.warning(
                "no archive member could be read; %s is left as it was", self.out_dir
            )
            return empty_table(self.spark, AGGREGATED_MART_SCHEMA)
        return read_mart(self.spark, self.out_dir)

    def _run_stages(self) -> None:
        stages = [self.ingest, self.enrich, self.load, self.export]
        finished_flags = [self._path(f"_finished_{stage.__name__}") for stage in stages]
        in_progress_flag = self._path("_in_progress")
        if not storage.is_flag_set(self.spark, in_progress_flag):
            for flag in finished_flags:
                storage.set_flag(self.spark, flag, False)
            storage.set_flag(self.spark, in_progress_flag, True)
        for stage, flag in zip(stages, finished_flags):
            if storage.is_flag_set(self.spark, flag):
                log.info("stage %s is already finished", stage.__name__)
                continue
            log.info("running stage %s", stage.__name__)
            stage()
            storage.set_flag(self.spark, flag, True)
        storage.set_flag(self.spark, in_progress_flag, False)

    def ingest(self) -> None:
        """Consolidate the latest archives, report their failures, and clean the registry."""
        run_concurrently(self.spark, self._ingest_filings, self._ingest_registry)

    def enrich(self) -> None:
        """Compute statistics for each registered company."""
        expenses = self._stored("consolidated")
        registry = self._stored("registry")
        replace_table(
            registry_statistics(expenses, registry, MONEY_SUM_TYPE),
            self._path("statistics"),
        )

    def load(self) -> None:
        """Validate key constraints and overwrite the warehouse tables."""
        expenses = check_consolidated(self._stored("consolidated"))
        run_load(
            self._stored("registry"), expenses, self._stored("statistics"), self.out_dir
        )

    def export(self) -> None:
        """Overwrite the CSV export of the data mart."""
        export_mart(read_mart(self.spark, self.out_dir), self.out_dir)

    def _ingest_filings(self) -> None:
        sums = storage.materialize(sum_latest_archives(self.pages, self.archives))
        consolidated = consolidate_sums(sums, SCANNED_LINES)
        has_loaded, *_ = run_concurrently(
            self.spark,
            partial(any_member_loaded, sums),
            partial(replace_table, consolidated, self._path("consolidated")),
            partial(report_failures, sums, self.out_dir),
        )
        if not has_loaded:
            raise NothingLoaded

    def _ingest_registry(self) -> None:
        registry = get_current_companies(parse_registrations(self.registry_files))
        replace_table(registry, self._path("registry"))

    def _path(self, name: str) -> str:
        return f"{self.out_dir}/stages/{name}"

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))
