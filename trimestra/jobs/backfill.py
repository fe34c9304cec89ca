"""Backfill the full archive history into a ledger line table, in resumable batches.

Each batch writes its lines to ``lines/load=N`` and then records its archives in
``manifest/load=N``. A batch is committed only once its manifest is complete. The load number of an
interrupted batch is reused, so the next batch overwrites any partial output.
"""

import logging
import math
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, pmod, xxhash64

from trimestra import storage
from trimestra.operators.columns import empty_table
from trimestra.operators.ledger import with_parsed_balances
from trimestra.sinks.tables import replace_table
from trimestra.sources.archives import extract_ledger_lines, scan_archives
from trimestra.sources.files import file_size, land_files

log = logging.getLogger(__name__)

# Target archive bytes per batch, which roughly bounds the work lost to an interruption.
LOAD_BYTES = 16 << 30

MANIFEST = (
    "url string, load_status string, line_count bigint, error_count bigint, kept_lines bigint, "
    "valor_despesas decimal(28,2)"
)


def _count_committed_loads(spark: SparkSession, out_dir: str) -> int:
    manifest_dir = f"{out_dir}/manifest"
    return next(
        n
        for n in count()
        if not storage.is_committed(spark, f"{manifest_dir}/load={n}")
    )


def _list_committed_folders(spark: SparkSession, out_dir: str, table: str) -> list[str]:
    return [
        f"{out_dir}/{table}/load={n}"
        for n in range(_count_committed_loads(spark, out_dir))
    ]


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the manifest: one row per processed archive, with its status and control totals."""
    paths = _list_committed_folders(spark, out_dir, "manifest")
    if not paths:
        return empty_table(spark, MANIFEST)
    return spark.read.schema(MANIFEST).parquet(*paths)


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the raw lines of all processed archives. Raises if no batch has been committed."""
    return extract_ledger_lines(
        spark.read.parquet(*_list_committed_folders(spark, out_dir, "lines"))
    )


def _manifest_rows(archives: DataFrame, scanned: DataFrame) -> DataFrame:
    totals = (
        with_parsed_balances(scanned)
        .withColumn(
            "is_kept", expr("line_no > 0 AND valor_despesas + vl_saldo_inicial > 0")
        )
        .groupBy("url")
        .agg(
            F.count("line_no").alias("line_count"),
            F.count("error_kind").alias("error_count"),
            count_if("is_kept").alias("kept_lines"),
            expr("sum(valor_despesas) FILTER (WHERE is_kept) AS valor_despesas"),
        )
    )
    status_expr = """CASE
        WHEN line_count > 0 THEN if(error_count > 0, 'partial', 'loaded')
        ELSE if(error_count > 0, 'failed', 'empty')
    END AS load_status"""
    archive_totals = archives.select("url").join(totals, "url", "left").fillna(0)
    return archive_totals.selectExpr("url", status_expr, *totals.columns[1:])


def run_backfill(
    archives: DataFrame, out_dir: str, load_bytes: int = LOAD_BYTES
) -> DataFrame:
    """Load the archives that are not yet in the manifest, and return the full manifest.

    Each batch processes about ``load_bytes`` of archives. If the input table holds file contents,
    only the archives in the current batch are copied out of it.
    """
    if load_bytes < 1:
        raise ValueError(f"a load must hold at least one byte, not {load_bytes}")
    spark = archives.sparkSession
    sizes = archives.select("url", file_size(archives).alias("size"))
    pending = storage.materialize(
        sizes.join(read_manifest(spark, out_dir), "url", "left_anti")
    )
    pending_bytes = pending.agg(F.sum(col("size") + 1)).first()[0] or 0
    num_batches = math.ceil(pending_bytes / load_bytes)
    for batch_idx, load_no in zip(
        range(num_batches), count(_count_committed_loads(spark, out_dir))
    ):
        log.info(
            "loading part %d of %d as load %d", batch_idx + 1, num_batches, load_no
        )
        in_batch = pmod(xxhash64("url"), num_batches) == batch_idx
        batch = land_files(
            archives.filter(in_batch).join(pending.filter(in_batch), "url", "left_semi")
        )
        scanned = replace_table(scan_archives(batch), f"{out_dir}/lines/load={load_no}")
        replace_table(
            _manifest_rows(batch, scanned), f"{out_dir}/manifest/load={load_no}"
        )
    return read_manifest(spark, out_dir)
