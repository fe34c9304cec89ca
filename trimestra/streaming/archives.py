"""Incrementally maintain expense totals as archives and their corrections are published."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from trimestra.datasets import ARCHIVE_FAILURES
from trimestra.functions.urls import dir_name
from trimestra.operators.ledger import with_parsed_balances, with_filed_period
from trimestra.schemas import EXPENSE_KEY, MONEY_SUM_TYPE
from trimestra.session import run_concurrently
from trimestra.sinks.change_log import ChangeLog, filter_matching_rows
from trimestra.sinks.tables import replace_table
from trimestra.sources.archives import FAILURE_COLUMNS, extract_failures, scan_archives
from trimestra.storage import materialized
from trimestra.streaming.runner import run_stream

_FILING_KEY = ["folder", "trimestre", "ano"]
_ACTIVE_ARCHIVES_SCHEMA = (
    "folder string, trimestre string, ano string, published_at timestamp_ntz, url string, "
    "arrived_in bigint"
)
_TOTALS_SCHEMA = (
    f"registro_ans bigint, trimestre string, ano string, valor_despesas {MONEY_SUM_TYPE}, "
    "line_count bigint"
)


def _aggregate_members(archives: DataFrame) -> DataFrame:
    """Decode archives and sum expenses per archive member and company, preserving failure rows."""
    scanned = scan_archives(archives)
    has_positive_balance = col("valor_despesas") + col("vl_saldo_inicial") > 0
    return (
        with_parsed_balances(
            scanned.filter("line_no IS NOT NULL OR error_kind IS NOT NULL")
        )
        .groupBy(*FAILURE_COLUMNS, "published_at", "registro_ans")
        .agg(
            F.sum("valor_despesas").alias("valor_despesas"),
            count_if(has_positive_balance).alias("line_count"),
        )
    )


def _find_archive_replacements(
    loaded: DataFrame, active_archives: ChangeLog, batch_id: int
) -> DataFrame:
    """Return newly active archives, each with the version it supersedes, if any, in ``replaces``."""
    incoming = loaded.withColumns(
        {"folder": dir_name(col("url")), "arrived_in": lit(batch_id).cast("bigint")}
    ).select(active_archives.schema.names)
    archive_version = struct("published_at", "url", "arrived_in")
    return (
        incoming.union(
            active_archives.look_up(incoming.select(_FILING_KEY), before=batch_id)
        )
        .groupBy(_FILING_KEY)
        .agg(
            F.max(archive_version).alias("newest"),
            F.max(when(col("arrived_in") < batch_id, archive_version)).alias(
                "replaces"
            ),
        )
        .filter(col("newest.arrived_in") == batch_id)
        .select(*_FILING_KEY, "newest.*", "replaces")
    )


def _compute_updated_totals(
    replacements: DataFrame, contributions_dir: str, totals: ChangeLog, batch_id: int
) -> DataFrame:
    """Return the affected totals after adding new archives and subtracting superseded ones."""
    superseded = replacements.filter(isnotnull("replaces")).select("replaces.*")
    batch_ids = [
        batch_id,
        *(n for (n,) in superseded.select("arrived_in").distinct().collect()),
    ]
    signs = replacements.selectExpr("url", "1 AS sign").union(
        superseded.selectExpr("url", "-1")
    )
    reader = replacements.sparkSession.read.schema(f"url string, {_TOTALS_SCHEMA}")
    contributions = reader.parquet(
        *(f"{contributions_dir}/batch={n}" for n in batch_ids)
    )
    measures = ["valor_despesas", "line_count"]
    deltas = (
        filter_matching_rows(contributions, signs.select("url"))
        .join(signs, "url")
        .select(
            *EXPENSE_KEY, *((col("sign") * col(name)).alias(name) for name in measures)
        )
    )
    previous = totals.look_up(deltas.select(EXPENSE_KEY), before=batch_id)
    return (
        deltas.union(previous)
        .groupBy(EXPENSE_KEY)
        .agg(*(F.sum(m).alias(m) for m in measures))
    )


def maintain_archive_totals(
    archives: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain totals per company and quarter over active archives, and return the stored table.

    Each archive is decoded once, and its per-company contributions are stored partitioned by batch.
    Each micro-batch updates only the totals affected by its archives or by those they supersede.
    """
    spark = archives.sparkSession
    contributions_dir = f"{out_dir}/contributions"
    active_archives = ChangeLog(
        spark,
        f"{out_dir}/in_force",
        StructType.fromDDL(_ACTIVE_ARCHIVES_SCHEMA),
        _FILING_KEY,
    )
    totals = ChangeLog(
        spark, f"{out_dir}/totals", StructType.fromDDL(_TOTALS_SCHEMA), EXPENSE_KEY
    )

    def write_batch(member_totals: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        loaded = with_filed_period(member_totals.filter(isnull("error_kind")), "url")
        contributions = loaded.filter("line_count > 0").select(
            "url", *totals.schema.names
        )
        run_concurrently(
            spark,
            partial(
                replace_table,
                contributions.sortWithinPartitions("url"),
                f"{contributions_dir}/{partition}",
            ),
            partial(
                replace_table,
                extract_failures(member_totals),
                f"{out_dir}/{ARCHIVE_FAILURES}/{partition}",
            ),
        )
        with materialized(
            spark, _find_archive_replacements(loaded, active_archives, batch_id)
        ) as replacements:
            updated_totals = _compute_updated_totals(
                replacements, contributions_dir, totals, batch_id
            )
            run_concurrently(
                spark,
                partial(totals.write, updated_totals, batch_id),
                partial(active_archives.write, replacements, batch_id),
            )

    run_stream(archives, write_batch, out_dir, every, condense=_aggregate_members)
    return totals.read().filter(col("line_count") > 0)
