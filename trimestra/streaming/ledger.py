"""Incrementally maintain quarterly totals and daily filing counts from streaming ledger lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from trimestra.operators.ledger import (
    parse_company_id,
    quarter_totals,
    with_filed_period,
)
from trimestra.schemas import EXPENSE_KEY
from trimestra.sinks.change_log import ChangeLog
from trimestra.streaming.runner import run_stream

_DAY_KEY = ["filing_day", "trimestre", "ano"]


def maintain_quarter_totals(
    lines: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert the changed totals per company and filed quarter, and return the stored table."""
    totals = quarter_totals(
        lines, count("*").alias("line_count"), F.max("filed_at").alias("last_filed_at")
    )
    table = ChangeLog.like(totals, f"{out_dir}/quarter_totals", EXPENSE_KEY)
    run_stream(totals, table.write, out_dir, every)
    return table.read()


def _aggregate_daily_counts(company_counts: DataFrame) -> DataFrame:
    return company_counts.groupBy(_DAY_KEY).agg(
        expr("sum(count) AS line_count"),
        expr("count_if(registro_ans != 0) AS company_count"),
        expr("sum(if(registro_ans = 0, count, 0)) AS bad_id_lines"),
    )


def maintain_daily_filing_counts(
    lines: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert line and company counts per filing day and filed quarter, and return the stored table.

    Streaming aggregations do not support exact distinct counts, so lines are counted per company
    and day. The daily counts are then recomputed from those for the days each micro-batch affects.
    """
    dated_lines = lines.filter(isnotnull("filed_at")).withColumns(
        {"filing_day": col("filed_at").cast("date"), "registro_ans": parse_company_id()}
    )
    company_day_key = [*_DAY_KEY, "registro_ans"]
    counts = with_filed_period(dated_lines).groupBy(company_day_key).count()
    company_table = ChangeLog.like(counts, f"{out_dir}/daily_filers", company_day_key)
    daily_table = ChangeLog.like(
        _aggregate_daily_counts(counts), f"{out_dir}/daily_arrivals", _DAY_KEY
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        company_table.write(updates, batch_id)
        affected_day_counts = company_table.look_up(
            updates.select(_DAY_KEY), before=batch_id + 1
        )
        daily_table.write(_aggregate_daily_counts(affected_day_counts), batch_id)

    run_stream(counts, write_batch, out_dir, every)
    return daily_table.read()
