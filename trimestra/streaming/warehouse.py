"""Incrementally maintain the registry, per-state totals and expense feed from streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, pmod

from trimestra import storage
from trimestra.functions.measures import unrounded_share
from trimestra.operators.columns import empty_table, union_batches
from trimestra.operators.companies import with_company_details
from trimestra.operators.enrichment import DUPLICATE_KEY, with_typed_amount
from trimestra.operators.registry import get_latest_registrations
from trimestra.schemas import MONEY_GRAND_TOTAL_TYPE
from trimestra.sinks.change_log import ChangeLog
from trimestra.sinks.tables import replace_table
from trimestra.streaming.runner import run_stream

_DEDUP_SALT_BUCKETS = 1024


def maintain_registry(
    registrations: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each tax ID's latest registration and ``rows_seen``, and return the stored table."""
    latest = get_latest_registrations(registrations, rows_seen=count("*"))
    latest = latest.select("cnpj", *latest.drop("cnpj").columns)
    table = ChangeLog.like(latest, f"{out_dir}/clean_registry", ["cnpj"])
    run_stream(latest, table.write, out_dir, every)
    return table.read()


def maintain_state_totals(
    expenses: DataFrame, companies: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each state's total and mean per company, and return the stored table.

    Streaming aggregations do not support exact distinct counts, so each company's first non-null
    amount also emits one marker row, and the markers are counted.
    """
    amounts = expenses.selectExpr(
        "registro_ans", "valor_despesas", "false AS is_marker"
    )
    company_ids = (
        expenses.filter(isnotnull("valor_despesas"))
        .select("registro_ans")
        .dropDuplicates()
    )
    events = union_batches([amounts, company_ids.withColumn("is_marker", lit(True))])
    total = F.sum("valor_despesas")
    company_count = count_if("is_marker")
    state_totals = (
        with_company_details(events, companies.select("registro_ans", "uf"))
        .groupBy("uf")
        .agg(
            count_if(~col("is_marker")).alias("row_count"),
            company_count.alias("company_count"),
            total.cast(MONEY_GRAND_TOTAL_TYPE).alias("total_despesas_uf"),
            unrounded_share(total, company_count).alias("media_despesas_por_operadora"),
        )
    )
    table = ChangeLog.like(state_totals, f"{out_dir}/state_totals", ["uf"])
    run_stream(state_totals, table.write, out_dir, every)
    return table.read()


def _deduplicate_expenses(staged: DataFrame) -> DataFrame:
    """Deduplicate a stream of expenses, emitting each in the micro-batch where it first appears.

    Rows are first deduplicated within salt buckets, so a hot key does not overload a single task.
    """
    salt = pmod(F.hash("row_id"), _DEDUP_SALT_BUCKETS).alias("piece")
    salted = with_typed_amount(staged).select(*DUPLICATE_KEY, salt).dropDuplicates()
    return salted.drop("piece").dropDuplicates()


def _join_company_details(expenses: DataFrame, companies: DataFrame) -> DataFrame:
    details = companies.selectExpr(
        "registro_ans", "true AS is_registered", "razao_social", "uf"
    )
    return expenses.join(details, "registro_ans", "left").fillna(
        {"is_registered": False}
    )


def maintain_expense_feed(
    staged: DataFrame, companies: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Append deduplicated expenses with company name and state, and return the stored table."""
    spark = staged.sparkSession
    feed_dir = f"{out_dir}/expense_feed"
    expenses = _deduplicate_expenses(staged)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_table(
            _join_company_details(batch_df, companies), f"{feed_dir}/batch={batch_id}"
        )

    run_stream(expenses, write_batch, out_dir, every)
    schema = _join_company_details(expenses, companies).schema
    if not storage.exists(spark, feed_dir):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(feed_dir).drop("batch")
