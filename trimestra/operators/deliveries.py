"""Validate delivered records and track changes to amounts and companies across deliveries.

Each delivery is stored under ``<installation>/<run>``, and runs are ordered lexicographically.
The windows here cannot skew: each partition has at most one row per run of a single installation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from trimestra.datasets import CONSOLIDATED
from trimestra.functions.numbers import parse_amount, parse_digits
from trimestra.functions.urls import base_name, dir_name
from trimestra.operators.loading import accepted, too_long
from trimestra.operators.skew import (
    build_salted_aggregates,
    join_salted_aggregates,
    null_safe_lookup_join,
    salt_by_position,
)
from trimestra.schemas import AMOUNT_COLUMNS, COMPANY_DETAIL_COLUMNS, EXPENSE_KEY
from trimestra.sources.deliveries import DATASET_COLUMNS
from trimestra.storage import materialize


def validate_records(records: DataFrame) -> DataFrame:
    """Materialize ``read_delivery_records`` output with ``typed`` numbers and a ``reject_reason``.

    If valid records share a key within a delivery's dataset, only the first is accepted.
    """
    typed_struct = struct(
        parse_digits(col("registro_ans"), 18, "bigint").alias("registro_ans"),
        parse_digits(col("ano"), 9, "int").alias("ano"),
        *(parse_amount(col(column)).alias(column) for column in AMOUNT_COLUMNS),
    )

    def parse_failed(*columns: str) -> str:
        return " OR ".join(f"({c} IS NOT NULL AND typed.{c} IS NULL)" for c in columns)

    row_reason_sql = f"""CASE
        WHEN is_over_long THEN 'too_many_fields'
        WHEN registro_ans IS NULL THEN 'null_key'
        WHEN dataset = '{CONSOLIDATED}' AND (trimestre IS NULL OR ano IS NULL) THEN 'null_key'
        WHEN {parse_failed("registro_ans")} THEN 'bad_id'
        WHEN {parse_failed("ano")} THEN 'bad_year'
        WHEN {too_long("cnpj", "trimestre", "uf")} THEN 'too_long'
        WHEN {parse_failed(*AMOUNT_COLUMNS)} THEN 'bad_amount'
    END"""
    validated_df = records.withColumn("typed", typed_struct).withColumn(
        "reject_reason", expr(row_reason_sql)
    )
    key = struct("delivery", "dataset", "typed.registro_ans", "trimestre", "typed.ano")
    keyed_df = materialize(validated_df.drop("is_over_long")).withColumn("key", key)

    position = struct("file_path", "record_no")
    salt = salt_by_position("record_no")
    first_position_agg = {"first_place": when(count("*") > 1, F.min(position))}
    duplicate_keys = materialize(
        build_salted_aggregates(accepted(keyed_df), ["key"], salt, first_position_agg)
    )
    reject_reason = coalesce(
        "reject_reason", when(position > col("first_place"), "repeated_key")
    )
    joined_df = join_salted_aggregates(keyed_df, duplicate_keys, ["key"], salt)
    return joined_df.withColumn("reject_reason", reject_reason).drop(
        "key", "first_place"
    )


def get_accepted_rows(validated_df: DataFrame, dataset: str) -> DataFrame:
    """Return ``delivery`` and the typed columns for one dataset's accepted records."""
    typed_fields = validated_df.schema["typed"].dataType.names
    columns = (
        f"typed.{name}" if name in typed_fields else name
        for name in DATASET_COLUMNS[dataset]
    )
    return (
        accepted(validated_df)
        .filter(col("dataset") == dataset)
        .select("delivery", *columns)
    )


def _with_run_metadata(df: DataFrame) -> DataFrame:
    delivery = col("delivery")
    return df.withColumns(
        {"installation": dir_name(delivery), "run": base_name(delivery)}
    )


def restatements(expenses: DataFrame) -> DataFrame:
    """Return the first amount, last amount and restatement count per installation and expense.

    An expense is withdrawn if it is missing from a later run that has other rows for its quarter.
    """
    df = _with_run_metadata(expenses)
    amount = col("valor_despesas")
    key = ["installation", *EXPENSE_KEY]
    quarter_key = ["installation", "trimestre", "ano"]
    run_window = Window.partitionBy(key).orderBy("run")
    amount_changed = ~amount.eqNullSafe(lag(amount).over(run_window))
    histories = (
        df.withColumn(
            "is_restated", amount_changed & (row_number().over(run_window) > 1)
        )
        .groupBy(key)
        .agg(
            F.min("run").alias("first_run"),
            F.max("run").alias("last_run"),
            min_by(amount, "run").alias("first_amount"),
            max_by(amount, "run").alias("last_amount"),
            count_if("is_restated").alias("restatement_count"),
        )
    )
    latest_runs = df.groupBy(quarter_key).agg(F.max("run").alias("last_delivered"))
    return null_safe_lookup_join(
        histories, latest_runs, quarter_key, "inner"
    ).selectExpr(*histories.columns, "last_delivered > last_run AS is_withdrawn")


def build_company_scd2(companies: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per span of consecutive runs with the same company details.

    ``valid_to`` is the first run after the span, and ``end_reason`` says whether the company was
    ``changed`` or ``removed`` in that run. Both are null for a version still in the latest run.
    """
    next_run = lead("run").over(Window.partitionBy("installation").orderBy("run"))
    runs = materialize(_with_run_metadata(deliveries).withColumn("valid_to", next_run))
    key = ["installation", "registro_ans"]
    details = struct(*COMPANY_DETAIL_COLUMNS)
    run_window = Window.partitionBy(key).orderBy("run")
    is_retained = lead("run").over(run_window).eqNullSafe(col("valid_to"))
    is_unchanged = lead(details).over(run_window) == details
    version = count("end_reason").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        companies.join(runs, "delivery")
        .withColumn(
            "end_reason", when(~is_retained, "removed").when(~is_unchanged, "changed")
        )
        .withColumn("version", version)
        .groupBy(*key, "version", *COMPANY_DETAIL_COLUMNS)
        .agg(
            F.min("run").alias("valid_from"),
            max_by("valid_to", "run").alias("valid_to"),
            F.max("end_reason").alias("end_reason"),
        )
        .select(*key, "valid_from", "valid_to", *COMPANY_DETAIL_COLUMNS, "end_reason")
    )
