"""In-place table updates: upserting corrections and reloading restated quarters.

Each job updates the table in its output directory, initializing it from the input table if it does
not exist. To update an existing warehouse, pass it as both the data and the output directory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, struct, when

from trimestra.jobs.warehouse import company_table, expense_table, quarantine
from trimestra.operators.columns import conform_to_schema, deduplicate_by_key
from trimestra.operators.history import filter_calendar_quarters
from trimestra.operators.ledger import quarter_totals
from trimestra.operators.loading import (
    accepted,
    check_companies,
    check_expense_values,
    typed_expenses,
)
from trimestra.schemas import EXPENSE_KEY, MONEY_TYPE
from trimestra.session import run_concurrently
from trimestra.sinks.tables import PartitionedTable
from trimestra.storage import materialize


def _upsert(
    table: PartitionedTable,
    updates: DataFrame,
    keys: list[str],
    sticky: Sequence[str] = (),
) -> DataFrame:
    """Upsert one row per key, and return the full table with each row's ``merge_action``.

    Incoming values overwrite existing ones, even when null. In the ``sticky`` columns, an incoming
    null keeps the existing value.
    """
    table.recover()
    values = struct(*(name for name in table.schema.names if name not in keys))
    existing = table.read(table.partitions_of(updates)).select(
        *keys, values.alias("stored")
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(values == col("stored"), "unchanged")
        .otherwise("updated")
    )
    merged = materialize(
        conform_to_schema(updates, table.schema)
        .join(existing, keys, "left")
        .withColumns({name: coalesce(name, f"stored.{name}") for name in sticky})
        .select(*table.schema.names, action.alias("merge_action"))
    )
    table.upsert(
        merged.filter(col("merge_action") != "unchanged").drop("merge_action"), keys
    )
    actions = merged.select(*keys, "merge_action")
    return table.read().join(actions, keys, "left").fillna({"merge_action": "kept"})


def merge_expenses(expenses: DataFrame, staged: DataFrame, out_dir: str) -> DataFrame:
    """Upsert the last valid staged row per key into the expense table; quarantine invalid rows."""
    table = expense_table(staged.sparkSession, out_dir)
    validated = check_expense_values(staged)
    valid_rows = typed_expenses(accepted(validated), "row_id")
    updates, *_ = run_concurrently(
        staged.sparkSession,
        lambda: materialize(
            deduplicate_by_key(valid_rows, EXPENSE_KEY, bitwise_not("row_id"))
        ),
        lambda: table.create_if_missing(expenses),
        lambda: quarantine(validated, out_dir, "expenses"),
    )
    merged = _upsert(table, updates, EXPENSE_KEY, sticky=["cnpj"])
    return merged.withColumn("valor_despesas", col("valor_despesas").cast(MONEY_TYPE))


def merge_companies(
    companies: DataFrame, registry: DataFrame, out_dir: str
) -> DataFrame:
    """Upsert a cleaned registry into the company table, with no deletes; quarantine invalid rows."""
    table = company_table(companies, out_dir)
    validated, _ = run_concurrently(
        registry.sparkSession,
        lambda: materialize(check_companies(registry)),
        lambda: table.create_if_missing(companies),
    )
    quarantine(validated, out_dir, "companies")
    return _upsert(table, accepted(validated), ["registro_ans"])


def reload_quarters(expenses: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the partition of each quarter in the ledger, leaving other partitions untouched.

    Returns the full table with a ``was_reloaded`` column.
    """
    table = expense_table(lines.sparkSession, out_dir)
    restated, _ = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            conform_to_schema(
                filter_calendar_quarters(quarter_totals(lines)), table.schema
            )
        ),
        lambda: table.create_if_missing(expenses),
    )
    table.recover()
    table.replace_partitions(restated)
    was_reloaded = table.partition.isin(table.partitions_of(restated))
    return table.read().withColumn("was_reloaded", was_reloaded)
