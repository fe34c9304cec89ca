"""Queries that load, validate, join and upsert the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trimestra.datasets import DELIVERY
from trimestra.jobs import merges, warehouse
from trimestra.operators.columns import union_batches
from trimestra.operators.companies import add_placeholder_companies
from trimestra.operators.enrichment import (
    STATISTICS_KEY,
    company_statistics,
    distinct_expenses,
    registry_statistics,
)
from trimestra.operators.integrity import broken_keys, orphans
from trimestra.operators.loading import check_companies, check_expenses, typed_expenses
from trimestra.operators.mart import mart_from_history, registered_expenses
from trimestra.plans.enrichment import publish_export_bundle
from trimestra.plans.registry import clean_registry
from trimestra.schemas import EXPENSE_KEY, STATISTIC_COLUMNS
from trimestra.sources.tables import read_registrations, read_table, read_warehouse
from trimestra.storage import materialize, resolve_output_folder


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the staged expenses and the raw registry."""
    violations = {
        "staged_expenses": broken_keys(
            read_table(spark, data_dir, "staged_expenses"), EXPENSE_KEY
        ),
        "registry_raw": broken_keys(
            read_registrations(spark, data_dir), ["registro_ans"]
        ),
    }
    return union_batches(
        df.select(lit(table_name).alias("table_name"), "*")
        for table_name, df in violations.items()
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored expenses with no matching row in the company table."""
    expenses = read_table(spark, data_dir, "quarterly_expenses")
    return orphans(expenses, read_table(spark, data_dir, "entities"))


def load_typed_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the staged expenses and return all rows with typed columns and any reject reason.

    Valid rows overwrite the expense table. Rows with a null or duplicate key, a string over its
    length limit, or an unparseable year or amount are quarantined with their raw values.
    """
    validated = check_expenses(read_table(spark, data_dir, "staged_expenses"))
    imported = warehouse.import_expenses(
        validated, resolve_output_folder(spark, out_dir, "load-expenses")
    )
    return typed_expenses(imported, "row_id", "reject_reason").select(
        "row_id", "cnpj", *EXPENSE_KEY, "valor_despesas", "reject_reason"
    )


def load_typed_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import the cleaned registry and return all rows with any reject reason.

    Valid rows overwrite the company table. Rows with a null or duplicate id or a string over its
    length limit are quarantined; values are never truncated.
    """
    validated = check_companies(clean_registry(spark, data_dir))
    return warehouse.import_companies(
        validated, resolve_output_folder(spark, out_dir, "load-registry")
    )


def add_placeholder_entities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the company table with a placeholder row added for each unknown company id.

    This ensures that every stored or staged expense with a non-null id has a matching company.
    """
    expenses, companies = read_warehouse(spark, data_dir)
    staged = read_table(spark, data_dir, "staged_expenses")
    all_companies = add_placeholder_companies(companies, expenses, staged)
    table = warehouse.company_table(
        all_companies, resolve_output_folder(spark, out_dir, "placeholders")
    )
    table.replace(all_companies)
    return table.read()


def load_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the staged expenses and the registry into keyed tables and return the data mart.

    The mart has one row per valid expense. Its statistics come from the enrichment job, so they
    also include expenses that the load rejects.
    """
    staged = read_table(spark, data_dir, "staged_expenses")
    registry = materialize(clean_registry(spark, data_dir))
    statistics = registry_statistics(distinct_expenses(staged), registry)
    out_dir = resolve_output_folder(spark, out_dir, "load")
    return warehouse.run_load(registry, check_expenses(staged), statistics, out_dir)


def load_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the warehouse from CSV and return the data mart.

    ``data_dir`` is a delivery from the enrichment job, or any folder with the same three datasets.
    """
    return warehouse.run_csv_load(
        spark, data_dir, resolve_output_folder(spark, out_dir, "load")
    )


def delivery_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the enrichment job's delivery, load the warehouse from it, and return the data mart.

    The round trip through compressed CSV is lossless: the result matches ``load_warehouse``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "hand-off")
    publish_export_bundle(spark, data_dir, out_dir)
    return load_delivery(spark, f"{out_dir}/{DELIVERY}", out_dir)


def build_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the data mart from the full expense history and export it as CSV.

    The mart has one row per expense. Each company's total, mean and standard deviation are
    denormalized onto all its rows. They are null for placeholders and for companies without a
    name, a state or a non-zero amount.
    """
    expenses, companies = read_warehouse(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "mart")
    mart = warehouse.store_mart(mart_from_history(companies, expenses), out_dir)
    warehouse.export_mart(mart, out_dir)
    return mart


def expenses_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored expenses to companies, adding the tax id, name, category and state."""
    return registered_expenses(*read_warehouse(spark, data_dir))


def stats_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's details and all-time total, quarterly mean and standard deviation."""
    statistics = company_statistics(*read_warehouse(spark, data_dir))
    return statistics.select(*STATISTICS_KEY, *STATISTIC_COLUMNS, "cnpj", "modalidade")


def upsert_quarterly_expenses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staged expenses into a stored copy of the expense table and return the result.

    The last valid staged row for each key is used, and ``merge_action`` marks it as ``inserted``,
    ``updated`` or ``unchanged``. Existing rows with no valid staged match are marked ``kept``.
    """
    return merges.merge_expenses(
        read_table(spark, data_dir, "quarterly_expenses"),
        read_table(spark, data_dir, "staged_expenses"),
        resolve_output_folder(spark, out_dir, "merge-expenses"),
    )


def upsert_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned registry into a stored copy of the company table and return the result.

    Companies no longer in the registry are marked ``kept``; the others are marked ``inserted``,
    ``updated`` or ``unchanged``.
    """
    return merges.merge_companies(
        read_table(spark, data_dir, "entities"),
        clean_registry(spark, data_dir),
        resolve_output_folder(spark, out_dir, "merge-registry"),
    )


def reload_filed_quarters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the ledger's quarters in a stored copy of the expense table and return the result.

    Each restated quarter is fully overwritten, so companies that did not refile are removed from it.
    """
    reloaded = merges.reload_quarters(
        read_table(spark, data_dir, "quarterly_expenses"),
        read_table(spark, data_dir, "ledger_lines"),
        resolve_output_folder(spark, out_dir, "reload"),
    )
    return reloaded.drop("cnpj")
