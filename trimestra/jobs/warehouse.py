"""Warehouse load job: build the typed, keyed tables, placeholder companies and the data mart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    monotonically_increasing_id,
    translate,
)
from pyspark.sql.types import StructType

from trimestra.datasets import (
    CLEAN_REGISTRY,
    COMPANY_TABLE,
    CONSOLIDATED,
    EXPENSE_TABLE,
    MART,
    MART_TABLE,
    QUARANTINE,
    STATISTICS,
    STATISTICS_TABLE,
)
from trimestra.operators.companies import add_placeholder_companies
from trimestra.operators.integrity import broken_keys, orphans, require_none
from trimestra.operators.loading import (
    accepted,
    check_companies,
    check_expenses,
    check_statistics,
    rejected,
    typed_expenses,
)
from trimestra.operators.mart import assemble_mart
from trimestra.operators.ordering import add_row_numbers
from trimestra.schemas import (
    AMOUNT_COLUMNS,
    COMPANIES_SCHEMA,
    COMPANY_STATISTICS_SCHEMA,
    EXPENSE_KEY,
    STAGING_SCHEMA,
    EXPENSE_SORT_COLUMNS,
    MART_HEADERS,
    STORED_EXPENSES_SCHEMA,
)
from trimestra.session import run_concurrently
from trimestra.sinks.delivery import dataset_path
from trimestra.sinks.tables import (
    PartitionedTable,
    partition_by_hash,
    partition_by_period,
    replace_table,
)
from trimestra.sinks.text_files import write_named_csv
from trimestra.sources.csv_tables import import_csv
from trimestra.storage import materialize


def expense_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the expense table, partitioned by quarter."""
    path = f"{out_dir}/{EXPENSE_TABLE}"
    return PartitionedTable(
        spark, path, StructType.fromDDL(STORED_EXPENSES_SCHEMA), partition_by_period()
    )


def company_table(template: DataFrame, out_dir: str) -> PartitionedTable:
    """Return the company table, using the schema of ``template``."""
    return PartitionedTable.like(
        template, f"{out_dir}/{COMPANY_TABLE}", partition_by_hash("registro_ans")
    )


def quarantine(checked: DataFrame, out_dir: str, name: str) -> None:
    """Overwrite ``quarantine/<name>`` with the rejected rows and their rejection reasons."""
    replace_table(rejected(checked), f"{out_dir}/{QUARANTINE}/{name}")


def import_expenses(checked: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the expense table with valid rows, quarantine the rest and return all rows."""
    checked = materialize(checked)
    valid_rows = typed_expenses(accepted(checked))
    run_concurrently(
        checked.sparkSession,
        partial(expense_table(checked.sparkSession, out_dir).replace, valid_rows),
        partial(quarantine, checked, out_dir, "expenses"),
    )
    return checked


def import_companies(checked: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the company table with valid rows, quarantine the rest and return all rows."""
    checked = materialize(checked)
    valid_rows = accepted(checked)
    run_concurrently(
        checked.sparkSession,
        partial(company_table(valid_rows, out_dir).replace, valid_rows),
        partial(quarantine, checked, out_dir, "companies"),
    )
    return checked


def store_mart(mart: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the data mart. Files are sorted by id so that lookups skip most row groups."""
    return replace_table(
        mart.sortWithinPartitions(EXPENSE_SORT_COLUMNS), f"{out_dir}/{MART_TABLE}"
    )


def read_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data mart that ``store_mart`` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/{MART_TABLE}")


def export_mart(mart: DataFrame, out_dir: str) -> None:
    """Overwrite the CSV export of the data mart, ordered by id, year and quarter.

    The export uses the file names, headers and decimal commas the serving layer's loader expects.
    """
    formatted_amounts = {
        c: translate(col(c).cast("string"), ".", ",") for c in AMOUNT_COLUMNS
    }
    rows = (
        mart.orderBy(EXPENSE_SORT_COLUMNS)
        .withColumns(formatted_amounts)
        .withColumnsRenamed(MART_HEADERS)
    )
    write_named_csv(rows, f"{out_dir}/{MART}", f"{MART}.csv")


def _validate_keys(
    companies: DataFrame, expenses: DataFrame, statistics: DataFrame
) -> None:
    require_none(
        {
            "company key": broken_keys(companies, ["registro_ans"]),
            "expense key": broken_keys(expenses, EXPENSE_KEY),
            "statistics key": broken_keys(statistics, ["registro_ans"]),
            "company of expense": orphans(
                expenses.select("registro_ans").distinct(), companies
            ),
            "company of statistics": orphans(
                statistics.select("registro_ans"), companies
            ),
        }
    )


def run_load(
    registry: DataFrame,
    checked_expenses: DataFrame,
    statistics: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Overwrite the company, expense, statistics and data mart tables, and return the data mart.

    The registry is validated first because the other tables reference it. Invalid rows are
    quarantined, and companies with expenses but no registry entry get placeholders. The warehouse
    tables are written only if all primary and foreign key checks pass.
    """
    spark = registry.sparkSession
    checked_companies = materialize(check_companies(registry))
    valid_companies = accepted(checked_companies)
    checked_expenses, checked_statistics, _ = run_concurrently(
        spark,
        partial(materialize, checked_expenses),
        partial(materialize, check_statistics(statistics, valid_companies)),
        partial(quarantine, checked_companies, out_dir, "companies"),
    )
    expenses = typed_expenses(accepted(checked_expenses))
    statistics = accepted(checked_statistics)
    companies, *_ = run_concurrently(
        spark,
        partial(
            materialize,
            add_placeholder_companies(valid_companies, expenses).drop("is_placeholder"),
        ),
        partial(quarantine, checked_expenses, out_dir, "expenses"),
        partial(quarantine, checked_statistics, out_dir, "statistics"),
    )
    _validate_keys(companies, expenses, statistics)
    mart, *_ = run_concurrently(
        spark,
        partial(store_mart, assemble_mart(companies, expenses, statistics), out_dir),
        partial(company_table(companies, out_dir).replace, companies),
        partial(expense_table(spark, out_dir).replace, expenses),
        partial(replace_table, statistics, f"{out_dir}/{STATISTICS_TABLE}"),
    )
    return mart


def run_csv_load(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Call ``run_load`` on the enrichment job's three CSV datasets, matching columns by name."""
    schemas = {
        CLEAN_REGISTRY: COMPANIES_SCHEMA,
        CONSOLIDATED: STAGING_SCHEMA,
        STATISTICS: COMPANY_STATISTICS_SCHEMA,
    }
    registry, consolidated, statistics = (
        import_csv(spark, [dataset_path(spark, folder, name)], schema)
        for name, schema in schemas.items()
    )
    order_cols = {"file": input_file_name(), "record": monotonically_increasing_id()}
    numbered, _ = add_row_numbers(
        consolidated.withColumns(order_cols), list(order_cols)
    )
    staged = numbered.drop(*order_cols).withColumnRenamed("row_no", "row_id")
    return run_load(registry, check_expenses(staged), statistics, out_dir)
