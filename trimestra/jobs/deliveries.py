"""Import multiple deliveries in a single run into typed tables keyed by delivery."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from trimestra.datasets import CLEAN_REGISTRY, CONSOLIDATED, MART, STATISTICS
from trimestra.jobs.warehouse import quarantine
from trimestra.operators.companies import placeholder_details
from trimestra.operators.deliveries import get_accepted_rows, validate_records
from trimestra.operators.integrity import broken_keys, require_none
from trimestra.schemas import EXPENSE_KEY, MART_HEADERS, STATISTIC_COLUMNS
from trimestra.session import run_concurrently
from trimestra.sinks.tables import replace_table
from trimestra.sources.deliveries import (
    DATASET_COLUMNS,
    find_dataset_files,
    read_delivery_records,
    summarize_delivery_folders,
)
from trimestra.storage import materialize

_COMPANY_KEY = ["delivery", "registro_ans"]


def import_deliveries(files: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the tables under ``delivered`` from the given files, and return the data mart.

    Folders with a missing dataset are listed in ``incomplete_deliveries``, and invalid records are
    quarantined. Ids with no matching company get a placeholder. The delivered tables are written
    only if all primary and foreign key checks pass.
    """
    spark = files.sparkSession
    datasets = find_dataset_files(files)
    validated = validate_records(
        read_delivery_records(files, datasets, *DATASET_COLUMNS)
    )
    registry, expenses, statistics = (
        get_accepted_rows(validated, name) for name in DATASET_COLUMNS
    )
    foreign_keys = (
        expenses.select(_COMPANY_KEY).union(statistics.select(_COMPANY_KEY)).distinct()
    )
    placeholders = foreign_keys.join(registry, _COMPANY_KEY, "left_anti").withColumns(
        placeholder_details()
    )
    incomplete = summarize_delivery_folders(datasets).filter(size("lacking") > 0)
    companies, *_ = run_concurrently(
        spark,
        partial(materialize, registry.unionByName(placeholders)),
        partial(quarantine, validated.drop("typed"), out_dir, "deliveries"),
        partial(replace_table, incomplete, f"{out_dir}/incomplete_deliveries"),
    )
    require_none(
        {
            "company key": broken_keys(companies, _COMPANY_KEY),
            "expense key": broken_keys(expenses, ["delivery", *EXPENSE_KEY]),
            "statistics key": broken_keys(statistics, _COMPANY_KEY),
            "company of expense or statistics": foreign_keys.join(
                companies, _COMPANY_KEY, "left_anti"
            ),
        }
    )
    metrics = statistics.select(*_COMPANY_KEY, *STATISTIC_COLUMNS)
    mart = expenses.drop("cnpj").join(
        companies.join(metrics, _COMPANY_KEY, "left"), _COMPANY_KEY
    )
    tables = {
        MART: mart.select("delivery", *MART_HEADERS),
        CLEAN_REGISTRY: companies,
        CONSOLIDATED: expenses,
        STATISTICS: statistics,
    }
    delivered_dir = f"{out_dir}/delivered"
    writes = (
        partial(replace_table, df, f"{delivered_dir}/{name}")
        for name, df in tables.items()
    )
    return run_concurrently(spark, *writes)[0]
