"""Names of the datasets that jobs write to their output directory."""

# Downstream consumers of the published files depend on these names.
CONSOLIDATED = "consolidado_despesas"
CLEAN_REGISTRY = "tabela_cadastro_operadoras_limpo"
STATISTICS = "despesas_agregadas"
MART = "resultado_despesas"

ARCHIVE_FAILURES = "archive_failures"
DELIVERY = "delivery"
QUARANTINE = "quarantine"

# Warehouse tables follow the input table naming, so the warehouse can be queried as a data_dir.
COMPANY_TABLE = "entities.parquet"
EXPENSE_TABLE = "quarterly_expenses.parquet"
STATISTICS_TABLE = "company_statistics.parquet"
MART_TABLE = f"{MART}.parquet"
