"""Table schemas, key columns and monetary types.

Column names follow the Portuguese source filings: ``registro_ans`` is the company id, ``cnpj``
its tax id, ``razao_social`` its legal name, ``modalidade`` its category and ``uf`` its state;
``trimestre`` and ``ano`` are quarter and year, and ``valor_despesas`` is the expense amount.
"""

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
MONEY_GRAND_TOTAL_TYPE = "decimal(38,2)"

COMPANY_DETAIL_COLUMNS = ["cnpj", "razao_social", "modalidade", "uf"]
COMPANY_COLUMNS = ["registro_ans", *COMPANY_DETAIL_COLUMNS]
EXPENSE_KEY = ["registro_ans", "trimestre", "ano"]
EXPENSE_SORT_COLUMNS = ["registro_ans", "ano", "trimestre"]
STATISTIC_COLUMNS = ["total_despesas", "media_trimestral", "desvio_padrao"]
AMOUNT_COLUMNS = ["valor_despesas", *STATISTIC_COLUMNS]

# Partition column of the stored tables.
PARTITION_COLUMN = "part"

COMPANIES_SCHEMA = "registro_ans bigint, cnpj string, razao_social string, modalidade string, uf string"

# Schema of the stored expense table. Amounts have enough precision for any sum of ledger lines.
STORED_EXPENSES_SCHEMA = f"registro_ans bigint, trimestre string, ano int, cnpj string, valor_despesas {MONEY_SUM_TYPE}"

# Year and amounts are strings because the staging file may have been edited or appended to.
STAGING_SCHEMA = (
    "cnpj string, registro_ans bigint, razao_social string, trimestre string, ano string, "
    "valor_despesas string, vl_saldo_inicial string"
)

COMPANY_STATISTICS_SCHEMA = (
    f"registro_ans bigint, razao_social string, uf string, total_despesas {MONEY_SUM_TYPE}, "
    f"media_trimestral {MONEY_TYPE}, desvio_padrao {MONEY_TYPE}"
)

# Schema of the data mart when its amounts are aggregated from ledger lines.
AGGREGATED_MART_SCHEMA = (
    f"{COMPANIES_SCHEMA}, trimestre string, ano int, valor_despesas {MONEY_SUM_TYPE}, "
    f"total_despesas {MONEY_SUM_TYPE}, media_trimestral {MONEY_SUM_TYPE}, desvio_padrao {MONEY_SUM_TYPE}"
)

# Maps each data mart column to its header in imported and exported CSV files.
MART_HEADERS = {
    "registro_ans": "RegistroANS",
    "cnpj": "CNPJ",
    "razao_social": "RazaoSocial",
    "modalidade": "Modalidade",
    "uf": "UF",
    "trimestre": "Trimestre",
    "ano": "Ano",
    "valor_despesas": "ValorDespesas",
    "total_despesas": "TotalDespesas",
    "media_trimestral": "MediaTrimestral",
    "desvio_padrao": "DesvioPadrao",
}

INPUT_TABLE_SCHEMAS = {
    "ledger_lines": (
        "line_id bigint, archive_url string, member_name string, filed_at timestamp_ntz, "
        "reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
        "vl_saldo_final string, cnpj string, razao_social string, dt_registro string, "
        "trimestre string, ano string"
    ),
    "registry_raw": (
        "registro_operadora bigint, cnpj string, razao_social string, modalidade string, "
        "uf string, data_registro_ans string"
    ),
    "staged_expenses": f"row_id bigint, {STAGING_SCHEMA}",
    "entities": COMPANIES_SCHEMA,
    "quarterly_expenses": (
        f"registro_ans bigint, trimestre string, ano int, cnpj string, valor_despesas {MONEY_TYPE}"
    ),
    "listing_pages": "url string, site_url string, html string",
    "filing_archives": "url string, published_at timestamp_ntz, content binary",
    "registry_files": "url string, content binary",
    "export_files": "file_path string, content binary",
    "delivery_files": "file_path string, content binary",
    "lookup_requests": (
        "request_id bigint, requested_at timestamp_ntz, route string, registro_ans bigint"
    ),
    "saved_searches": "search_id bigint, q string, page int, page_size int",
}
