"""DuckDB reference SQL for the streaming output tables after all input has been processed."""

from trimestra.plans.common_sql import (
    DETAILED_EXPENSES,
    DISTINCT_STAGED,
    NONZERO_BALANCE_LINES,
    LATEST_REGISTRATIONS,
    PARSED_LINES,
    to_double_sql,
)

STREAM_CONSOLIDATE_LEDGER = f"""
SELECT registro_ans, filed_quarter AS trimestre, filed_year AS ano, sum(closing) AS valor_despesas,
    sum(opening) AS vl_saldo_inicial, count(*) AS line_count, max(filed_at) AS last_filed_at
FROM {NONZERO_BALANCE_LINES} GROUP BY 1, 2, 3
"""

STREAM_FILING_ARRIVALS = f"""
SELECT CAST(filed_at AS DATE) AS filing_day, filed_quarter AS trimestre, filed_year AS ano,
    count(*) AS line_count, count(DISTINCT nullif(registro_ans, 0)) AS company_count,
    count(*) FILTER (registro_ans = 0) AS bad_id_lines
FROM {PARSED_LINES} WHERE filed_at IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_REGISTRY_LATEST = f"""
SELECT cnpj, registro_ans, razao_social, modalidade, uf, registered_on AS data_registro_ans,
    rows_seen
FROM {LATEST_REGISTRATIONS}
"""

STREAM_STATE_TOTALS = f"""
SELECT uf, count(*) AS row_count,
    count(DISTINCT registro_ans) FILTER (valor_despesas IS NOT NULL) AS company_count,
    sum(valor_despesas) AS total_despesas_uf,
    {to_double_sql("total_despesas_uf * 100")} / (company_count * 100) AS media_despesas_por_operadora
FROM {DETAILED_EXPENSES} GROUP BY uf
"""

STREAM_DEDUP_STAGED = f"""
SELECT s.*, e.registro_ans IS NOT NULL AS is_registered, razao_social, uf
FROM {DISTINCT_STAGED} s LEFT JOIN entities e ON e.registro_ans = s.registro_ans
"""
