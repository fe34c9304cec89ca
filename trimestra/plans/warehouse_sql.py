"""DuckDB reference SQL for the warehouse queries."""

from trimestra.plans.common_sql import (
    CLEAN_REGISTRY,
    HISTORY_MART,
    HISTORY_STATISTICS,
    amount,
    with_placeholders_sql,
    rounded_statistics_sql,
)
from trimestra.plans.enrichment_sql import registry_statistics_sql
from trimestra.plans.ledger_sql import CALENDAR_QUARTER_TOTALS

PRIMARY_KEY_VIOLATIONS = """
SELECT 'staged_expenses' AS table_name, registro_ans, trimestre, ano, count(*) AS row_count,
    registro_ans IS NULL OR trimestre IS NULL OR ano IS NULL AS has_null
FROM staged_expenses GROUP BY registro_ans, trimestre, ano HAVING row_count > 1 OR has_null
UNION ALL
SELECT 'registry_raw', registro_operadora, NULL, NULL, count(*), registro_operadora IS NULL
FROM registry_raw GROUP BY registro_operadora HAVING count(*) > 1 OR registro_operadora IS NULL
"""

FOREIGN_KEY_VIOLATIONS = """
SELECT * FROM quarterly_expenses WHERE registro_ans NOT IN (SELECT registro_ans FROM entities)
"""

_VALIDATED_STAGED = f"""(
    SELECT row_id, cnpj, registro_ans, trimestre,
        CASE WHEN regexp_full_match(s.ano, '[0-9]{{1,9}}') THEN try_cast(s.ano AS INTEGER) END
            AS typed_year,
        {amount("s.valor_despesas")} AS typed_amount,
        CASE
            WHEN registro_ans IS NULL OR trimestre IS NULL OR s.ano IS NULL THEN 'null_key'
            WHEN typed_year IS NULL THEN 'bad_year'
            WHEN length(cnpj) > 20 OR length(trimestre) > 5 THEN 'too_long'
            WHEN s.valor_despesas IS NOT NULL AND typed_amount IS NULL THEN 'bad_amount'
        END AS own_reason
    FROM staged_expenses s)"""

LOAD_TYPED_EXPENSES = f"""
SELECT row_id, cnpj, registro_ans, trimestre, typed_year AS ano, typed_amount AS valor_despesas,
    coalesce(own_reason, CASE WHEN row_number() OVER same_key > 1 THEN 'repeated_key' END)
        AS reject_reason
FROM {_VALIDATED_STAGED}
WINDOW same_key AS (PARTITION BY registro_ans, trimestre, typed_year, own_reason ORDER BY row_id)
"""

LOAD_TYPED_REGISTRY = f"""
SELECT * EXCLUDE (own_reason),
    coalesce(own_reason, CASE WHEN row_number() OVER same_id > 1 THEN 'repeated_key' END)
        AS reject_reason
FROM (
    SELECT *, CASE
        WHEN registro_ans IS NULL THEN 'null_key'
        WHEN length(cnpj) > 20 OR length(uf) > 2 THEN 'too_long'
    END AS own_reason
    FROM {CLEAN_REGISTRY})
WINDOW same_id AS (PARTITION BY registro_ans, own_reason ORDER BY cnpj)
"""

_ACCEPTED_COMPANIES = (
    f"(SELECT * FROM ({LOAD_TYPED_REGISTRY}) WHERE reject_reason IS NULL)"
)

ADD_PLACEHOLDER_ENTITIES = f"""
WITH filers AS (
    SELECT registro_ans FROM quarterly_expenses UNION SELECT registro_ans FROM staged_expenses)
SELECT * FROM {with_placeholders_sql("entities", "filers")}
"""

LOAD_WAREHOUSE = f"""
WITH companies AS {_ACCEPTED_COMPANIES},
expenses AS (SELECT * FROM ({LOAD_TYPED_EXPENSES}) WHERE reject_reason IS NULL),
figures AS ({registry_statistics_sql(rounded_statistics_sql("valor_despesas"))})
SELECT c.* EXCLUDE (is_placeholder), trimestre, ano, valor_despesas,
    total_despesas, media_trimestral, desvio_padrao
FROM expenses e
JOIN {with_placeholders_sql("companies", "expenses")} c ON c.registro_ans = e.registro_ans
LEFT JOIN figures f ON f.registro_ans = c.registro_ans AND f.razao_social = c.razao_social
    AND f.uf = c.uf AND NOT is_placeholder
"""

SELECT_HISTORY_MART = f"SELECT * FROM {HISTORY_MART}"

EXPENSES_WITH_REGISTRY = """
SELECT registro_ans, trimestre, ano, valor_despesas, c.cnpj, razao_social, modalidade, uf
FROM quarterly_expenses JOIN entities c USING (registro_ans)
ORDER BY registro_ans, ano, trimestre
"""

STATS_WITH_REGISTRY = f"""
SELECT registro_ans, razao_social, uf, total_despesas, media_trimestral, desvio_padrao,
    cnpj, modalidade
FROM {HISTORY_STATISTICS} JOIN entities USING (registro_ans)
"""

UPSERT_QUARTERLY_EXPENSES = f"""
WITH incoming AS (
    SELECT registro_ans, trimestre, typed_year AS ano, cnpj, typed_amount, row_id
    FROM {_VALIDATED_STAGED} WHERE own_reason IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY registro_ans, trimestre, typed_year))
SELECT registro_ans, trimestre, ano, coalesce(i.cnpj, s.cnpj) AS cnpj,
    CASE WHEN row_id IS NULL THEN s.valor_despesas ELSE typed_amount END AS valor_despesas,
    CASE
        WHEN s.registro_ans IS NULL THEN 'inserted'
        WHEN row_id IS NULL THEN 'kept'
        WHEN typed_amount IS DISTINCT FROM s.valor_despesas
            OR coalesce(i.cnpj, s.cnpj) IS DISTINCT FROM s.cnpj THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM quarterly_expenses s FULL JOIN incoming i USING (registro_ans, trimestre, ano)
"""

UPSERT_REGISTRY = f"""
WITH incoming AS (SELECT * EXCLUDE (reject_reason) FROM {_ACCEPTED_COMPANIES})
SELECT *, 'kept' AS merge_action FROM entities ANTI JOIN incoming USING (registro_ans)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN entities USING (registro_ans)
UNION ALL SELECT *, 'unchanged' FROM (SELECT * FROM incoming INTERSECT SELECT * FROM entities)
UNION ALL SELECT *, 'updated'
FROM (SELECT * FROM incoming EXCEPT SELECT * FROM entities) SEMI JOIN entities USING (registro_ans)
"""

RELOAD_FILED_QUARTERS = f"""
WITH restated AS ({CALENDAR_QUARTER_TOTALS})
SELECT registro_ans, trimestre, ano, closing_total AS valor_despesas, true AS was_reloaded
FROM restated
UNION ALL
SELECT registro_ans, trimestre, ano, valor_despesas, false
FROM quarterly_expenses ANTI JOIN restated USING (trimestre, ano)
"""

RELOADED_MART_EXPORT = f"""
SELECT registro_ans, nullif(cnpj, '') AS cnpj, razao_social, nullif(modalidade, '') AS modalidade,
       nullif(uf, '') AS uf, nullif(trimestre, '') AS trimestre, ano,
       coalesce(valor_despesas, 0) AS valor_despesas,
       coalesce(try_cast(total_despesas AS DECIMAL(18, 2)), 0) AS total_despesas,
       coalesce(media_trimestral, 0) AS media_trimestral,
       coalesce(desvio_padrao, 0) AS desvio_padrao
FROM ({SELECT_HISTORY_MART})
WHERE razao_social != ''
"""
