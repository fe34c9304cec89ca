"""DuckDB SQL equivalents of the enrichment queries over the staged consolidated expenses."""

from trimestra.plans.common_sql import (
    CLEAN_REGISTRY,
    DISTINCT_STAGED,
    amount,
    stddev_sql,
    mean,
)

_AMOUNT = f"coalesce({amount('s.valor_despesas')}, 0)"


def registry_statistics_sql(agg_exprs: str) -> str:
    """Return a query that computes ``agg_exprs`` per registered company.

    Only companies with a name, a state and at least one non-zero amount are included.
    """
    return f"""
        SELECT registro_ans, razao_social, uf, {agg_exprs}
        FROM (SELECT DISTINCT registro_ans, razao_social, uf FROM {CLEAN_REGISTRY})
        JOIN {DISTINCT_STAGED} USING (registro_ans)
        WHERE razao_social IS NOT NULL AND uf IS NOT NULL
        GROUP BY registro_ans, razao_social, uf HAVING bool_or(valor_despesas <> 0)"""


ENRICH_AND_AGGREGATE = registry_statistics_sql(
    f"""sum(valor_despesas) AS total_despesas, {mean("valor_despesas")} AS media_trimestral,
    {stddev_sql("valor_despesas")} AS desvio_padrao"""
)

DELIVERY_MANIFEST = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, count(*) AS row_count,
        count(DISTINCT registro_ans) AS company_count,
        CAST(coalesce(sum(length(razao_social)), 0) AS BIGINT) AS name_chars
    FROM {relation}"""
    for dataset, relation in {
        "despesas_agregadas": f"({ENRICH_AND_AGGREGATE})",
        "consolidado_despesas": "staged_expenses",
        "tabela_cadastro_operadoras_limpo": CLEAN_REGISTRY,
    }.items()
)

STAGED_CSV_ROUND_TRIP = """
SELECT row_id, nullif(cnpj, '') AS cnpj, registro_ans, nullif(razao_social, '') AS razao_social,
    nullif(trimestre, '') AS trimestre, nullif(ano, '') AS ano,
    nullif(valor_despesas, '') AS valor_despesas, nullif(vl_saldo_inicial, '') AS vl_saldo_inicial
FROM staged_expenses
"""

DEDUP_STAGED_EXPENSES = f"""
SELECT * REPLACE ({_AMOUNT} AS valor_despesas) FROM staged_expenses s
QUALIFY row_number() OVER (PARTITION BY registro_ans, trimestre, ano, {_AMOUNT} ORDER BY row_id) = 1
"""

REGISTRY_WITH_EXPENSES = f"""
SELECT e.registro_ans, e.razao_social, uf, row_id, trimestre, ano,
    CASE WHEN row_id IS NOT NULL THEN {_AMOUNT} END AS valor_despesas
FROM entities e LEFT JOIN staged_expenses s ON s.registro_ans = e.registro_ans
"""

REGISTRY_COVERAGE = f"""
WITH kept AS {CLEAN_REGISTRY}
SELECT outcome, count(DISTINCT registro_ans) AS company_count, count(*) AS row_count,
    sum(valor_despesas) AS valor_despesas
FROM (
    SELECT *, CASE
        WHEN registro_ans IS NULL THEN 'no_id'
        WHEN registro_ans IN (
            SELECT registro_ans FROM kept WHERE razao_social IS NOT NULL AND uf IS NOT NULL
        ) THEN 'covered'
        WHEN registro_ans IN (SELECT registro_ans FROM kept) THEN 'incomplete'
        WHEN registro_ans IN (SELECT registro_operadora FROM registry_raw) THEN 'superseded'
        ELSE 'unregistered'
    END AS outcome
    FROM {DISTINCT_STAGED})
GROUP BY outcome
"""
