"""DuckDB reference SQL for the serving queries with their default parameters."""

from trimestra.plans.common_sql import (
    HISTORY_MART,
    to_cents_sql,
    endpoints_sql,
    growth_percent_sql,
    mean,
)

_CENTS = to_cents_sql("valor_despesas")

_SERVED_ROWS = f"""(
    SELECT registro_ans, razao_social, cnpj, uf, ano, trimestre,
        coalesce(valor_despesas, 0) AS valor_despesas,
        coalesce(total_despesas, 0) AS total_despesas,
        coalesce(media_trimestral, 0) AS media_trimestral,
        coalesce(desvio_padrao, 0) AS desvio_padrao
    FROM {HISTORY_MART} WHERE razao_social IS NOT NULL)"""

LISTING_RECORDS = (
    f"SELECT * EXCLUDE (media_trimestral, desvio_padrao) FROM {_SERVED_ROWS}"
)


def _search_sql(pattern: str) -> str:
    return f"""(
        SELECT *, CASE
            WHEN regexp_matches(lower(razao_social), '{pattern}') THEN 'name'
            WHEN regexp_matches(CAST(registro_ans AS VARCHAR), '{pattern}') THEN 'id'
            WHEN regexp_matches(cnpj, '{pattern}') THEN 'cnpj'
        END AS matched_on
        FROM ({LISTING_RECORDS}) WHERE matched_on IS NOT NULL)"""


SEARCH_MART = (
    f"SELECT * EXCLUDE (total_despesas) FROM {_search_sql('^(bor|vel)|s[./]a|77$')}"
)

LIST_PAGE = f"""
SELECT 2 AS page, 50 AS page_size, count(*) OVER () AS total, * EXCLUDE (matched_on)
FROM {_search_sql("sa.de|477")}
ORDER BY registro_ans, ano, trimestre LIMIT 50 OFFSET 50
"""

LIST_PAGE_ENVELOPE = f"""
SELECT 1 AS page, 50 AS page_size, count(*) AS total, (count(*) + 49) // 50 AS total_pages,
    coalesce(list(r ORDER BY registro_ans, ano, trimestre)[1:50], []) AS data
FROM ({LISTING_RECORDS}) r
"""

SAVED_SEARCH_PAGES = f"""
WITH searches AS (
    SELECT search_id, lower(coalesce(q, '')) AS term, coalesce(page, 1) AS page,
        coalesce(page_size, 50) AS page_size
    FROM saved_searches),
found AS (
    SELECT search_id, count(*) AS total,
        list(struct_pack(registro_ans, ano, trimestre, valor_despesas)
            ORDER BY registro_ans, ano, trimestre) AS all_rows
    FROM searches JOIN {_SERVED_ROWS} ON contains(lower(razao_social), term)
        OR contains(CAST(registro_ans AS VARCHAR), term) OR contains(cnpj, term)
    GROUP BY search_id),
answers AS (
    SELECT search_id, coalesce(total, 0) AS total,
        CAST(ceil(coalesce(total, 0) / page_size) AS BIGINT) AS total_pages,
        coalesce(all_rows, [])[(CAST(page AS BIGINT) - 1) * page_size + 1
            : CAST(page AS BIGINT) * page_size] AS page_rows
    FROM searches LEFT JOIN found USING (search_id) WHERE page >= 1 AND page_size >= 1)
SELECT * EXCLUDE (term) FROM searches LEFT JOIN answers USING (search_id)
"""

PAGINATE_MART = f"""
SELECT row_number() OVER (ORDER BY registro_ans, ano, trimestre) AS row_no,
    (row_no + 49) // 50 AS page, (count(*) OVER () + 49) // 50 AS total_pages,
    registro_ans, razao_social, ano, trimestre, valor_despesas
FROM {_SERVED_ROWS}
"""

PAGE_TOTALS_BY_NAME = f"""
SELECT (row_no + 14) // 15 AS page, razao_social, sum(valor_despesas) AS valor_despesas,
    count(*) AS row_count
FROM ({PAGINATE_MART}) GROUP BY 1, 2
"""

ENTITY_SUMMARY = f"""
SELECT request_id, registro_ans, razao_social, uf, sum(valor_despesas) AS total_despesas
FROM (SELECT DISTINCT * FROM lookup_requests WHERE route = 'summary')
JOIN {_SERVED_ROWS} USING (registro_ans)
GROUP BY ALL
"""

ENTITY_HISTORY = f"""
SELECT request_id, registro_ans, ano, trimestre, valor_despesas, media_trimestral, desvio_padrao
FROM (SELECT DISTINCT * FROM lookup_requests WHERE route = 'history')
JOIN {_SERVED_ROWS} USING (registro_ans)
"""

TOP_GROWTH_KEEP_ZERO = f"""
SELECT registro_ans, razao_social, first_period AS primeiro_periodo, last_period AS ultimo_periodo,
    valor_inicial AS valordespesas_inicial, valor_final AS valordespesas_final,
    coalesce(({to_cents_sql("valor_final")} - {to_cents_sql("valor_inicial")}) * 100
        / nullif({to_cents_sql("valor_inicial")}, 0), 0) AS crescimento_percentual
FROM {endpoints_sql(_SERVED_ROWS)}
JOIN (SELECT DISTINCT registro_ans, razao_social FROM {_SERVED_ROWS}) USING (registro_ans)
ORDER BY 7 DESC, registro_ans LIMIT 5
"""

TOP_STATES_ROW_WEIGHTED = f"""
SELECT uf, sum(total_despesas) AS total_despesas_uf,
    {mean("total_despesas")} AS media_despesas_por_operadora
FROM {_SERVED_ROWS} WHERE uf IS NOT NULL
GROUP BY uf ORDER BY total_despesas_uf DESC, uf LIMIT 5
"""

ABOVE_MEAN_SCORE = f"""
SELECT registro_ans, razao_social, count(*) FILTER (is_above) AS trimestres_acima_media,
    sum(valor_despesas) AS total_despesas_acima_media,
    trimestres_acima_media * 1000 + total_despesas_acima_media AS ranking
FROM (SELECT *, {_CENTS} * count(*) OVER () > sum({_CENTS}) OVER () AS is_above FROM {_SERVED_ROWS})
GROUP BY registro_ans, razao_social HAVING trimestres_acima_media >= 2
"""

DASHBOARD_FEED = f"""
SELECT 'pie' AS panel, CAST(row_number() OVER (ORDER BY min(row_no)) AS INTEGER) AS item_no,
    razao_social AS label, CAST(sum(valor_despesas) AS DOUBLE) AS figure,
    label || ': ' || replace(CAST(sum(valor_despesas) AS VARCHAR), '.', ',') || ' R$' AS caption
FROM ({PAGINATE_MART}) WHERE row_no BETWEEN 16 AND 30 GROUP BY razao_social
UNION ALL
SELECT 'states', CAST(row_number() OVER (ORDER BY total_despesas_uf DESC, uf) AS INTEGER), uf,
    total_despesas_uf, NULL
FROM ({TOP_STATES_ROW_WEIGHTED})
UNION ALL
SELECT 'growth',
    CAST(row_number() OVER (ORDER BY crescimento_percentual DESC, registro_ans) AS INTEGER) AS n,
    coalesce(nullif(razao_social, ''), 'Operadora desconhecida') AS label, crescimento_percentual,
    n || '. ' || label || ' - '
        || coalesce({growth_percent_sql("valordespesas_inicial", "valordespesas_final")}, 0)
FROM ({TOP_GROWTH_KEEP_ZERO})
"""

FORMAT_REPORT_AMOUNTS = r"""
SELECT registro_ans, trimestre, ano,
    CASE WHEN valor_despesas < 0 THEN '-' ELSE '' END || 'R$' || chr(160)
        || ltrim(reverse(regexp_replace(reverse(ltrim(plain, '-')[:-4]), '(...)', '\1.', 'g')), '.')
        || ',' || plain[-2:] AS currency_text,
    replace(plain, '.', ',') || ' R$' AS tooltip_text,
    plain AS plain_text,
    ano || '/' || trimestre || 'º' AS period_text
FROM (SELECT *, CAST(coalesce(valor_despesas, 0) AS VARCHAR) AS plain FROM quarterly_expenses)
"""
