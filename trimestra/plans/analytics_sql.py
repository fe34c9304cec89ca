"""DuckDB SQL equivalents of the analytical queries."""

from trimestra.plans.common_sql import (
    ALL_COMPANIES,
    CALENDAR_EXPENSES,
    DETAILED_EXPENSES,
    to_cents_sql,
    stddev_sql,
    to_double_sql,
    endpoints_sql,
    growth_percent_sql,
    mean,
)

_CENTS = to_cents_sql("valor_despesas")

ENTITY_ENDPOINTS = f"SELECT * FROM {endpoints_sql('quarterly_expenses')}"

TOP_GROWTH = f"""
SELECT registro_ans, razao_social, valor_inicial, valor_final, crescimento_percentual
FROM ({ENTITY_ENDPOINTS}) JOIN {ALL_COMPANIES} USING (registro_ans)
WHERE valor_inicial <> 0
ORDER BY crescimento_percentual DESC, registro_ans LIMIT 5
"""

TOP_GROWTH_PER_STATE = f"""
SELECT uf,
    CAST(row_number() OVER (PARTITION BY uf ORDER BY crescimento_percentual DESC, registro_ans)
        AS INTEGER) AS state_rank,
    registro_ans, valor_inicial, valor_final, crescimento_percentual
FROM ({ENTITY_ENDPOINTS}) JOIN {ALL_COMPANIES} USING (registro_ans)
WHERE valor_inicial <> 0 AND valor_final IS NOT NULL
QUALIFY state_rank <= 5
"""

GROWTH_COMMON_ENDPOINTS = f"""
WITH e AS {CALENDAR_EXPENSES}
SELECT registro_ans, razao_social,
    f.valor_despesas AS valor_inicial, l.valor_despesas AS valor_final,
    {growth_percent_sql("f.valor_despesas", "l.valor_despesas")} AS crescimento_percentual,
    rank() OVER (ORDER BY crescimento_percentual DESC) AS ranking
FROM e f JOIN e l USING (registro_ans) JOIN {ALL_COMPANIES} USING (registro_ans)
WHERE f.t = (SELECT min(t) FROM e) AND l.t = (SELECT max(t) FROM e)
    AND f.valor_despesas <> 0 AND l.valor_despesas IS NOT NULL
"""

QUARTER_OVER_QUARTER_GROWTH = f"""
WITH e AS {CALENDAR_EXPENSES}
SELECT e.registro_ans, e.ano, e.trimestre, e.valor_despesas,
    p.valor_despesas AS previous_amount, y.valor_despesas AS year_ago_amount,
    {growth_percent_sql("p.valor_despesas", "e.valor_despesas")} AS quarter_growth,
    {growth_percent_sql("y.valor_despesas", "e.valor_despesas")} AS year_growth
FROM e
LEFT JOIN e p ON p.registro_ans = e.registro_ans AND p.t = e.t - 1
LEFT JOIN e y ON y.registro_ans = e.registro_ans AND y.t = e.t - 4
"""

EXPENSE_TREND_FIT = f"""
SELECT registro_ans, count(*) AS quarter_count,
    {to_double_sql("(count(*) * sum(t * y) - sum(t) * sum(y)) || 'e-2'")}
        / (count(*) * sum(t * t) - sum(t) * sum(t)) AS slope,
    {mean("valor_despesas")} + slope * (((max(t) + 1) * count(*) - sum(t)) / count(*))
        AS next_amount
FROM (SELECT *, {_CENTS} AS y FROM {CALENDAR_EXPENSES} WHERE valor_despesas IS NOT NULL)
GROUP BY registro_ans HAVING count(*) >= 3
"""

_COMPANY_TOTALS = f"""(
    SELECT registro_ans, uf, modalidade, sum(valor_despesas) AS total
    FROM {DETAILED_EXPENSES} GROUP BY ALL)"""

STATE_TOTALS = f"""
SELECT uf, sum(total) AS total_despesas_uf, {mean("total")} AS media_despesas_por_operadora
FROM {_COMPANY_TOTALS} GROUP BY uf
"""

TOP_STATES = f"{STATE_TOTALS} ORDER BY total_despesas_uf DESC, uf LIMIT 5"

STATE_CATEGORY_ROLLUP = f"""
WITH c AS {_COMPANY_TOTALS}
SELECT level_name, uf, modalidade, count(*) AS company_count, sum(total) AS total_despesas,
    {mean("total")} AS media_por_operadora
FROM (
    SELECT 'state_category' AS level_name, uf, modalidade, total FROM c
    UNION ALL SELECT 'state', uf, NULL, total FROM c
    UNION ALL SELECT 'category', NULL, modalidade, total FROM c
    UNION ALL SELECT 'all', NULL, NULL, total FROM c)
GROUP BY ALL
"""

FLAG_ABOVE_MEAN = f"""
SELECT registro_ans, trimestre, ano, valor_despesas,
    (SELECT {mean("valor_despesas")} FROM quarterly_expenses) AS media_geral,
    coalesce({_CENTS} * count(valor_despesas) OVER () > sum({_CENTS}) OVER (), false) AS acima_media
FROM quarterly_expenses
"""

ABOVE_MEAN_RANKING = f"""
SELECT registro_ans, razao_social, count(*) FILTER (acima_media) AS trimestres_acima_media,
    sum(valor_despesas) AS total_despesas_acima_media,
    rank() OVER (ORDER BY trimestres_acima_media DESC, total_despesas_acima_media DESC) AS ranking
FROM ({FLAG_ABOVE_MEAN}) JOIN {ALL_COMPANIES} USING (registro_ans)
GROUP BY registro_ans, razao_social HAVING trimestres_acima_media >= 2
"""

ABOVE_MEAN_STREAKS = f"""
WITH RECURSIVE above AS (
    SELECT *, ano || '-' || trimestre AS period FROM {CALENDAR_EXPENSES}
    WINDOW q AS (PARTITION BY t)
    QUALIFY {_CENTS} * count(valor_despesas) OVER q > sum({_CENTS}) OVER q),
runs AS (
    SELECT registro_ans, t, CAST(1 AS BIGINT) AS streak_length, period AS first_period,
        period AS last_period, CAST(valor_despesas AS DECIMAL(28, 2)) AS streak_total
    FROM above
    UNION ALL
    SELECT r.registro_ans, a.t, streak_length + 1, first_period, period,
        streak_total + valor_despesas
    FROM runs r JOIN above a ON a.registro_ans = r.registro_ans AND a.t = r.t + 1)
SELECT * EXCLUDE (t),
    count(*) FILTER (streak_length = 1) OVER (PARTITION BY registro_ans) AS quarters_above
FROM runs
QUALIFY row_number() OVER (PARTITION BY registro_ans ORDER BY streak_length DESC, t) = 1
    AND streak_length >= 2
"""

CLIPPED_MEAN_THRESHOLD = f"""
WITH RECURSIVE amounts AS (SELECT * FROM {DETAILED_EXPENSES} WHERE valor_despesas IS NOT NULL),
remaining AS (
    SELECT 0 AS pass, modalidade, valor_despesas FROM amounts
    UNION ALL
    SELECT pass + 1, modalidade, valor_despesas FROM remaining WHERE pass < 10
    WINDOW g AS (PARTITION BY modalidade)
    QUALIFY min(valor_despesas) OVER g = max(valor_despesas) OVER g
        OR abs(valor_despesas - avg(valor_despesas) OVER g)
            <= 3 * stddev_samp(valor_despesas) OVER g),
passes AS (
    SELECT modalidade, pass, count(*) AS n, sum({_CENTS}) AS total FROM remaining GROUP BY ALL),
clipped AS (
    SELECT modalidade, CAST(count(DISTINCT n) - 1 AS INTEGER) AS round_count, max(n) AS row_count,
        min(n) AS kept_count, arg_max(total, pass) AS total
    FROM passes GROUP BY modalidade),
above AS (
    SELECT c.modalidade, registro_ans
    FROM amounts a JOIN clipped c ON a.modalidade IS NOT DISTINCT FROM c.modalidade
    WHERE {_CENTS} * kept_count > total GROUP BY ALL HAVING count(*) >= 2)
SELECT modalidade, round_count, row_count, kept_count,
    {to_double_sql("total || 'e-2'")} / kept_count AS clipped_mean,
    (SELECT count(*) FROM above a WHERE a.modalidade IS NOT DISTINCT FROM c.modalidade)
        AS companies_above
FROM clipped c
"""

LATEST_QUARTERS_SIDE_BY_SIDE = f"""
SELECT registro_ans, razao_social, latest_period,
    any_value(valor_despesas) FILTER (age = 1) AS amount_latest,
    any_value(valor_despesas) FILTER (age = 2) AS amount_second,
    any_value(valor_despesas) FILTER (age = 3) AS amount_third,
    count(*) AS quarters_filed, coalesce(sum(valor_despesas), 0) AS total_despesas
FROM (
    SELECT *, dense_rank() OVER (ORDER BY t DESC) AS age,
        arg_max(ano || '-' || trimestre, t) OVER () AS latest_period
    FROM {CALENDAR_EXPENSES} QUALIFY age <= 3)
JOIN {ALL_COMPANIES} USING (registro_ans)
GROUP BY ALL
"""

FILING_GAPS = f"""
WITH e AS {CALENDAR_EXPENSES},
missing AS (
    SELECT registro_ans, unnest(range(min(t), max(t))) AS t FROM e GROUP BY registro_ans
    EXCEPT SELECT registro_ans, t FROM e)
SELECT registro_ans, CAST(floor(t / 4) AS INTEGER) AS ano,
    (t - 4 * CAST(ano AS BIGINT) + 1) || 'T' AS trimestre,
    count(*) OVER (PARTITION BY registro_ans, gap) AS gap_length
FROM (SELECT *, t - row_number() OVER (PARTITION BY registro_ans ORDER BY t) AS gap FROM missing)
"""

EXPENSE_OUTLIERS = f"""
WITH companies AS (
    SELECT registro_ans, count(valor_despesas) AS n, sum({_CENTS}) AS total,
        {mean("valor_despesas")} AS media_trimestral, {stddev_sql("valor_despesas")} AS desvio_padrao
    FROM quarterly_expenses GROUP BY registro_ans HAVING min(valor_despesas) < max(valor_despesas))
SELECT registro_ans, ano, trimestre, valor_despesas, media_trimestral, desvio_padrao,
    {to_double_sql(f"({_CENTS} * n - total) || 'e-2'")} / n / desvio_padrao AS z_score
FROM quarterly_expenses JOIN companies USING (registro_ans)
WHERE abs(z_score) > 3
"""
