"""DuckDB SQL equivalents of the ledger queries."""

from trimestra.plans.common_sql import (
    BLANK_TAX_ID,
    NONZERO_BALANCE_LINES,
    PARSED_LINES,
    parse_balance_sql,
    parse_iso_date_sql,
    normalize_tax_id_sql,
)
from trimestra.plans.registry_sql import TAX_ID_STATUS

_CLEAN_LINES = f"""(
    WITH kept AS (
        SELECT * REPLACE ({normalize_tax_id_sql("cnpj")} AS cnpj), {parse_iso_date_sql("dt_registro")} AS dated
        FROM {NONZERO_BALANCE_LINES}),
    latest AS (
        SELECT archive_url, member_name, cnpj,
            first(razao_social ORDER BY dated DESC, line_id) AS latest_name
        FROM kept WHERE dated IS NOT NULL AND razao_social IS NOT NULL GROUP BY ALL)
    SELECT * REPLACE (
        CASE WHEN razao_social IS NOT NULL THEN
            coalesce(nullif(coalesce(latest_name, razao_social), ''), 'Razão Social Não Informada')
        END AS razao_social)
    FROM kept LEFT JOIN latest USING (archive_url, member_name, cnpj))"""

CLEAN_LEDGER = f"""
SELECT line_id, registro_ans, cnpj, {TAX_ID_STATUS} AS cnpj_status, razao_social,
    CASE WHEN NOT regexp_matches(trimestre, '^[0-9]T[0-9]{{4}}') THEN 'Inconsistente'
        ELSE trimestre END AS trimestre,
    CASE WHEN NOT regexp_matches(ano, '^[0-9]{{4}}') THEN 'Inconsistente' ELSE ano END AS ano,
    opening AS vl_saldo_inicial, closing AS valor_despesas
FROM {_CLEAN_LINES}
"""

CONSOLIDATE_LEDGER = f"""
SELECT any_value(cnpj ORDER BY line_id) AS cnpj, registro_ans,
    any_value(razao_social ORDER BY line_id) AS razao_social,
    filed_quarter AS trimestre, filed_year AS ano,
    sum(closing) AS valor_despesas, sum(opening) AS vl_saldo_inicial
FROM {_CLEAN_LINES} GROUP BY registro_ans, filed_quarter, filed_year
"""

NAME_CONFLICTS = f"""
SELECT archive_url, member_name, {normalize_tax_id_sql("cnpj")} AS cnpj,
    count(DISTINCT razao_social) + CAST(bool_or(razao_social IS NULL) AS BIGINT) AS name_count,
    count(*) AS line_count
FROM ledger_lines l WHERE l.cnpj IS NOT NULL GROUP BY 1, 2, 3 HAVING name_count > 1
"""

REPAIR_NAMES_ACROSS_FILES = f"""
WITH lines AS (
    SELECT line_id, {normalize_tax_id_sql("cnpj")} AS cnpj, razao_social AS own_name,
        {parse_iso_date_sql("dt_registro")} AS dated
    FROM ledger_lines),
latest AS (
    SELECT cnpj, first(own_name ORDER BY dated DESC, line_id) AS latest_name
    FROM lines WHERE cnpj <> {BLANK_TAX_ID} AND own_name <> '' AND dated IS NOT NULL GROUP BY cnpj)
SELECT line_id, cnpj, coalesce(latest_name, own_name) AS razao_social,
    razao_social IS DISTINCT FROM own_name AS was_changed
FROM lines LEFT JOIN latest USING (cnpj)
"""

CHECK_DECLARED_PERIODS = f"""
SELECT archive_url, member_name, filed_quarter AS trimestre, filed_year AS ano,
    count(*) AS line_count,
    count(*) FILTER (NOT regexp_matches(l.trimestre, '^[0-9]T[0-9]{{4}}')) AS bad_quarter_lines,
    count(*) FILTER (NOT regexp_matches(l.ano, '^[0-9]{{4}}')) AS bad_year_lines,
    count(*) FILTER (regexp_matches(l.trimestre, '^[0-9]T[0-9]{{4}}')
        AND l.trimestre[:6] <> filed_quarter || filed_year) AS other_period_lines
FROM {PARSED_LINES} l GROUP BY 1, 2, 3, 4
"""

AMOUNT_FORMAT_AUDIT = f"""
SELECT line_id, vl_saldo_final, coalesce({parse_balance_sql("vl_saldo_final")}, 0) AS comma_value,
    coalesce({parse_balance_sql("replace(vl_saldo_final, '.', '')")}, 0) AS brazilian_value
FROM ledger_lines WHERE comma_value <> brazilian_value
"""

LEDGER_QUALITY_REPORT = f"""
WITH unique_lines AS (
    SELECT archive_url, count(*) AS unique_count
    FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM ledger_lines) GROUP BY archive_url)
SELECT archive_url, count(*) AS line_count,
    count(*) FILTER (registro_ans = 0) AS bad_id_lines,
    count(*) FILTER (closing IS NULL) AS bad_amount_lines,
    count(*) FILTER (closing < 0) AS negative_lines,
    count(*) - count(*) FILTER (opening > 0 OR closing > 0) AS dropped_lines,
    count(*) - any_value(unique_count) AS repeated_lines,
    coalesce(sum(closing) FILTER (closing > 0), 0) AS valor_despesas
FROM {PARSED_LINES} JOIN unique_lines USING (archive_url) GROUP BY archive_url
"""

CALENDAR_QUARTER_TOTALS = f"""
SELECT registro_ans, filed_quarter AS trimestre, try_cast(filed_year AS INTEGER) AS ano,
    sum(opening) AS opening_total, sum(closing) AS closing_total
FROM {NONZERO_BALANCE_LINES} WHERE filed_quarter BETWEEN '1T' AND '4T' AND filed_year <> 'N/A'
GROUP BY 1, 2, 3
"""

BALANCE_CONTINUITY = f"""
WITH totals AS (SELECT *, 4 * ano + ascii(trimestre) AS t FROM ({CALENDAR_QUARTER_TOTALS}))
SELECT c.registro_ans, c.ano, c.trimestre, c.opening_total, p.closing_total AS previous_closing,
    c.opening_total - p.closing_total AS difference
FROM totals c JOIN totals p ON p.registro_ans = c.registro_ans AND p.t = c.t - 1
WHERE c.registro_ans <> 0 AND difference <> 0
"""

RECOVER_IDS_BY_TAX_ID = f"""
SELECT line_id, l.registro_ans AS filed_id, {normalize_tax_id_sql("l.cnpj")} AS cnpj,
    count(e.registro_ans) AS candidate_count,
    CASE WHEN candidate_count = 1 THEN min(e.registro_ans) END AS registro_ans
FROM {PARSED_LINES} l LEFT JOIN entities e ON {normalize_tax_id_sql("l.cnpj")} = {normalize_tax_id_sql("e.cnpj")}
WHERE l.registro_ans NOT IN (SELECT registro_ans FROM entities)
    AND {normalize_tax_id_sql("l.cnpj")} <> {BLANK_TAX_ID}
GROUP BY 1, 2, 3
"""

HEAVY_FILERS = f"""
SELECT registro_ans, count(*) AS approx_lines, (SELECT count(*) FROM ledger_lines) AS total_lines
FROM {PARSED_LINES} GROUP BY registro_ans
HAVING count(*) * 500 >= (SELECT count(*) FROM ledger_lines)
"""

# Exact baselines for the approximate, sketch-based queries.
EXACT_DISTINCT_FILERS = f"""
SELECT coalesce(filed_quarter, 'ALL') AS trimestre, coalesce(filed_year, 'ALL') AS ano,
    count(*) AS line_count, count(DISTINCT registro_ans) AS companies,
    count(DISTINCT (registro_ans, cd_conta_contabil)) FILTER (cd_conta_contabil <> '') AS accounts
FROM {PARSED_LINES} WHERE registro_ans <> 0
GROUP BY GROUPING SETS ((filed_quarter, filed_year), ())
"""

SORTED_CLOSING_BALANCES = f"""
SELECT filed_quarter AS trimestre, filed_year AS ano, list(closing ORDER BY closing) AS balances
FROM {NONZERO_BALANCE_LINES} GROUP BY 1, 2
"""
