"""DuckDB SQL equivalents of the registry queries."""

from trimestra.plans import common_sql
from trimestra.plans.common_sql import BLANK_TAX_ID, normalize_tax_id_sql


def _check_digit_sql(length: int) -> str:
    """Return SQL for the mod-11 check digit of the first ``length`` CNPJ digits.

    Weights cycle from 2 to 9, starting at the rightmost digit.
    """
    weighted_digits = (
        f"(ascii(cnpj[{position}]) - ascii('0')) * {(length - position) % 8 + 2}"
        for position in range(1, length + 1)
    )
    remainder = f"({' + '.join(weighted_digits)}) % 11"
    return (
        f"CAST(CASE WHEN {remainder} < 2 THEN 0 ELSE 11 - {remainder} END AS VARCHAR)"
    )


TAX_ID_STATUS = f"""CASE
    WHEN cnpj = cnpj[:12] || {_check_digit_sql(12)} || {_check_digit_sql(13)} THEN 'Válido'
    WHEN cnpj IS NOT NULL THEN 'Inconsistente'
END"""

CLEAN_REGISTRY = f"SELECT * FROM {common_sql.CLEAN_REGISTRY}"

VALIDATE_TAX_IDS = f"""
SELECT *, {TAX_ID_STATUS} AS cnpj_status
FROM (
    SELECT registro_operadora AS registro_ans, r.cnpj AS cnpj_raw,
        {normalize_tax_id_sql("coalesce(r.cnpj, '')")} AS cnpj
    FROM registry_raw r)
"""

SUPERSEDED_REGISTRATIONS = f"""
WITH kept AS ({CLEAN_REGISTRY})
SELECT DISTINCT r.cnpj, registro_operadora AS old_id, k.registro_ans AS kept_id,
    k.razao_social AS kept_name,
    EXISTS (SELECT 1 FROM kept o WHERE o.registro_ans = r.registro_operadora) AS still_listed
FROM registry_raw r JOIN kept k ON k.cnpj IS NOT DISTINCT FROM r.cnpj
WHERE registro_operadora IS NOT NULL AND registro_operadora IS DISTINCT FROM k.registro_ans
"""

ENTITY_LINEAGE_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT registro_operadora AS id, nullif({normalize_tax_id_sql("cnpj")}, {BLANK_TAX_ID}) AS tax_id
    FROM registry_raw WHERE registro_operadora IS NOT NULL),
reachable AS (
    SELECT id AS registro_ans, id AS member FROM holders
    UNION
    SELECT registro_ans, b.id
    FROM reachable JOIN holders a ON a.id = member JOIN holders b ON b.tax_id = a.tax_id)
SELECT r.registro_ans, min(member) AS group_id, count(DISTINCT member) AS group_size,
    coalesce(sum(valor_despesas), 0) AS group_total
FROM reachable r LEFT JOIN quarterly_expenses e ON e.registro_ans = r.member
GROUP BY r.registro_ans
"""
