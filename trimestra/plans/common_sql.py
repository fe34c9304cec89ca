"""Shared DuckDB SQL expressions and subqueries."""

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
BLANK_TAX_ID = "'00000000000000'"


def amount(expr: str) -> str:
    """Return SQL that parses a decimal-point string as DECIMAL(18, 2), or null if invalid."""
    return f"""(CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}')
        THEN try_cast(try_cast(trim({expr}) AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END)"""


def parse_balance_sql(column: str) -> str:
    """Return SQL that parses a decimal-comma string as DECIMAL(18, 2), or null if invalid."""
    return amount(f"replace({column}, ',', '.')")


def normalize_tax_id_sql(expr: str) -> str:
    """Return SQL that strips non-digits from a tax id and left-pads it with zeros to 14 digits."""
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    return f"(repeat('0', greatest(14 - length({digits}), 0)) || {digits})"


def parse_iso_date_sql(expr: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` string as a date, or null if invalid."""
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END)"""


def to_cents_sql(expr: str) -> str:
    """Return SQL that converts an amount to integer cents."""
    return f"CAST(CAST({expr} AS DECIMAL(34, 2)) * 100 AS HUGEINT)"


def divide_to_hundredths_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers, rounds half away from zero and scales by 0.01."""
    magnitude = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"(CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL(30, 0)) * 0.01)"


def growth_percent_sql(base: str, value: str) -> str:
    """Return SQL for the percentage growth from ``base`` to ``value``, rounded to two decimals."""
    return divide_to_hundredths_sql(
        f"({to_cents_sql(value)} - {to_cents_sql(base)}) * 10000", to_cents_sql(base)
    )


def to_double_sql(expr: str) -> str:
    """Return SQL that converts an exact number to the nearest double.

    The cast goes through VARCHAR because a direct cast does not always round correctly.
    """
    return f"CAST(CAST({expr} AS VARCHAR) AS DOUBLE)"


def mean(expr: str) -> str:
    """Return a SQL aggregate for the unrounded mean of an amount."""
    return f"{to_double_sql(f'sum({to_cents_sql(expr)})')} / (count({expr}) * 100)"


def _variance_numerator_sql(expr: str) -> str:
    total = f"sum({to_cents_sql(expr)})"
    sum_of_squares = f"sum({to_cents_sql(expr)} * {to_cents_sql(expr)})"
    return f"(count({expr}) * {sum_of_squares} - {total} * {total})"


def stddev_sql(expr: str) -> str:
    """Return a SQL aggregate for the unrounded sample standard deviation (0 for a single value)."""
    variance_numerator = to_double_sql(_variance_numerator_sql(expr))
    return f"sqrt({variance_numerator} / count({expr}) / greatest(count({expr}) - 1, 1)) / 100"


def rounded_statistics_sql(expr: str) -> str:
    """Return SQL aggregates for the sum, mean and sample standard deviation, rounded to cents."""
    total = f"sum({to_cents_sql(expr)})"
    variance_times_four = (
        f"4 * {_variance_numerator_sql(expr)} // greatest(count(*) * (count(*) - 1), 1)"
    )
    return f"""sum({expr}) AS total_despesas,
        {divide_to_hundredths_sql(total, "count(*)")} AS media_trimestral,
        CAST(floor((sqrt({variance_times_four}) + 1) / 2) AS DECIMAL(30, 0)) * 0.01 AS desvio_padrao"""


LINE_COMPANY_ID = f"""coalesce(CASE WHEN regexp_full_match(reg_ans, '{NUMBER_PATTERN}')
    THEN try_cast(trunc(try_cast(trim(reg_ans) AS DECIMAL(38, 18))) AS BIGINT) END, 0)"""

# All ledger lines with the parsed company id and balances, and the period from the archive name.
PARSED_LINES = f"""(
    SELECT *, {LINE_COMPANY_ID} AS registro_ans,
        {parse_balance_sql("vl_saldo_inicial")} AS opening, {parse_balance_sql("vl_saldo_final")} AS closing,
        regexp_extract(archive_url, '[^/]*$') AS file_name,
        coalesce(nullif(regexp_extract(file_name, '[0-9]T'), ''), 'N/A') AS filed_quarter,
        coalesce(nullif(regexp_extract(file_name, '20[0-9][0-9]'), ''), 'N/A') AS filed_year
    FROM ledger_lines)"""

NONZERO_BALANCE_LINES = f"""(
    SELECT * REPLACE (greatest(opening, 0) AS opening, greatest(closing, 0) AS closing)
    FROM {PARSED_LINES} WHERE opening > 0 OR closing > 0)"""

LATEST_REGISTRATIONS = f"""(
    SELECT registro_operadora AS registro_ans, cnpj, razao_social, modalidade, uf,
        {parse_iso_date_sql("data_registro_ans")} AS registered_on,
        count(*) OVER (PARTITION BY cnpj) AS rows_seen
    FROM registry_raw
    QUALIFY row_number() OVER (PARTITION BY cnpj
        ORDER BY registered_on DESC, registro_ans, razao_social, modalidade, uf) = 1)"""

CLEAN_REGISTRY = (
    f"(SELECT * EXCLUDE (registered_on, rows_seen) FROM {LATEST_REGISTRATIONS})"
)

DISTINCT_STAGED = f"""(
    SELECT DISTINCT registro_ans, trimestre, ano,
        coalesce({amount("valor_despesas")}, 0) AS valor_despesas
    FROM staged_expenses)"""

CALENDAR_EXPENSES = """(
    SELECT * EXCLUDE (cnpj), 4 * CAST(ano AS BIGINT) + ascii(trimestre) - ascii('1') AS t
    FROM quarterly_expenses WHERE trimestre IN ('1T', '2T', '3T', '4T'))"""


def with_placeholders_sql(companies: str, expenses: str) -> str:
    """Return a subquery of ``companies`` plus a placeholder per unmatched id in ``expenses``."""
    return f"""(
        SELECT registro_ans, cnpj, razao_social, modalidade, uf, false AS is_placeholder
        FROM {companies}
        UNION ALL
        SELECT registro_ans, {BLANK_TAX_ID}, 'Operadora ' || registro_ans,
            'Desconhecida', 'XX', true
        FROM (SELECT registro_ans FROM {expenses} EXCEPT SELECT registro_ans FROM {companies})
        WHERE registro_ans IS NOT NULL)"""


ALL_COMPANIES = with_placeholders_sql("entities", "quarterly_expenses")

# All stored expenses joined to their company attributes, with placeholders for unknown companies.
DETAILED_EXPENSES = f"""(
    SELECT c.*, trimestre, ano, valor_despesas
    FROM quarterly_expenses JOIN {ALL_COMPANIES} c USING (registro_ans))"""

HISTORY_STATISTICS = f"""(
    SELECT registro_ans, {rounded_statistics_sql("coalesce(valor_despesas, 0)")}
    FROM quarterly_expenses JOIN entities USING (registro_ans)
    WHERE razao_social IS NOT NULL AND uf IS NOT NULL
    GROUP BY registro_ans HAVING bool_or(valor_despesas <> 0))"""

HISTORY_MART = f"""(
    SELECT * EXCLUDE (is_placeholder)
    FROM {DETAILED_EXPENSES} LEFT JOIN {HISTORY_STATISTICS} USING (registro_ans))"""


def endpoints_sql(expenses: str) -> str:
    """Return a subquery of each company's first and last periods, their amounts and the growth."""
    return f"""(
        WITH periods AS (
            SELECT registro_ans, ano || '-' || trimestre AS period, valor_despesas FROM {expenses}),
        bounds AS (
            SELECT registro_ans, min(period) AS first_period, max(period) AS last_period,
                count(*) AS period_count
            FROM periods GROUP BY registro_ans)
        SELECT b.*, f.valor_despesas AS valor_inicial, l.valor_despesas AS valor_final,
            {growth_percent_sql("f.valor_despesas", "l.valor_despesas")} AS crescimento_percentual
        FROM bounds b
        JOIN periods f ON f.registro_ans = b.registro_ans AND f.period = b.first_period
        JOIN periods l ON l.registro_ans = b.registro_ans AND l.period = b.last_period)"""
