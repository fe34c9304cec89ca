"""Clean raw accounting lines and aggregate them by company and quarter.

A null field means that the source file has no such column, and every rule preserves that null.
The closing balance of every account is treated as an expense.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from trimestra.functions.numbers import (
    clamp_negative,
    coerce_integer,
    parse_decimal_comma,
)
from trimestra.functions.periods import check_quarter, check_year, period_from_filename
from trimestra.functions.tax_ids import clean_cnpj, cnpj_status
from trimestra.functions.text import fill_blank_name
from trimestra.operators.columns import drop_all_zero_rows, with_columns_no_pushdown
from trimestra.operators.names import aggregate_name_usage, replacement_name
from trimestra.operators.skew import (
    build_salted_aggregates,
    join_salted_aggregates,
    salt_by_position,
    salt_by_value,
)
from trimestra.schemas import EXPENSE_KEY, MONEY_SUM_TYPE
from trimestra.storage import materialize

BALANCES = ["valor_despesas", "vl_saldo_inicial"]
_HAS_TAX_ID_AND_NAME = "(cnpj IS NOT NULL AND razao_social IS NOT NULL)"


@dataclass(frozen=True)
class LineOrigin:
    """Names of the provenance columns that identify a line's source.

    ``precedence`` is a SQL sort key; the line with the largest value is treated as the first.
    """

    archive: str
    member: str
    position: str
    precedence: str

    @property
    def file(self) -> list[str]:
        """The columns that identify a line's CSV file."""
        return [self.archive, self.member]


# Stored ledger lines are ordered by arrival; scanned lines are ordered newest archive first.
STORED_LINES = LineOrigin("archive_url", "member_name", "line_id", "~line_id")
SCANNED_LINES = LineOrigin(
    "url", "member_no", "line_no", "struct(url, ~member_no, ~line_no)"
)


def parse_company_id() -> Column:
    """Parse the company ID, returning 0 if it is unparseable."""
    return coerce_integer(col("reg_ans"))


def parse_balance(column: str) -> Column:
    """Parse a balance written with a decimal comma, returning null if it is unparseable."""
    return parse_decimal_comma(col(column))


def with_parsed_balances(lines: DataFrame) -> DataFrame:
    """Parse the company ID and both balances. Unparseable and negative balances become 0."""
    opening_balance = clamp_negative(parse_balance("vl_saldo_inicial"))
    closing_balance = clamp_negative(parse_balance("vl_saldo_final"))
    # Allow pushdown for the opening balance: many jobs need it only when the closing balance is 0.
    return with_columns_no_pushdown(
        lines, {"valor_despesas": closing_balance}
    ).withColumns(
        {"registro_ans": parse_company_id(), "vl_saldo_inicial": opening_balance}
    )


def clean_balances(lines: DataFrame) -> DataFrame:
    """Apply ``with_parsed_balances`` and drop lines where both balances are 0."""
    return drop_all_zero_rows(with_parsed_balances(lines), BALANCES)


def with_filed_period(
    lines: DataFrame, archive_column: str = STORED_LINES.archive
) -> DataFrame:
    """Set ``trimestre`` and ``ano`` from the archive name, overwriting any declared values."""
    return lines.withColumns(period_from_filename(col(archive_column)))


def _balance_sum_aggs() -> list[Column]:
    return [F.sum(balance).cast(MONEY_SUM_TYPE).alias(balance) for balance in BALANCES]


def _get_latest_names(
    name_usage: DataFrame, origin: LineOrigin, salt: Column
) -> DataFrame:
    """Return the latest name for each tax ID that has conflicting names within a file."""
    latest_name_agg = {"replacement": replacement_name(is_candidate=lit(True))}
    return build_salted_aggregates(
        name_usage.filter(_HAS_TAX_ID_AND_NAME),
        ["cnpj", *origin.file],
        salt,
        latest_name_agg,
    )


def _apply_latest_names(
    rows: DataFrame, latest_names: DataFrame, origin: LineOrigin, salt: Column
) -> DataFrame:
    """Replace non-null names with their match from ``_get_latest_names``, if there is one."""
    resolved_name = when(
        isnotnull("razao_social"), coalesce("replacement", "razao_social")
    )
    joined_df = join_salted_aggregates(rows, latest_names, ["cnpj", *origin.file], salt)
    return joined_df.withColumn("razao_social", resolved_name).drop("replacement")


def clean_lines(lines: DataFrame, origin: LineOrigin = STORED_LINES) -> DataFrame:
    """Apply all cleaning rules: IDs, balances, tax IDs, conflicting names and declared periods.

    The first pass materializes the name conflicts and the second cleans the lines. Lines are
    shuffled, with hot keys salted, only if there are too many conflicts to broadcast.
    """
    nonzero_lines = clean_balances(lines)
    salt = salt_by_position(origin.position)
    name_usage = aggregate_name_usage(
        nonzero_lines.filter(_HAS_TAX_ID_AND_NAME), origin.file, origin.position
    )
    conflicts = materialize(_get_latest_names(name_usage, origin, salt))
    resolved_df = _apply_latest_names(
        nonzero_lines.withColumn("cnpj", clean_cnpj(col("cnpj"))),
        conflicts,
        origin,
        salt,
    )
    rules = {
        "razao_social": fill_blank_name,
        "trimestre": check_quarter,
        "ano": check_year,
    }
    return resolved_df.withColumns(
        {name: rule(col(name)) for name, rule in rules.items() if name in lines.columns}
        | {"cnpj_status": cnpj_status(col("cnpj"))}
    )


def quarter_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum both cleaned balances per company and filed quarter, along with any ``extra_aggs``."""
    key_columns = {
        "registro_ans": parse_company_id(),
        **period_from_filename(col(STORED_LINES.archive)),
    }
    by_company_quarter = with_columns_no_pushdown(
        clean_balances(lines), key_columns
    ).groupBy(EXPENSE_KEY)
    return by_company_quarter.agg(*_balance_sum_aggs(), *extra_aggs)


def aggregate_per_file(
    lines: DataFrame, origin: LineOrigin, *extra_keys: str
) -> DataFrame:
    """Sum raw lines by file, company, tax ID, name and any ``extra_keys``.

    Lines that cleaning would drop are grouped separately with ``is_kept`` set to false, so every
    file has at least one output row.
    """
    has_balance = greatest(*BALANCES) > 0
    flagged_df = with_parsed_balances(lines).withColumn(
        "is_kept", isnotnull(origin.position) & has_balance
    )
    group_keys = [*origin.file, "registro_ans", "is_kept", *extra_keys]
    return aggregate_name_usage(
        flagged_df, group_keys, origin.position, *_balance_sum_aggs()
    )


def consolidate_sums(file_totals: DataFrame, origin: LineOrigin) -> DataFrame:
    """Roll up materialized ``aggregate_per_file`` output by company and filed quarter.

    Each group keeps its first non-null tax ID and name. Conflicts are resolved only for that name.
    """
    name_usage = file_totals.filter("is_kept")

    def first_where_not_null(column: str, value: Column | str) -> Column:
        return max_by(value, when(isnotnull(column), expr(origin.precedence)))

    name_with_join_keys = struct("razao_social", "cnpj", *origin.file)
    totals = (
        with_filed_period(name_usage, origin.archive)
        .groupBy(EXPENSE_KEY)
        .agg(
            first_where_not_null("cnpj", "cnpj").alias("first_cnpj"),
            first_where_not_null("razao_social", name_with_join_keys).alias(
                "first_named"
            ),
            *_balance_sum_aggs(),
        )
        .select(*EXPENSE_KEY, *BALANCES, "first_cnpj", "first_named.*")
    )
    salt = salt_by_value("registro_ans")
    return _apply_latest_names(
        totals, _get_latest_names(name_usage, origin, salt), origin, salt
    ).select(
        col("first_cnpj").alias("cnpj"),
        "registro_ans",
        fill_blank_name(col("razao_social")).alias("razao_social"),
        "trimestre",
        "ano",
        *BALANCES,
    )


def consolidate_lines(lines: DataFrame, origin: LineOrigin = STORED_LINES) -> DataFrame:
    """Compute ``clean_lines`` totals per company and filed quarter without shuffling raw lines."""
    return consolidate_sums(
        materialize(aggregate_per_file(lines, origin).filter("is_kept")), origin
    )
