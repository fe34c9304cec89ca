"""Data quality reports on what the cleaning rules silently change, merge or drop in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    substring,
    when,
    xxhash64,
)

from trimestra.functions.numbers import (
    clamp_negative,
    coerce_amount,
    from_brazilian,
    from_decimal_comma,
    zero_if_null,
)
from trimestra.functions.periods import is_declared_quarter, is_declared_year
from trimestra.functions.tax_ids import BLANK_CNPJ, clean_cnpj
from trimestra.operators.history import lag_by_quarters, filter_calendar_quarters
from trimestra.operators.ledger import (
    parse_company_id,
    parse_balance,
    quarter_totals,
    with_filed_period,
)
from trimestra.operators.skew import null_safe_lookup_join
from trimestra.schemas import (
    EXPENSE_SORT_COLUMNS,
    MONEY_GRAND_TOTAL_TYPE,
    MONEY_SUM_TYPE,
)


def count_declared_period_errors(lines: DataFrame) -> DataFrame:
    """Count lines per CSV file whose declared period is malformed or differs from the archive's."""
    file_key = ["archive_url", "member_name"]
    period_counts = lines.groupBy(
        *file_key,
        col("trimestre").alias("declared_quarter"),
        col("ano").alias("declared_year"),
    ).count()
    declared_quarter = col("declared_quarter")
    is_period_mismatch = substring(declared_quarter, 1, 6) != concat("trimestre", "ano")
    count_conditions = {
        "line_count": lit(True),
        "bad_quarter_lines": ~is_declared_quarter(declared_quarter),
        "bad_year_lines": ~is_declared_year(col("declared_year")),
        "other_period_lines": is_declared_quarter(declared_quarter)
        & is_period_mismatch,
    }
    count_aggs = (
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    )
    return (
        with_filed_period(period_counts)
        .groupBy(*file_key, "trimestre", "ano")
        .agg(*count_aggs)
    )


def find_ambiguous_amounts(lines: DataFrame) -> DataFrame:
    """Return lines whose closing balance changes if dots are parsed as thousands separators."""
    raw_balance = col("vl_saldo_final")
    return (
        lines.filter(raw_balance.contains("."))
        .select(
            "line_id",
            raw_balance,
            coerce_amount(from_decimal_comma(raw_balance)).alias("comma_value"),
            coerce_amount(from_brazilian(raw_balance)).alias("brazilian_value"),
        )
        .filter(col("comma_value") != col("brazilian_value"))
    )


def build_archive_quality_report(lines: DataFrame) -> DataFrame:
    """Count invalid IDs, invalid or negative amounts, zero balances and duplicates per archive.

    Duplicates are detected with a 128-bit hash of all fields to avoid shuffling long labels.
    """
    fields = [name for name in lines.columns if name not in ("line_id", "archive_url")]
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hash_inputs = [*fields, *map(isnull, fields)]
    distinct_lines = lines.groupBy(
        "archive_url",
        xxhash64(*hash_inputs),
        xxhash64(*reversed(hash_inputs)),
        (parse_company_id() == 0).alias("has_bad_id"),
        (clamp_negative(parse_balance("vl_saldo_inicial")) > 0).alias("has_opening"),
        parse_balance("vl_saldo_final").alias("closing"),
    ).count()
    occurrences = col("count")
    closing_balance = col("closing")
    count_conditions = {
        "line_count": lit(True),
        "bad_id_lines": col("has_bad_id"),
        "bad_amount_lines": closing_balance.isNull(),
        "negative_lines": closing_balance < 0,
        "dropped_lines": ~col("has_opening") & (clamp_negative(closing_balance) == 0),
    }
    return distinct_lines.groupBy("archive_url").agg(
        *(
            F.sum(when(condition, occurrences).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.sum(occurrences - 1).alias("repeated_lines"),
        F.sum(clamp_negative(closing_balance) * occurrences)
        .cast(MONEY_SUM_TYPE)
        .alias("valor_despesas"),
    )


def find_balance_discontinuities(lines: DataFrame) -> DataFrame:
    """Return company-quarters whose opening balance differs from the previous quarter's closing."""
    totals = filter_calendar_quarters(quarter_totals(lines)).filter(
        col("registro_ans") != 0
    )
    difference = col("opening_total") - col("previous_closing")
    return (
        totals.select(
            *EXPENSE_SORT_COLUMNS,
            col("vl_saldo_inicial").alias("opening_total"),
            lag_by_quarters(1).alias("previous_closing"),
        )
        .withColumn("difference", difference.cast(MONEY_GRAND_TOTAL_TYPE))
        .filter(col("difference") != 0)
    )


def recover_company_ids(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Look up lines with unknown company IDs by tax ID, recovering the ID for unique matches."""
    cnpj = clean_cnpj(col("cnpj")).alias("cnpj")
    unmatched_lines = (
        lines.filter(col("cnpj").isNotNull())
        .select("line_id", parse_company_id().alias("filed_id"), "cnpj")
        .join(companies.selectExpr("registro_ans AS filed_id"), "filed_id", "left_anti")
        .withColumn("cnpj", cnpj)
        .filter(col("cnpj") != BLANK_CNPJ)
    )
    tax_id_lookup = companies.groupBy(cnpj).agg(
        count("*").alias("holders"),
        when(count("*") == 1, F.min("registro_ans")).alias("registro_ans"),
    )
    candidate_count = zero_if_null(col("holders")).alias("candidate_count")
    return null_safe_lookup_join(
        unmatched_lines, tax_id_lookup, ["cnpj"], "left"
    ).select("line_id", "filed_id", "cnpj", candidate_count, "registro_ans")
