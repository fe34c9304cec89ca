"""Parse the company registry and deduplicate it to the latest registration per tax id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, unix_date

from trimestra.functions.periods import parse_date
from trimestra.functions.tax_ids import BLANK_CNPJ, clean_cnpj, cnpj_status
from trimestra.operators.columns import deduplicate_by_key, nulls_last_sort_key
from trimestra.operators.skew import null_safe_lookup_join, salted_join
from trimestra.schemas import COMPANY_COLUMNS


def parse_registrations(registry_raw: DataFrame) -> DataFrame:
    """Rename the raw registry's id column to ``registro_ans`` and parse the registration date."""
    return registry_raw.withColumnRenamed(
        "registro_operadora", "registro_ans"
    ).withColumn("data_registro_ans", parse_date(col("data_registro_ans")))


def get_latest_registrations(
    registrations: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return the latest registration per raw tax id, followed by any ``aggregates``.

    Null dates sort last. Ties are broken by the smallest id, name, category and state, so the
    result does not depend on row order.
    """
    tie_breakers = map(col, ["registro_ans", "razao_social", "modalidade", "uf"])
    newest_first = nulls_last_sort_key(-unix_date("data_registro_ans"), *tie_breakers)
    return deduplicate_by_key(registrations, ["cnpj"], newest_first, **aggregates)


def get_current_companies(registrations: DataFrame) -> DataFrame:
    """Return the deduplicated registry: the company columns of ``get_latest_registrations``."""
    return get_latest_registrations(registrations).select(COMPANY_COLUMNS)


def with_tax_id_status(df: DataFrame) -> DataFrame:
    """Clean ``cnpj`` and add its status, keeping the original as ``cnpj_raw``. Null counts as blank."""
    cnpj = col("cnpj")
    cnpj_columns = {
        "cnpj_raw": cnpj,
        "cnpj": coalesce(clean_cnpj(cnpj), lit(BLANK_CNPJ)),
    }
    return df.withColumns(cnpj_columns).withColumn("cnpj_status", cnpj_status(cnpj))


def find_superseded_ids(registrations: DataFrame) -> DataFrame:
    """Find company ids superseded by a newer registration with the same tax id.

    ``still_listed`` indicates whether the id is still current under another tax id.
    """
    current_companies = get_current_companies(registrations)
    # Wrap the tax id in a struct so that null values match in the join.
    tax_id_sql = "struct(cnpj) AS tax_id"
    id_pairs = registrations.filter(isnotnull("registro_ans")).select(
        "cnpj", "registro_ans"
    )
    superseded = salted_join(
        id_pairs.distinct().selectExpr(tax_id_sql, "registro_ans AS old_id"),
        current_companies.selectExpr(
            tax_id_sql, "registro_ans AS kept_id", "razao_social AS kept_name"
        ),
        key="tax_id",
        scatter_by="old_id",
    ).filter("old_id IS DISTINCT FROM kept_id")
    listed_ids = current_companies.selectExpr(
        "registro_ans AS old_id", "true AS is_listed"
    ).distinct()
    return null_safe_lookup_join(superseded, listed_ids, ["old_id"], "left").selectExpr(
        "tax_id.cnpj",
        "old_id",
        "kept_id",
        "kept_name",
        "is_listed IS NOT NULL AS still_listed",
    )
