"""Enrich expense rows with company details, using placeholders for unregistered IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from trimestra.functions.tax_ids import BLANK_CNPJ
from trimestra.operators.columns import union_batches
from trimestra.operators.integrity import orphans
from trimestra.schemas import COMPANY_COLUMNS


def placeholder_details() -> dict[str, Column]:
    """Return the default column values published for a company missing from the registry."""
    return {
        "cnpj": lit(BLANK_CNPJ),
        "razao_social": expr("concat('Operadora ', registro_ans)"),
        "modalidade": lit("Desconhecida"),
        "uf": lit("XX"),
    }


def add_placeholder_companies(
    companies: DataFrame, *expense_tables: DataFrame
) -> DataFrame:
    """Append a company row flagged ``is_placeholder`` for each unregistered ID with expenses."""
    company_ids = union_batches(
        table.select("registro_ans") for table in expense_tables
    ).distinct()
    placeholders = orphans(company_ids, companies).withColumns(placeholder_details())
    return union_batches(
        df.select(*COMPANY_COLUMNS, lit(df is placeholders).alias("is_placeholder"))
        for df in (companies, placeholders)
    )


def with_company_details(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Left join the company columns. Unmatched rows get placeholders where defined, else nulls."""
    lookup_df = companies.withColumn("is_listed", lit(True))
    details = {
        column: when(col("is_listed"), col(column)).otherwise(placeholder)
        for column, placeholder in placeholder_details().items()
        if column in companies.columns
    }
    return (
        df.join(lookup_df, "registro_ans", "left")
        .withColumns(details)
        .drop("is_listed")
    )


def with_company_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the company name, or a placeholder name, right after the ID column."""
    other_columns = [column for column in df.columns if column != "registro_ans"]
    enriched_df = with_company_details(
        df, companies.select("registro_ans", "razao_social")
    )
    return enriched_df.select("registro_ans", "razao_social", *other_columns)
