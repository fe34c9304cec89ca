"""Group company IDs that are linked by a shared tax ID across re-registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from trimestra.functions.numbers import zero_if_null
from trimestra.functions.tax_ids import BLANK_CNPJ, clean_cnpj
from trimestra.operators.columns import union_batches
from trimestra.operators.components import find_connected_components
from trimestra.operators.skew import salt_by_value, with_group_aggregates
from trimestra.storage import materialize


def _links(registrations: DataFrame) -> DataFrame:
    """Link each company ID to the smallest one with the same tax ID, avoiding all-pairs edges."""
    nodes = registrations.select(
        col("registro_ans").alias("node"), clean_cnpj(col("cnpj")).alias("cnpj")
    ).filter(col("cnpj") != BLANK_CNPJ)
    parent_agg = {"parent": when(F.min("node") < F.max("node"), F.min("node"))}
    edges = with_group_aggregates(nodes, ["cnpj"], salt_by_value("node"), parent_agg)
    return edges.filter(col("node") > col("parent"))


def build_lineage_groups(registrations: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each registered ID with its group's smallest ID, member count and total expenses."""
    components = find_connected_components(_links(registrations))
    combined_df = union_batches(
        [
            registrations.selectExpr("registro_ans", "registro_ans AS group_id"),
            components.selectExpr("node AS registro_ans", "parent AS group_id"),
            expenses.select("registro_ans", "valor_despesas"),
        ]
    )
    members = materialize(
        combined_df.groupBy("registro_ans")
        .agg(
            F.min("group_id").alias("group_id"), F.sum("valor_despesas").alias("total")
        )
        .filter(isnotnull("group_id"))
    )
    group_stats = when(
        count("*") > 1, expr("struct(count(*) AS size, sum(total) AS total)")
    )
    enriched_df = with_group_aggregates(
        members, ["group_id"], salt_by_value("registro_ans"), {"shared": group_stats}
    )
    return enriched_df.select(
        "registro_ans",
        "group_id",
        coalesce("shared.size", lit(1)).alias("group_size"),
        zero_if_null(coalesce("shared.total", "total")).alias("group_total"),
    )
