"""Detect and resolve conflicting legal names for the same tax id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    max_by,
    unix_date,
    when,
)

from trimestra.functions.periods import parse_date
from trimestra.functions.tax_ids import BLANK_CNPJ, clean_cnpj
from trimestra.operators.skew import salt_by_position, with_group_aggregates


def aggregate_name_usage(
    lines: DataFrame, group_keys: Sequence[str], position_col: str, *aggregates: Column
) -> DataFrame:
    """Pre-aggregate lines by ``group_keys``, tax id, name and position-based salt.

    Each output row has the cleaned tax id, the minimum ``position_col``, any ``aggregates``, and
    ``recency``: a score that is highest for the latest valid date, with ties going to the earliest
    position, or null if there is no valid date. Aggregating only numeric values lets Spark use a
    hash aggregate instead of a sort aggregate, and leaves far fewer rows for string comparisons.
    """
    epoch_day = unix_date(parse_date(col("dt_registro")))
    recency = epoch_day * expr(f"{2**64}BD") - col(position_col)
    return (
        lines.groupBy(
            *group_keys,
            "cnpj",
            "razao_social",
            salt_by_position(position_col).alias("run"),
        )
        .agg(
            F.min(position_col).alias(position_col),
            F.max(recency).alias("recency"),
            *aggregates,
        )
        .withColumn("cnpj", clean_cnpj(col("cnpj")))
        .drop("run")
    )


def replacement_name(is_candidate: Column) -> Column:
    """Return an aggregate that picks the most recent candidate name, or null if all names match.

    Apply it to the output of ``aggregate_name_usage``.
    """
    name = col("razao_social")
    names_differ = (F.min(name) != F.max(name)) | bool_or(name.isNull())
    return when(names_differ, max_by(name, when(is_candidate, col("recency"))))


def find_name_conflicts(lines: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find cleaned tax ids with multiple names within a group. Null counts as a distinct name."""
    return (
        lines.filter(isnotnull("cnpj"))
        .groupBy(*group_keys, clean_cnpj(col("cnpj")).alias("cnpj"), "razao_social")
        .count()
        .groupBy(*group_keys, "cnpj")
        .agg(count("*").alias("name_count"), F.sum("count").alias("line_count"))
        .filter(col("name_count") > 1)
    )


def repair_names(lines: DataFrame) -> DataFrame:
    """Apply each tax id's latest non-blank name to its lines across all files, and flag changes."""
    name, cnpj = col("razao_social"), col("cnpj")
    with_replacement = with_group_aggregates(
        lines.withColumn("cnpj", clean_cnpj(cnpj)),
        ["cnpj"],
        salt_by_position("line_id"),
        {
            "replacement": replacement_name(
                is_candidate=(name != "") & (cnpj != BLANK_CNPJ)
            )
        },
        source=aggregate_name_usage(lines.filter(cnpj.isNotNull()), [], "line_id"),
    )
    repaired_name = coalesce("replacement", name)
    return with_replacement.withColumns(
        {"razao_social": repaired_name, "was_changed": ~repaired_name.eqNullSafe(name)}
    ).drop("replacement")
