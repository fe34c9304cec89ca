"""Generic, domain-independent column and schema transformations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, min_by, struct
from pyspark.sql.types import StructType


def normalize_headers(
    rows: DataFrame, case_fn: Callable[[str], str] = str.lower
) -> DataFrame:
    """Strip whitespace from the column names and normalize their case."""
    return rows.toDF(*(case_fn(name.strip()) for name in rows.columns))


def coalesce_column_aliases(
    rows: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Coalesce each column's aliases into its canonical name, taking the first non-null value."""
    for canonical_name, variants in aliases.items():
        present_columns = [
            variant for variant in dict.fromkeys(variants) if variant in rows.columns
        ]
        if present_columns:
            first, *others = present_columns
            rows = rows.withColumn(first, coalesce(*present_columns)).drop(*others)
            rows = rows.withColumnRenamed(first, canonical_name)
    return rows


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``. Missing columns and failed casts become null."""

    def column_or_null(name: str) -> Column:
        return col(name) if name in rows.columns else lit(None)

    return rows.select(
        [column_or_null(f.name).try_cast(f.dataType).alias(f.name) for f in schema]
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return conform_to_schema(spark.range(0).select(), struct_type).limit(0)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown for expensive columns filtered on later.

    Pushing a filter below a projection makes Spark evaluate the expression twice. Spark cannot push
    it below a generator, so the columns are produced by a single-row generator.
    """
    rename_map = {f"_new_{name}": name for name in columns}
    computed_df = rows.select(
        "*", inline(array(struct(*columns.values()))).alias(*rename_map)
    )
    return computed_df.drop(*columns).withColumnsRenamed(rename_map)


def drop_all_zero_rows(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop rows where all of the ``measures`` columns are 0."""
    return rows.filter(
        ~reduce(and_, (col(measure).eqNullSafe(0) for measure in measures))
    )


def nulls_last_sort_key(*columns: Column) -> Column:
    """Build a composite sort key that orders by ``columns`` ascending, with nulls last."""
    return struct(*(part for column in columns for part in (column.isNull(), column)))


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` per key and append any ``aggregates`` as columns.

    Null keys form their own group. Partial aggregation means each task shuffles one row per key, so
    hot keys do not cause skew.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    first_rows = rows.groupBy(*keys).agg(
        min_by(struct(*value_columns), order_by).alias("first_row"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    output_columns = (
        column if column in keys else f"first_row.{column}" for column in rows.columns
    )
    return first_rows.select(*output_columns, *aggregates)
