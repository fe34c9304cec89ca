"""Join helpers that preserve parallelism on skewed keys.

Adaptive query execution (AQE) automatically splits hot keys in a join between two scans. It cannot
do so when one side comes directly from an aggregate on the join key, and a window partitioned by
the key cannot be split at all. These helpers cover those cases.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
)

# Maximum number of salt buckets per key.
MAX_SALTS = 4096
# Number of consecutive rows assigned to the same salt bucket.
ROWS_PER_SALT = 4096

_SALT_COL = "_salt"


def salt_by_value(value: Column | str) -> Column:
    """Return a salt hashed from ``value``, which should vary within each group."""
    return pmod(F.hash(value), MAX_SALTS)


def salt_by_position(position_col: str) -> Column:
    """Return a salt shared by runs of consecutive rows, so that only large groups are split."""
    return salt_by_value(expr(f"{position_col} div {ROWS_PER_SALT}"))


def build_salted_aggregates(
    df: DataFrame, keys: Sequence[str], salt: Column, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by ``keys`` and replicate each result once per salt in its group.

    Groups whose aggregates are all null are dropped.
    """
    return (
        df.groupBy(*keys)
        .agg(
            collect_set(salt).alias(_SALT_COL),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .dropna("all", subset=list(aggregates))
        .withColumn(_SALT_COL, explode(_SALT_COL))
    )


def join_salted_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Left join the output of ``build_salted_aggregates`` to ``df``.

    Rows with a null key, or with no matching key and salt, get null aggregates.
    """
    joined_df = df.withColumn(_SALT_COL, salt).join(
        aggregates_df, [*keys, _SALT_COL], "left"
    )
    return joined_df.select(*df.columns, *aggregates_df.drop(*keys, _SALT_COL).columns)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt: Column,
    aggregates: Mapping[str, Column],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but salted to handle skew.

    The aggregates are computed over ``source``, which defaults to ``df``.
    """
    aggregates_df = build_salted_aggregates(
        df if source is None else source, keys, salt, aggregates
    )
    return join_salted_aggregates(df, aggregates_df, keys, salt)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, scatter_by: str
) -> DataFrame:
    """Inner join on ``key``, salting the hot keys of ``df`` and replicating their lookup rows.

    Only the ``MAX_SALTS`` most frequent keys are salted, which bounds the broadcast size. Every
    other key holds less than ``1 / MAX_SALTS`` of the rows and is joined in a single bucket.
    """
    required_salts = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).cast(
        "int"
    )
    key_counts = df.groupBy(key).count().filter(col("count") > ROWS_PER_SALT)
    top_keys = key_counts.orderBy(desc("count"), key).limit(MAX_SALTS)
    hot_keys = broadcast(top_keys.select(key, required_salts.alias("_pieces")))
    salt_count = coalesce("_pieces", lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        _SALT_COL, pmod(F.hash(scatter_by), salt_count)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        _SALT_COL, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, _SALT_COL]).drop(_SALT_COL, "_pieces")


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left, inner, semi or anti join in which null keys match each other.

    Null-safe keys also force a separate shuffle of ``lookup_df``, even if it is an aggregate on
    the same keys, which lets AQE split the hot keys of ``df``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
