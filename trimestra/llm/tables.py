"""DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from trimestra.storage import materialize

BROADCAST_BYTES = 16 << 20

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def text_hash() -> Column:
    """Return a hash of ``text``, used to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric DataFrame of at most ``BROADCAST_BYTES``.

    Larger DataFrames fall back to a shuffle join, which produces the same rows.
    """
    row_bytes = 8 * (len(df.columns) + 1)
    return broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in this context as soon as it completes."""
    previous = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous)


def filter_docs_by_verdict(
    docs: DataFrame, verdicts: DataFrame, stays: Column
) -> DataFrame:
    """Return the rows of ``docs`` whose verdict satisfies ``stays``, preserving all columns.

    ``verdicts`` must have one row with ``doc_id`` and ``text_hash`` per row of ``docs``. The output
    is deduplicated on those two columns. Only the keys of dropped rows are joined, so the texts
    are not shuffled as long as those keys are small enough to broadcast.
    """
    affected_keys = materialize(
        verdicts.groupBy("doc_id", "text_hash")
        .agg(bool_or(stays).alias("stays"), count("*").alias("copies"))
        .filter("NOT stays OR copies > 1")
    )
    keyed_docs = docs.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )

    def join_on_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys.selectExpr("doc_id AS id", "text_hash AS hash"))
        return keyed_docs.join(keys, expr("doc_id <=> id AND text_hash = hash"), how)

    retained_docs = join_on_keys(affected_keys, "left_anti")
    duplicate_keys = affected_keys.filter("stays")
    if not duplicate_keys.isEmpty():
        retained_docs = retained_docs.union(
            join_on_keys(duplicate_keys, "left_semi").dropDuplicates(
                ["doc_id", "text_hash"]
            )
        )
    return retained_docs.select("row.*")
