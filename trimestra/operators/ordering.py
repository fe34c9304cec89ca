"""Global row numbering, ranking and pagination without moving all rows to a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from trimestra.operators.skew import salt_by_position, with_group_aggregates
from trimestra.storage import materialize

SortOrder = Sequence[Column | str]

# Maximum offset + limit for which a page is selected in a single task.
MAX_SHALLOW_PAGE_ROWS = 10_000


def sort_into_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and materialize the rows, adding ``slice_no`` and ``place``.

    ``slice_no`` is the partition id, and ``place`` increases consecutively within a partition.
    Partition boundaries are sampled, so materializing keeps them stable across actions and retries.
    """
    position_columns = {
        "slice_no": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(position_columns))


def add_row_numbers(df: DataFrame, order: SortOrder) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based ``row_no`` assigned in ``order``, and the total row count.

    Only one summary row per partition is collected to the driver, to compute partition offsets.
    """
    sorted_df = sort_into_partitions(df, order)
    partition_stats = (
        sorted_df.groupBy("slice_no").agg(F.min("place"), F.count("*")).collect()
    )
    offsets, total = [], 0
    for partition_id, min_position, count in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [total + 1 - min_position]
        total += count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "slice_no")
    return sorted_df.select(*df.columns, (col("place") + offset).alias("row_no")), total


def rank_rows(df: DataFrame, measures: Sequence[str], key: str) -> DataFrame:
    """Add ``ranking`` by descending ``measures``; ties share a rank and leave a gap after it.

    The unique ``key`` does not affect the ranks; it spreads large groups of ties across partitions.
    """
    numbered_df, _ = add_row_numbers(df, [*map(desc, measures), key])
    tie_rank_agg = {"tied_at": when(F.count("*") > 1, F.min("row_no"))}
    with_tie_ranks = with_group_aggregates(
        numbered_df.withColumn("score", struct(*measures)),
        ["score"],
        salt_by_position("row_no"),
        tie_rank_agg,
    )
    return with_tie_ranks.select(
        *df.columns, coalesce("tied_at", "row_no").alias("ranking")
    )


def top_k_order(measure: str, key: str) -> list[Column]:
    """Return the top-k sort order: ``measure`` descending, then ``key`` ascending, nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(key)]


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest ``measure``, in descending order."""
    return df.orderBy(top_k_order(measure, key)).limit(k)


def add_item_numbers(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``item_no`` using an unpartitioned window. The input must already be limited in size."""
    return df.withColumn("item_no", row_number().over(Window.orderBy(*order)))


def validate_pagination(page: int, page_size: int) -> None:
    """Raise ``ValueError`` if the page or page size is less than 1."""
    if page < 1 or page_size < 1:
        raise ValueError(
            f"page and page size must be at least 1, not {page} and {page_size}"
        )


def get_page(df: DataFrame, order: SortOrder, page: int, page_size: int) -> DataFrame:
    """Return one sorted page of rows. Deep pages use distributed row numbering."""
    validate_pagination(page, page_size)
    offset = (page - 1) * page_size
    page_end = page * page_size
    if page_end <= MAX_SHALLOW_PAGE_ROWS:
        return df.orderBy(*order).offset(offset).limit(page_size)
    numbered_df, _ = add_row_numbers(df, order)
    page_df = numbered_df.filter(col("row_no").between(offset + 1, page_end))
    return page_df.orderBy("row_no").drop("row_no")


def with_pagination(df: DataFrame, order: SortOrder, page_size: int) -> DataFrame:
    """Prepend the ``row_no``, ``page`` and ``total_pages`` columns."""
    validate_pagination(1, page_size)
    numbered_df, total = add_row_numbers(df, order)
    return numbered_df.select(
        "row_no",
        expr(f"(row_no - 1) div {page_size} + 1").alias("page"),
        lit((total + page_size - 1) // page_size).cast("bigint").alias("total_pages"),
        *df.columns,
    )
