"""Read filing archives: ZIP files of Latin-1 CSV members with varying delimiters and headers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    lit,
    size,
    when,
)

from trimestra.sources import decoding
from trimestra.sources.files import decode_files
from trimestra.sources.records import (
    HeaderAliases,
    header_names,
    blocks_to_records,
    filter_valid_records,
)

# Source header names for each ledger column, in priority order. Matching is case-sensitive.
LEDGER_HEADER_ALIASES = {
    "reg_ans": ["REG_ANS"],
    "vl_saldo_inicial": ["VL_SALDO_INICIAL"],
    "vl_saldo_final": ["VL_SALDO_FINAL", "VALOR"],
    "cnpj": ["CNPJ_OPERADORA", "CNPJ"],
    "razao_social": ["RAZAO_SOCIAL", "NM_RAZAO_SOCIAL"],
    "dt_registro": ["DT_REGISTRO"],
}
REQUIRED_COLUMNS = ["reg_ans", "vl_saldo_inicial", "vl_saldo_final"]
FAILURE_COLUMNS = ["url", "member_no", "member_name", "error_kind", "detail"]


def _decode_member_blocks(
    archives: DataFrame, aliases: HeaderAliases, headers_only: bool = False
) -> DataFrame:
    splitter = partial(decoding.cut_archives, headers_only=headers_only)
    return decode_files(archives, splitter, header_names(aliases), divisible=True)


def _fail_incomplete_members(blocks: DataFrame) -> DataFrame:
    """Replace the blocks of each member missing a required column with a single failure block."""
    header = coalesce("header", array())
    missing_columns = concat_ws(
        ", ",
        *(
            when(~arrays_overlap(header, lit(names)), " or ".join(names))
            for names in map(LEDGER_HEADER_ALIASES.get, REQUIRED_COLUMNS)
        ),
    )
    is_incomplete = col("error_kind").isNull() & (col("lacking") != "")
    detail = concat(lit("the header lacks "), "lacking")
    return (
        blocks.withColumn("lacking", missing_columns)
        .filter((col("records_before") == 0) | ~is_incomplete)
        .withColumns(
            {
                "error_kind": when(is_incomplete, "missing_column").otherwise(
                    col("error_kind")
                ),
                "detail": when(is_incomplete, detail).otherwise(col("detail")),
                "field_counts": when(~is_incomplete, col("field_counts")),
            }
        )
    )


def scan_archives(archives: DataFrame, headers_only: bool = False) -> DataFrame:
    """Decode a set of archives in a single pass.

    Split the result with ``extract_ledger_lines`` and ``extract_failures``. Every CSV member
    produces at least one row, and a failed archive or member never affects the others.
    With ``headers_only``, all failures are still detected but no lines are parsed.
    """
    blocks = _fail_incomplete_members(
        _decode_member_blocks(archives, LEDGER_HEADER_ALIASES, headers_only)
    )
    return blocks_to_records(
        blocks, LEDGER_HEADER_ALIASES, keep=[*FAILURE_COLUMNS, "published_at"]
    )


def extract_ledger_lines(scan: DataFrame) -> DataFrame:
    """Return the raw ledger lines from a scan."""
    return filter_valid_records(scan).drop("error_kind", "detail", "published_at")


def extract_failures(scan: DataFrame) -> DataFrame:
    """Return the archives and members that failed to load, with their error details."""
    return scan.filter(col("error_kind").isNotNull()).select(FAILURE_COLUMNS)


def any_member_loaded(scan: DataFrame) -> bool:
    """Return whether at least one member was read successfully, even if it has no lines."""
    return not scan.filter(col("error_kind").isNull()).isEmpty()


def summarize_member_layouts(archives: DataFrame) -> DataFrame:
    """Count members, archives, records and ragged records by delimiter and header."""
    blocks = _decode_member_blocks(archives, aliases={}).filter(
        col("header").isNotNull()
    )
    header_size = size("header")
    counts = {
        "member_count": (col("records_before") == 0).cast("int"),
        "record_count": size("field_counts"),
        "long_records": size(
            F.filter("field_counts", lambda field_count: field_count > header_size)
        ),
        "short_records": size(
            F.filter("field_counts", lambda field_count: field_count < header_size)
        ),
    }
    member_count, *record_counts = (F.sum(name).alias(name) for name in counts)
    return (
        blocks.withColumns(counts)
        .groupBy("delimiter", array_join("header", "|").alias("header_names"))
        .agg(member_count, count_distinct("url").alias("archive_count"), *record_counts)
    )
