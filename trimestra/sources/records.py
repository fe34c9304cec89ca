"""Map blocks of raw CSV records to named columns, using each file's own header."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    posexplode_outer,
)

from trimestra.functions.text import blank_to_null
from trimestra.sources import decoding
from trimestra.sources.files import decode_files

# Maps each output column to its source header names, in priority order.
HeaderAliases = Mapping[str, Sequence[str]]


def header_names(aliases: HeaderAliases) -> frozenset[str]:
    """Return all source header names in ``aliases``."""
    return frozenset().union(*aliases.values())


def _first_non_empty(fields: Sequence[Column]) -> Column:
    """Return the first non-empty field, '' if there is none, or null if all fields are null."""
    return coalesce(*map(blank_to_null, fields[:-1]), *reversed(fields))


def blocks_to_records(
    blocks: DataFrame, aliases: HeaderAliases, keep: Sequence[str]
) -> DataFrame:
    """Explode blocks into one row per record, with ``keep``, ``line_no`` and the aliased columns.

    A column is null if the file has none of its headers, and '' if the field is empty or the record
    is too short. ``keep`` may include ``record_no``, which numbers every record in a file.
    ``line_no`` is null for records with more fields than the header. A block without records
    produces one placeholder row in which both ``line_no`` and ``record_no`` are null.
    """
    struct_fields = {
        name: f"field{index}"
        for index, name in enumerate(sorted(header_names(aliases)))
    }
    column_arrays = (
        coalesce(
            get("columns", array_position("header", name).cast("int") - 1), array()
        )
        for name in struct_fields
    )
    zipped = arrays_zip(
        "field_counts",
        *(c.alias(field) for c, field in zip(column_arrays, struct_fields.values())),
    )
    records = blocks.select("*", posexplode_outer(zipped).alias("offset", "record"))
    return records.withColumn("record_no", expr("records_before + offset + 1")).select(
        *keep,
        expr(
            "CASE WHEN record.field_counts <= size(header) THEN record_no END AS line_no"
        ),
        *(
            _first_non_empty(
                [col(f"record.{struct_fields[name]}") for name in names]
            ).alias(column)
            for column, names in aliases.items()
        ),
    )


def read_csv_records(
    files: DataFrame,
    aliases: HeaderAliases,
    keep: Sequence[str],
    encoding: str,
    header_case: Callable[[str], str],
    delimiter: str | None = None,
) -> DataFrame:
    """Read CSV files into ``blocks_to_records`` rows, trimming and case-normalizing the headers.

    If ``delimiter`` is omitted, it is inferred per file as the most frequent candidate in the
    header line.
    """
    csv_options = {
        "encoding": encoding,
        "delimiter": delimiter,
        "header_case": header_case,
    }
    blocks = decode_files(
        files, partial(decoding.cut_csv_files, **csv_options), header_names(aliases)
    )
    return blocks_to_records(blocks, aliases, keep)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Drop ``blocks_to_records`` rows that are placeholders or have more fields than the header."""
    return records.filter(col("line_no").isNotNull())
