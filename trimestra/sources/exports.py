"""Read reporting table exports from any installation: UTF-8 CSV files of unknown dialect."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, when

from trimestra.datasets import MART
from trimestra.functions.numbers import NUMBER_FORMATS, coerce_amount, coerce_integer
from trimestra.functions.text import blank_to_null
from trimestra.functions.urls import base_name, dir_name
from trimestra.schemas import AMOUNT_COLUMNS, MART_HEADERS
from trimestra.sources.files import land_files
from trimestra.sources.records import read_csv_records, filter_valid_records
from trimestra.storage import materialize

# Export file name pattern. The wildcard matches the timestamp that database clients append.
EXPORT_FILE_GLOB = f"{MART}*.csv"

EXPORT_HEADER_ALIASES = {
    column: [header.lower()] for column, header in MART_HEADERS.items()
}


def first_export_per_folder(
    files: DataFrame, name_glob: str = EXPORT_FILE_GLOB
) -> DataFrame:
    """Return each folder's first file by name that matches ``name_glob`` (``*`` wildcards only)."""
    pattern = "(?s)^" + ".*".join(map(re.escape, name_glob.split("*"))) + r"\z"
    path = col("file_path")
    matching_files = files.filter(base_name(path).rlike(pattern))
    first_paths = matching_files.groupBy(dir_name(path)).agg(
        F.min(path).alias("file_path")
    )
    return matching_files.join(materialize(first_paths), "file_path", "left_semi")


def _read_export_records(files: DataFrame) -> DataFrame:
    metadata_columns = ["file_path", "delimiter", "header"]
    return filter_valid_records(
        read_csv_records(
            files, EXPORT_HEADER_ALIASES, metadata_columns, "utf-8-sig", str.lower
        )
    )


def read_raw_exports(files: DataFrame) -> DataFrame:
    """Read export records as string columns named after their headers, with blanks as null."""
    return _read_export_records(files).select(
        "file_path",
        "line_no",
        "delimiter",
        *(
            blank_to_null(col(column)).alias(name)
            for column, [name] in EXPORT_HEADER_ALIASES.items()
        ),
    )


def load_exports(files: DataFrame, number_format: str = "brazilian") -> DataFrame:
    """Load each folder's first export as typed rows, dropping rows without a company name.

    Unparseable numbers become 0, and columns missing from the file are null. ``has_state_column``
    distinguishes a missing state column from an empty state value.
    """
    if number_format not in NUMBER_FORMATS:
        raise ValueError(f"number_format must be one of {sorted(NUMBER_FORMATS)}")
    normalize_number = NUMBER_FORMATS[number_format]
    numeric_exprs = {
        "registro_ans": coerce_integer(normalize_number(col("registro_ans"))),
        "ano": coerce_integer(normalize_number(col("ano")), "int"),
        **{
            column: coerce_amount(normalize_number(col(column)))
            for column in AMOUNT_COLUMNS
        },
    }
    column_exprs = {
        column: blank_to_null(col(column)) for column in EXPORT_HEADER_ALIASES
    }
    column_exprs |= {
        name: when(col(name).isNotNull(), expr) for name, expr in numeric_exprs.items()
    }
    column_exprs["has_state_column"] = array_contains("header", "uf")
    records = _read_export_records(land_files(first_export_per_folder(files)))
    return (
        records.withColumns(column_exprs)
        .drop("delimiter", "header")
        .dropna(subset="razao_social")
    )
