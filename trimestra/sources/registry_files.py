"""Read published registry files: semicolon-delimited Latin-1 CSV with inconsistent headers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trimestra.functions.numbers import parse_digits
from trimestra.functions.periods import parse_date
from trimestra.functions.text import blank_to_null
from trimestra.sources.records import read_csv_records, filter_valid_records

# Source header names (trimmed and uppercased) for each registry column, in priority order.
REGISTRY_HEADER_ALIASES = {
    "registro_ans": ["REGISTRO_OPERADORA"],
    "cnpj": ["CNPJ"],
    "razao_social": ["RAZÃO_SOCIAL", "RAZAO_SOCIAL"],
    "modalidade": ["MODALIDADE"],
    "uf": ["UF"],
    "data_registro_ans": ["DATA_REGISTRO_ANS"],
}


def read_registry_records(files: DataFrame) -> DataFrame:
    """Read registry records as raw strings, converting blanks to null and parsing the date."""
    records = read_csv_records(
        files, REGISTRY_HEADER_ALIASES, ["url"], "latin-1", str.upper, delimiter=";"
    )
    column_exprs = {
        column: blank_to_null(col(column)) for column in REGISTRY_HEADER_ALIASES
    }
    column_exprs["data_registro_ans"] = parse_date(col("data_registro_ans"))
    return filter_valid_records(records).withColumns(column_exprs).drop("line_no")


def parse_registrations(files: DataFrame) -> DataFrame:
    """Parse registry files into registrations. Non-numeric company IDs become null."""
    company_id = parse_digits(col("registro_ans"), 18, "bigint")
    return (
        read_registry_records(files).drop("url").withColumn("registro_ans", company_id)
    )
