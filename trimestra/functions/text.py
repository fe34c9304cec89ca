"""Label constants and functions that format amounts and periods for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, replace, translate, when

# Labels that appear in published data.
VALID = "Válido"
INCONSISTENT = "Inconsistente"
NOT_AVAILABLE = "N/A"
NAME_NOT_GIVEN = "Razão Social Não Informada"
UNKNOWN_COMPANY = "Operadora desconhecida"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return when(text != "", text)


def fill_blank_name(name: Column, label: str = NAME_NOT_GIVEN) -> Column:
    """Replace an empty name with ``label``. Null means the file has no names and is preserved."""
    return when(name == "", label).otherwise(name)


def format_plain_amount(amount: Column) -> Column:
    """Format an amount as ``1234567.50``."""
    return amount.cast("decimal(38,2)").cast("string")


def format_tooltip_amount(amount: Column) -> Column:
    """An amount like ``1234567,50 R$``."""
    return concat(replace(format_plain_amount(amount), lit("."), lit(",")), lit(" R$"))


def format_currency(amount: Column) -> Column:
    """An amount like ``R$ 1.234.567,50`` or ``-R$ 0,50``, whatever the machine's locale."""
    sign = when(amount < 0, "-").otherwise("")
    digits = translate(format_number(F.abs(amount), 2), ",.", ".,")
    return concat(sign, lit("R$\N{NO-BREAK SPACE}"), digits)


def format_period(year: Column, quarter: Column) -> Column:
    """Format a period as ``2025/1Tº``."""
    return concat(year.cast("string"), lit("/"), quarter, lit("º"))
