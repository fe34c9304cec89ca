"""Numeric parsing functions. None of them raise on invalid input, regardless of ANSI mode."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    replace,
    substring_index,
    when,
)

from trimestra.schemas import MONEY_TYPE

# Validate with a regex before casting: a failed cast costs an exception per value, and casts also
# accept non-ASCII digits and exponents that take minutes to expand.
_COMMA_CENTS_PATTERN = r"^-?[0-9]{1,16},[0-9][0-9]\z"
_PLAIN_NUMBER_PATTERN = r"^ *+[+-]?+[0-9]++\.?+[0-9]*+ *+\z"
_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# This magnitude overflows every target type used here, and its reciprocal rounds to 0.
_MAX_MAGNITUDE = 1e24


def _sanitize_numeric_text(text: Column) -> Column:
    """Return the numeric string, '0' if it is zero or underflows, or null if invalid or too large."""
    magnitude = F.abs(text.try_cast("double"))
    return when(
        text.rlike(_NUMBER_PATTERN),
        when(magnitude < 1 / _MAX_MAGNITUDE, "0").when(
            magnitude < _MAX_MAGNITUDE, text
        ),
    )


def parse_amount(text: Column) -> Column:
    """Parse a decimal-point amount, rounding half away from zero to cents.

    Returns null on invalid input or overflow.
    """
    return _sanitize_numeric_text(text).try_cast(MONEY_TYPE)


def zero_if_null(number: Column) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def coerce_amount(text: Column) -> Column:
    """Parse an amount with ``parse_amount``, defaulting to 0 if it cannot be parsed."""
    return zero_if_null(parse_amount(text))


def coerce_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse a decimal-point number and truncate it; return 0 on null, invalid input or overflow.

    Company ids are parsed this way, so all unparseable ids map to company 0.
    """
    plain = substring_index(text, ".", 1).try_cast(integer_type)
    scientific = (
        _sanitize_numeric_text(text).try_cast("decimal(38,19)").try_cast(integer_type)
    )
    return zero_if_null(
        when(text.rlike(_PLAIN_NUMBER_PATTERN), plain).otherwise(scientific)
    )


def parse_digits(text: Column, max_digits: int, integer_type: str) -> Column:
    """Parse a string of 1 to ``max_digits`` digits as an integer; return null for anything else."""
    return when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast(integer_type))


def from_decimal_comma(text: Column) -> Column:
    """Convert ``1234,56`` to ``1234.56``.

    A thousands separator, as in ``1.234,56``, makes the result unparseable.
    """
    return replace(text, lit(","), lit("."))


def parse_decimal_comma(text: Column) -> Column:
    """Parse a decimal-comma amount like ``parse_amount``.

    The common format, with two decimal places, is parsed directly as integer cents.
    """
    cents = replace(text, lit(",")).try_cast("bigint")
    fast_path = when(
        text.rlike(_COMMA_CENTS_PATTERN), (cents * Decimal("0.01")).try_cast(MONEY_TYPE)
    )
    return fast_path.otherwise(parse_amount(from_decimal_comma(text)))


def from_brazilian(text: Column) -> Column:
    """Convert ``1.234,56`` to ``1234.56``.

    Every dot is treated as a thousands separator, so ``12.50`` becomes 1250.
    """
    return from_decimal_comma(replace(text, lit(".")))


def clamp_negative(amount: Column) -> Column:
    """Replace negative and null amounts with 0."""
    return greatest(amount, lit(0))


# Maps each number format to the function that normalizes it to decimal-point notation.
NUMBER_FORMATS = {
    "brazilian": from_brazilian,
    "decimal_comma": from_decimal_comma,
    "decimal_point": lambda text: text,
}
