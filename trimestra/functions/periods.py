"""Functions for parsing, validating and converting dates, quarters and years."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, floor, lit, pmod, regexp_extract, when

from trimestra.functions.text import INCONSISTENT, NOT_AVAILABLE
from trimestra.functions.urls import base_name

QUARTERS = ["1T", "2T", "3T", "4T"]

# Patterns for the quarter and year in an archive's file name.
_QUARTER_PATTERN = "[0-9]T"
_YEAR_PATTERN = "20[0-9]{2}"


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null for anything else."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def _first_match(text: Column, pattern: str) -> Column:
    extracted = regexp_extract(text, pattern, 0)
    return when(extracted != "", extracted).otherwise(NOT_AVAILABLE)


def period_from_filename(url: Column) -> dict[str, Column]:
    """Extract ``trimestre`` and ``ano`` from a file name like ``1T2025.zip``; each defaults to N/A."""
    filename = base_name(url)
    # Fast path: checking for the standard format is much cheaper than regex extraction.
    is_standard = filename.rlike(f"^{_QUARTER_PATTERN}{_YEAR_PATTERN}")
    return {
        "trimestre": when(is_standard, filename.substr(1, 2)).otherwise(
            _first_match(filename, _QUARTER_PATTERN)
        ),
        "ano": when(is_standard, filename.substr(3, 4)).otherwise(
            _first_match(filename, _YEAR_PATTERN)
        ),
    }


def is_declared_quarter(text: Column) -> Column:
    """Return whether a quarter declared in a file has a prefix of the form ``1T2025``."""
    return text.rlike("^[0-9]T[0-9]{4}")


def is_declared_year(text: Column) -> Column:
    """Return whether a year declared in a file starts with four digits."""
    return text.rlike("^[0-9]{4}")


def check_quarter(text: Column) -> Column:
    """Replace a malformed declared quarter with ``INCONSISTENT``. Nulls are preserved."""
    return when(~is_declared_quarter(text), INCONSISTENT).otherwise(text)


def check_year(text: Column) -> Column:
    """Replace a malformed declared year with ``INCONSISTENT``. Nulls are preserved."""
    return when(~is_declared_year(text), INCONSISTENT).otherwise(text)


def period_key(year: Column, quarter: Column) -> Column:
    """Build a chronologically sortable key like ``2025-1T``. N/A sorts after 4T within a year."""
    return concat(year.cast("string"), lit("-"), quarter)


def quarter_number(year: Column, quarter: Column) -> Column:
    """Return the number of quarters since year 0, so consecutive quarters differ by 1.

    Returns null unless the quarter is 1T to 4T.
    """
    quarter_offset = when(quarter.isin(QUARTERS), F.ascii(quarter) - ord("1"))
    return year.try_cast("bigint") * 4 + quarter_offset


def year_from_quarter_number(number: Column) -> Column:
    """Return the year of a ``quarter_number``."""
    return floor(number / 4).cast("int")


def quarter_from_quarter_number(number: Column) -> Column:
    """Return the quarter (1T to 4T) of a ``quarter_number``."""
    return concat((pmod(number, 4) + 1).cast("string"), lit("T"))


def period_key_from_quarter_number(number: Column) -> Column:
    """Convert a ``quarter_number`` to a ``period_key``."""
    return period_key(
        year_from_quarter_number(number), quarter_from_quarter_number(number)
    )
