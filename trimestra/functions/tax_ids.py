"""Normalization and validation of the CNPJ, Brazil's 14-digit company tax id."""

from functools import reduce
from operator import add, and_, mul

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_replace,
    when,
)

from trimestra.functions.text import INCONSISTENT, VALID

CNPJ_LENGTH = 14
BLANK_CNPJ = "0" * CNPJ_LENGTH

# Standard modulo-11 weights for the two check digits, each applied to the preceding digits.
CHECK_DIGIT_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)


def clean_cnpj(text: Column) -> Column:
    """Strip non-digits and left-pad with zeros to 14, without truncating. Nulls are preserved."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return lpad(digits, greatest(octet_length(digits), lit(CNPJ_LENGTH)), "0")


def cnpj_status(cnpj: Column) -> Column:
    """Validate a cleaned CNPJ's length and check digits, and return its status label.

    An all-zero CNPJ passes validation.
    """
    number = cnpj.try_cast("bigint")
    powers = reversed(range(CNPJ_LENGTH))
    digits = [call_function("div", number, lit(10**power)) % 10 for power in powers]

    def has_valid_check_digit(weights: tuple[int, ...]) -> Column:
        weighted_sum = reduce(add, map(mul, digits, weights))
        # The check digit is the weighted sum's complement modulo 11, with 10 mapped to 0.
        return pmod(-weighted_sum, 11) % 10 == digits[len(weights)]

    has_valid_length = octet_length(cnpj) == CNPJ_LENGTH
    is_valid = reduce(
        and_, map(has_valid_check_digit, CHECK_DIGIT_WEIGHTS), has_valid_length
    )
    return when(is_valid, VALID).when(cnpj.isNotNull(), INCONSISTENT)
