"""Tests for column expressions. All tax IDs and malformed values are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests.support import to_decimal, settings
from trimestra.functions import measures, numbers, periods, tax_ids, text, urls

MAX_AMOUNT = Decimal("9999999999999999.99")
amount_strategy = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=2)
few_examples = examples(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_function(spark, function, inputs, arrow_type=pa.string()):
    """Apply a column function and return a dict mapping each input to its result."""
    df = spark.createDataFrame(pa.table({"value": pa.array(inputs, arrow_type)}))
    return dict(df.select("value", function(col("value"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_decimal_comma_amounts(any_mode):
    valid = {"1234,56": "1234.56", "12.50": "12.5", " -1,005 ": "-1.01", ",5": "0.5"}
    valid |= {
        "1,20E+03": 1200,
        "1" + "0" * 20_000 + "e-20000": 1,
        ",000000000125e10": "1.25",
    }
    valid |= dict.fromkeys(["1e-10000", "1e-999999999", "0e50", "-0,0e" + "9" * 400], 0)
    invalid = [None, "", "1.234,56", "NaN", "R$ 5,00", "1\n", "١٢", "9" * 17 + ",00"]
    invalid += ["1e16", "1e99999", "1e" + "9" * 400, "e50", "0e"]
    expected = {key: to_decimal(value) for key, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        evaluate_function(any_mode, numbers.parse_decimal_comma, expected) == expected
    )


def test_brazilian_amounts_treat_all_dots_as_thousands_separators(spark):
    expected = {"1.234,56": to_decimal("1234.56"), "12.50": 1250, "x": 0, None: 0}
    actual = evaluate_function(
        spark, lambda raw: numbers.coerce_amount(numbers.from_brazilian(raw)), expected
    )
    assert actual == expected


def test_coerce_integer_truncates_and_defaults_invalid_values_to_zero(any_mode):
    expected = {
        "000477": 477,
        "12.9": 12,
        "-12.9": -12,
        " 1.5e2 ": 150,
        "0." + "9" * 30: 0,
    }
    expected |= {str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([None, "", "s/n", "1,0", str(2**63), "1e19"], 0)
    assert evaluate_function(any_mode, numbers.coerce_integer, expected) == expected


@few_examples
@given(
    st.lists(
        st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=4) | amount_strategy, min_size=30
    )
)
def test_amounts_round_half_away_from_zero(spark, amounts):
    expected = {
        f"{v:f}".replace(".", ","): v.quantize(MAX_AMOUNT, ROUND_HALF_UP)
        for v in amounts
    }
    assert evaluate_function(spark, numbers.parse_decimal_comma, expected) == expected


def test_tax_ids_are_zero_padded_but_never_truncated(spark):
    expected = {
        "11.222.333/0001-81": "11222333000181",
        "191": "00000000000191",
        None: None,
    }
    expected |= {"": "0" * 14, "isento ٣": "0" * 14, "1" * 15: "1" * 15}
    assert evaluate_function(spark, tax_ids.clean_cnpj, expected) == expected


def test_exactly_one_pair_of_check_digits_is_valid(any_mode):
    candidates = [
        f"{base}{digits:02}"
        for base in ("112223330001", "0" * 12)
        for digits in range(100)
    ]
    status = evaluate_function(
        any_mode, tax_ids.cnpj_status, [*candidates, "011222333000181", "1" * 25, None]
    )
    assert {cnpj for cnpj in status if status[cnpj] == "Válido"} == {
        "11222333000181",
        "0" * 14,
    }
    assert (status[None], status["1" * 25]) == (None, "Inconsistente")


def test_parse_date_accepts_only_strict_iso_dates(any_mode):
    invalid = [
        None,
        "2023-02-29",
        "2020-2-3",
        "2020-02-03 00:00",
        " 2020-02-03",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate_function(any_mode, periods.parse_date, expected) == expected


def test_period_is_parsed_from_filename_only(spark):
    expected = {
        "x/2019/3T2025.zip": ["3T", "2025"],
        "2024-3T-4T-2025.zip": ["3T", "2024"],
        "1T/1t2025.zip": ["N/A", "2025"],
        "1T1999.zip": ["1T", "N/A"],
    }
    actual = evaluate_function(
        spark, lambda url: array(*periods.period_from_filename(url).values()), expected
    )
    assert actual == expected


def test_quarter_and_year_are_validated_by_prefix(spark):
    quarters = {
        "9T2025x": "9T2025x",
        "1T": "Inconsistente",
        " 1T2025": "Inconsistente",
        None: None,
    }
    years = {"20251": "20251", "25": "Inconsistente", "": "Inconsistente", None: None}
    assert evaluate_function(spark, periods.check_quarter, quarters) == quarters
    assert evaluate_function(spark, periods.check_year, years) == years


def test_fill_blank_name_replaces_only_empty_strings(spark):
    expected = {"": "Razão Social Não Informada", " ": " ", None: None}
    assert evaluate_function(spark, text.fill_blank_name, expected) == expected


def test_formats_currency_tooltip_and_plain_amounts(any_mode):
    expected = {
        to_decimal("1234567.50"): ["R$\xa01.234.567,50", "1234567,50 R$", "1234567.50"],
        to_decimal("-0.50"): ["-R$\xa00,50", "-0,50 R$", "-0.50"],
        to_decimal(0): ["R$\xa00,00", "0,00 R$", "0.00"],
        MAX_AMOUNT: [
            "R$\xa09.999.999.999.999.999,99",
            "9999999999999999,99 R$",
            str(MAX_AMOUNT),
        ],
    }

    def apply_formats(value):
        return array(
            text.format_currency(value),
            text.format_tooltip_amount(value),
            text.format_plain_amount(value),
        )

    assert (
        evaluate_function(any_mode, apply_formats, expected, pa.decimal128(18, 2))
        == expected
    )


def test_url_resolution_follows_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/.": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q/r#s",
        "": "http://a/b/c/d;p?q/r",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "g;x=1/../y": "http://a/b/c/y",
        "..g/.h": "http://a/b/c/..g/.h",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "HTTP://X/a//b/../C": "HTTP://X/a//C",
    }

    def make_resolver(base_url):
        return lambda href: urls.without_dot_segments(
            urls.absolute_url(lit(base_url), href)
        )

    assert (
        evaluate_function(spark, make_resolver("http://a/b/c/d;p?q/r"), expected)
        == expected
    )
    assert evaluate_function(spark, make_resolver("http://a"), ["g"]) == {
        "g": "http://a/g"
    }


@few_examples
@given(st.lists(st.tuples(amount_strategy.filter(bool), amount_strategy), min_size=20))
def test_growth_percent_is_exact_across_full_decimal_range(spark, pairs):
    pairs += [
        (to_decimal(200), to_decimal("200.01")),
        (to_decimal("0.01"), MAX_AMOUNT),
        (-MAX_AMOUNT, MAX_AMOUNT),
    ]
    df = spark.createDataFrame(pairs, "base decimal(18,2), amount decimal(18,2)")
    rows = df.withColumn(
        "growth", measures.growth_percent(df.base, df.amount)
    ).collect()
    for base, amount, growth in rows:
        basis_points = Fraction(amount - base) / Fraction(base) * 10_000
        assert growth * 100 == int(
            basis_points + Fraction(1 if basis_points > 0 else -1, 2)
        )


def test_mean_floor_rounds_toward_negative_infinity(spark):
    expected = {
        to_decimal("0.05"): to_decimal("0.01"),
        to_decimal("-0.04"): to_decimal("-0.02"),
        to_decimal(3): 1,
    }
    mean_of_three = partial(measures.mean_floor, count=lit(3))
    assert (
        evaluate_function(spark, mean_of_three, expected, pa.decimal128(28, 2))
        == expected
    )
