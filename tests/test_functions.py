from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions import dates, money, text
from tests.support import at, frame, collect_tuples

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
labels = st.text("abZ éÖßǆд漢3-'/&\t\n\xa0 ", max_size=12)


def apply_column_function(spark, function, data_type, values):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def decimals(precision, scale):
    max_unscaled = 10**precision - 1
    return st.integers(-max_unscaled, max_unscaled).map(
        lambda unscaled: Decimal(unscaled).scaleb(-scale)
    )


@few_large_examples
@given(st.lists(labels, min_size=60, max_size=60))
@example(
    [
        "usb-c hubs",
        "men's wear",
        "4k tv",
        " two  gaps ",
        "ΟΔΟΣ",
        "x" + " " * 200_000 + "y",
    ]
)
def test_label_normalization_matches_python_string_methods(spark, values):
    assert apply_column_function(spark, text.title_case, "STRING", values) == [
        v.title() for v in values
    ]
    expected = [value.strip().title() for value in values]
    assert (
        apply_column_function(spark, text.clean_category, "STRING", values) == expected
    )


def test_only_null_category_defaults_to_unknown(spark):
    assert apply_column_function(
        spark, text.clean_category, "STRING", [None, "", " \t"]
    ) == ["Unknown", "", ""]


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(cluster_like):
    expected = {
        "2020-01-31T23:30:00-05:00": at("2020-02-01T04:30:00"),
        "2020-01-31T23:30:00+0530": at("2020-01-31T18:00:00"),
        "2020-01-31T23:30+01": at("2020-01-31T22:30:00"),
        "2020-01-31T23:30:00.125Z": at("2020-01-31T23:30:00.125"),
        "2020-01-31 23:30:00": at("2020-01-31T23:30:00"),
        "20240105T101500Z": at("2024-01-05T10:15:00"),
        "2024-01-05T10Z": at("2024-01-05T10:00:00"),
        "2024-01-05T10:15:00,5+01:00": at("2024-01-05T09:15:00.5"),
        "2020-01-31": at("2020-01-31T00:00:00"),
        **dict.fromkeys(
            ["2020", "2020-02-30", "31/01/2020", "2020-01-31T25:00", "now", "", None]
        ),
    }
    assert apply_column_function(
        cluster_like, dates.parse_timestamp, "STRING", expected
    ) == list(expected.values())


def test_utc_day_ignores_session_time_zone(cluster_like):
    timestamps = [at("2024-06-30T23:59:59.999999"), at("1969-12-31T23:59:59.5"), None]
    days = apply_column_function(cluster_like, dates.utc_day, "TIMESTAMP", timestamps)
    assert days == [date(2024, 6, 30), date(1969, 12, 31), None]


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        (money.USD_RATES, "1.08 1 1 1 1"),
        ({"GBP": Decimal("1.270001")}, "1 1 1.270001 1 1"),
    ],
)
def test_only_listed_currencies_are_converted(spark, rates, expected):
    def get_usd_rate(currency):
        return money.usd_rate(money.normalize_currency_code(currency), rates)

    actual = apply_column_function(
        spark, get_usd_rate, "STRING", ["eur", "", "GBP", " EUR", None]
    )
    assert actual == list(map(Decimal, expected.split()))


@few_large_examples
@given(
    st.lists(st.tuples(decimals(10, 2), decimals(14, 4), decimals(5, 2)), min_size=40)
)
@example([(Decimal("99999999.99"), Decimal("9999999999.9999"), Decimal("-999.99"))])
def test_revenue_is_exact_across_full_decimal_range(spark, lines):
    df = frame(spark, "q DECIMAL(10,2), p DECIMAL(14,4), d DECIMAL(5,2)", lines)
    usd = money.to_usd(money.net_amount(df.q, df.p, df.d), money.usd_rate(F.lit("EUR")))
    expected = [
        Fraction(q) * Fraction(p) * (1 - Fraction(d) / 100) * 108 / 100
        for q, p, d in lines
    ]
    assert [Fraction(value) for (value,) in collect_tuples(df.select(usd))] == expected


def test_percentages_are_rounded_once_half_away_from_zero(spark):
    cases = {
        ("12.345", "100"): "12.35%",
        ("-12.345", "100"): "-12.35%",
        ("12.34499999999999", "100"): "12.34%",
        ("1", "-3"): "-33.33%",
        ("-0.001", "100"): "0.00%",
        ("5", "0"): "0.00%",
        ("999999989900000001", "2999999969700000003"): "33.33%",
        ("1000000", "0.00000000001"): "10000000000000000000.00%",
    }
    schema = f"part {money.USD_AMOUNT_TYPE}, whole {money.USD_AMOUNT_TYPE}"
    df = frame(spark, schema, [tuple(map(Decimal, case)) for case in cases])
    percentages_df = df.select(
        money.format_percent(money.rounded_percent_of(df.part, df.whole))
    )
    assert [label for (label,) in collect_tuples(percentages_df)] == list(
        cases.values()
    )


def test_dollar_labels(spark):
    amounts = map(Decimal, ["2.5", "-1249.5", "-0.4", "1234567.49"])
    actual = apply_column_function(
        spark, money.dollar_label, money.USD_AMOUNT_TYPE, amounts
    )
    assert actual == ["$3", "$-1,250", "$0", "$1,234,567"]
