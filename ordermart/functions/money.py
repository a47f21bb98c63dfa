"""Pricing arithmetic and currency formatting.

Amounts are decimals, so sums do not depend on partitioning and equal totals compare equal. The
types are chosen so that local amount times rate fits in precision 38 without losing scale.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import non_empty_or

LOCAL_AMOUNT_TYPE = "DECIMAL(30,10)"
RATE_TYPE = "DECIMAL(9,6)"
USD_AMOUNT_TYPE = "DECIMAL(38,14)"
PERCENT_TYPE = "DECIMAL(38,2)"

# Quantity, price and discount types whose product fits `LOCAL_AMOUNT_TYPE` without rounding.
_EXACT_FACTOR_TYPES = ("DECIMAL(10,2)", "DECIMAL(14,4)", "DECIMAL(5,2)")

Rates = Mapping[str, Decimal]

BASE_CURRENCY = "USD"
# US dollars per unit. A currency that is not listed converts at 1 and is flagged by the audit.
USD_RATES: Rates = {"EUR": Decimal("1.08")}


def normalize_currency_code(currency: Column | str) -> Column:
    """Uppercase the currency code without trimming it; null or empty defaults to USD."""
    return F.upper(non_empty_or(currency, F.lit(BASE_CURRENCY)))


def usd_rate(currency_code: Column, rates: Rates = USD_RATES) -> Column:
    """Look up the USD exchange rate for a normalized currency code."""
    rate = F.lit(1)
    for currency, usd_per_unit in rates.items():
        rate = F.when(currency_code == currency, F.lit(usd_per_unit)).otherwise(rate)
    return rate.cast(RATE_TYPE)


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to 0. The decimal literal keeps the amount's type from widening."""
    return F.coalesce(amount, F.lit(Decimal(0)))


def quantity_or_one(quantity: Column | str) -> Column:
    """Default a null or zero quantity to 1; negative and fractional values are unchanged."""
    return F.coalesce(F.nullif(quantity, F.lit(Decimal(0))), F.lit(Decimal(1)))


def net_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Compute the line amount after discount, in the order's currency and excluding shipping."""
    scaled_amount = quantity * unit_price * (100 - discount_pct)
    return (scaled_amount * F.lit(Decimal("0.01"))).cast(LOCAL_AMOUNT_TYPE)


def to_usd(local_amount: Column, rate: Column) -> Column:
    """Convert an amount, or a sum of amounts, to US dollars."""
    return local_amount.cast(LOCAL_AMOUNT_TYPE) * rate


def revenue_as_doubles(
    quantity: Column, unit_price: Column, discount_pct: Column, rate: Column
) -> Column:
    """Compute line revenue as a struct of `local` and `usd` doubles, from doubles of any magnitude.

    Inputs that cast losslessly to decimals are multiplied as decimals to avoid floating-point error.
    """
    factors = (quantity, unit_price, discount_pct)
    decimal_factors = [
        factor.try_cast(dtype) for factor, dtype in zip(factors, _EXACT_FACTOR_TYPES)
    ]
    is_lossless = F.array(*decimal_factors).cast("ARRAY<DOUBLE>") == F.array(*factors)

    def to_revenue_struct(local_amount: Column) -> Column:
        return F.struct(local_amount, local_amount * rate).cast(
            "STRUCT<local: DOUBLE, usd: DOUBLE>"
        )

    double_amount = quantity * unit_price * (1 - discount_pct / 100)
    return F.when(
        is_lossless, to_revenue_struct(net_amount(*decimal_factors))
    ).otherwise(to_revenue_struct(double_amount))


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100


def rounded_percent_of(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded to two decimals (HALF_UP), or null if the denominator is 0.

    Decimal division already rounds, so double rounding can push a value just below the midpoint
    over it. Integer division truncates instead, which makes the single final rounding exact.
    Amounts and percentages that would overflow fall back to floating-point division.
    """
    scaled_numerator = numerator.cast("DECIMAL(31,14)") * 100_000
    thousandths = F.call_function(
        "div", scaled_numerator, F.nullif(denominator, F.lit(0))
    )
    exact_pct = F.round(thousandths * F.lit(Decimal("0.001")), 2)
    approx_pct = percent_of(numerator, denominator)
    in_range = (F.abs(numerator.cast("double")) < 1e17) & (F.abs(approx_pct) < 1e15)
    return F.when(in_range, exact_pct).otherwise(approx_pct.cast(PERCENT_TYPE))


def dollar_label(amount: Column | str) -> Column:
    """Format an amount as whole dollars (HALF_UP) with thousands separators, e.g. '$-1,250'."""
    return F.concat(
        F.lit("$"), F.format_number(F.round(amount).cast("DECIMAL(38,0)"), 0)
    )


def format_percent(percent: Column | str) -> Column:
    """Format a percentage with exactly two decimals; null becomes '0.00%'."""
    return F.concat(or_zero(percent).cast("DECIMAL(38,2)").cast("string"), F.lit("%"))
