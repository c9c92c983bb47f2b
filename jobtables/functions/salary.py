"""Net salary in roubles from the bounds, currency and gross flag of an offer.

The order is fixed: midpoint of the bounds that are present, then currency
conversion, then income tax when the figure is gross.  Nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roubles per unit of foreign currency; any other currency passes unconverted.
DEFAULT_RATES = {"USD": 71.0, "EUR": 86.0}

# Income tax taken from gross salaries.
DEFAULT_TAX = 0.13


def salary_midpoint(lo: Column, hi: Column) -> Column:
    """Mean of both bounds when both are present, else the one present, else NULL."""
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    return F.coalesce((lo_d + hi_d) / 2.0, lo_d, hi_d)


def convert_currency(amount: Column, currency: Column, rates: dict[str, float] | None = None) -> Column:
    """Multiply by the rate of the currency; unknown or NULL currencies keep the amount."""
    rates = DEFAULT_RATES if rates is None else rates
    factor = F.lit(1.0)
    for code, rate in reversed(list(rates.items())):
        factor = F.when(currency == F.lit(code), F.lit(float(rate))).otherwise(factor)
    return amount * factor


def net_of_tax(amount: Column, gross: Column, tax: float = DEFAULT_TAX) -> Column:
    """Take income tax off when ``gross`` is true; false or NULL leave the amount."""
    return F.when(gross, amount * (1.0 - tax)).otherwise(amount)


def net_salary(
    lo: Column,
    hi: Column,
    currency: Column,
    gross: Column,
    rates: dict[str, float] | None = None,
    tax: float = DEFAULT_TAX,
) -> Column:
    """Midpoint, then currency, then tax: the ``avg_salary`` of the analysis table."""
    return net_of_tax(convert_currency(salary_midpoint(lo, hi), currency, rates), gross, tax)
