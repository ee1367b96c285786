"""Totals of prices that neither depend on row order nor fail on a huge value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,6)"


def money_parts(price: Column) -> tuple[Column, Column]:
    """A price as a decimal, and as a double where it is too large for one."""
    exact = price.try_cast(MONEY)
    return exact, F.when(exact.isNull(), price)


def sum_parts(exact: Column, beyond: Column) -> Column:
    """The total, as a double, of prices given as their two parts or of sums of these."""
    total, beyond = F.sum(exact).cast("double"), F.sum(beyond)
    return F.coalesce(total + beyond, total, beyond)


def sum_money(price: Column) -> Column:
    """The sum of a price column as a double; NULL when there is no price.

    Prices are added as decimals, so the total is the same in any order. A
    price too large for the decimal type (a typing error in the source) is
    added as a double instead of failing the job.
    """
    return sum_parts(*money_parts(price))
