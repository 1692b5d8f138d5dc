"""Exact money arithmetic.

Marts hold DECIMAL(23,8). Inputs arrive as doubles; each amount is cast to
decimal before it is summed, so results do not depend on partitioning or on
the order in which partial sums meet.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
# Rates carry at most 8 decimals; MONEY x RATE is an exact DECIMAL(38,16).
RATE = DecimalType(14, 8)
# Wide type for report-level sums over many accounts.
WIDE = DecimalType(38, 8)


def money(c) -> Column:
    """Cast a column (double or decimal) to MONEY."""
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def wide(c) -> Column:
    return F.col(c).cast(WIDE) if isinstance(c, str) else c.cast(WIDE)


def to_rubles(amount: Column, rate: Column) -> Column:
    """amount x rate, with a missing rate meaning 1, rounded to MONEY."""
    r = F.coalesce(rate.cast(RATE), F.lit(1).cast(RATE))
    return (amount.cast(MONEY) * r).cast(MONEY)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY))
