"""Sum decimals as integer minor units, so that 12.34 is represented as 1234.

Spark accumulates a decimal sum in a high-precision decimal, allocated on the heap for every row.
Integer sums give the same result faster and shuffle less data.
"""

from __future__ import annotations

import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, shiftright
from pyspark.sql.types import DecimalType

# Splitting at this bit lets the high sum cover 24-digit totals and the low sum 35 trillion rows.
_LOW_BITS = 18


def to_minor_units(value: Column, decimal_type: DecimalType) -> Column:
    """Round ``value`` to ``decimal_type`` and return integer minor units, or null on overflow."""
    if decimal_type.precision > sys.float_info.dig:
        raise ValueError(
            f"a double does not hold every digit of {decimal_type.simpleString()}"
        )
    return rint(
        value.try_cast(decimal_type).cast("double") * 10**decimal_type.scale
    ).cast("bigint")


def split_high_low(units: Column) -> tuple[Column, Column]:
    """Split into high and low bits, so sums and products computed per part can exceed 64 bits."""
    return shiftright(units, _LOW_BITS), units.bitwiseAND(2**_LOW_BITS - 1)


def sum_high_low(high: Column, low: Column, decimal_type: DecimalType) -> Column:
    """Return the exact sum of minor units split by ``split_high_low``, as ``decimal_type``."""
    units = F.sum(high).cast(DecimalType(19, 0)) * 2**_LOW_BITS + F.sum(low)
    return (units * Decimal(1).scaleb(-decimal_type.scale)).cast(decimal_type)
