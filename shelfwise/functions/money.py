"""Exact arithmetic on money, which every table stores as ``decimal(38,9)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def multiply_money(amount: str, quantity: str) -> Column:
    """Multiply a money column by a ``bigint`` column without losing precision.

    Spark would reduce a plain product's scale to six or seven to make room for integer digits, so
    typical values are multiplied in narrower types. Values that overflow those types are split into
    integer and fractional parts, which is slower but exact for any result below 10^28.
    """
    narrow = (
        f"try_cast({amount} AS decimal(27,9)) * try_cast({quantity} AS decimal(10,0))"
    )
    split = f"cast(floor({amount}) * {quantity} AS decimal(28,0)) + pmod({amount}, 1) * {quantity}"
    return F.expr(f"coalesce({narrow}, {split})")
