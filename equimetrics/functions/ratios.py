"""Ratio indicators: a numerator over a divisor, times a scale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: str | Column, divisor: str | Column, per: float = 1.0) -> Column:
    """``numerator / divisor * per`` in double precision; NULL for a NULL operand or zero divisor.

    The division comes first and the scaling second, so ``1/3*100`` is what is
    computed, not ``100/3``.  ``try_divide`` keeps a zero divisor from raising
    under ANSI mode or producing an infinity.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast("double")
    d = (F.col(divisor) if isinstance(divisor, str) else divisor).cast("double")
    q = F.try_divide(n, d)
    return q if per == 1.0 else q * F.lit(float(per))


@dataclass(frozen=True)
class Ratio:
    """A named ratio indicator."""

    name: str
    numerator: str
    divisor: str
    per: float = 1.0

    def column(self) -> Column:
        return ratio(self.numerator, self.divisor, self.per).alias(self.name)
