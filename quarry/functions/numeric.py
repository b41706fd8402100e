"""Exact decimal arithmetic: means, ratios, percents and threshold ladders.

Spark's decimal division picks its result scale from the operand precisions. A
wide numerator (for example a ``decimal(38,2)`` sum) leaves only 6 result
digits, and rounding that again to 2 places would round twice (0.00499975 ->
0.005000 -> 0.01). These helpers narrow the operands first so that the quotient
carries at least 14 decimals, then round once, half away from zero, by a cast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total: Column | str, count: Column | str, scale: int, *, precision: int = 18,
               total_type: str = "decimal(20,2)") -> Column:
    """Mean ``total / count`` of a decimal sum over an integer count, rounded once.

    ``total_type`` bounds the sum (money sums are ``decimal(20,2)``); the count is
    read as ``decimal(19,0)``, so the quotient keeps 20 decimals before rounding.
    NULL when the count is 0 or either side is NULL.
    """
    return F.try_divide(_col(total).cast(total_type), _col(count).cast("decimal(19,0)")).cast(
        DecimalType(precision, scale)
    )


def percent_ratio(numerator: Column | str, denominator: Column | str, scale: int, *,
                  precision: int = 18) -> Column:
    """``100 x numerator / denominator`` for money amounts, rounded once.

    The numerator is scaled by 100 inside a ``decimal(22,2)`` and the
    denominator read as ``decimal(20,2)``, which leaves 16 quotient decimals
    before the single rounding. NULL when the denominator is 0 or NULL.
    """
    num = (_col(numerator).cast("decimal(20,2)") * F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)")
    return F.try_divide(num, _col(denominator).cast("decimal(20,2)")).cast(DecimalType(precision, scale))


def percent_of(part: Column | str, whole: Column | str, scale: int, *, precision: int = 18) -> Column:
    """``100 x part / whole`` for integer counts, rounded once to ``scale`` decimals.

    NULL when ``whole`` is 0 or NULL.
    """
    num = _col(part).cast("decimal(19,0)") * F.lit(100).cast("decimal(3,0)")
    return F.try_divide(num, _col(whole).cast("decimal(19,0)")).cast(DecimalType(precision, scale))


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """Integer mean truncated toward zero, as an integer average does (``sum div count``).

    NULL when the count is 0 or NULL. The quotient is exact to 18 decimals before
    the cast to an integer drops the fraction.
    """
    q = F.try_divide(_col(total).cast("decimal(20,0)"), _col(count).cast("decimal(20,0)"))
    return q.cast("bigint").cast("int")


def ladder(value: Column | str, steps: Sequence[tuple[float | int, str]], default: str, *,
           inclusive: bool = True) -> Column:
    """Threshold ladder: the first step whose bound ``value`` reaches wins.

    ``steps`` go from the highest bound down; with ``inclusive`` a value equal to a
    bound reaches it (``>=``), otherwise it must exceed it (``>``). NULL values
    fall through to ``default``, as a searched CASE does.
    """
    v = _col(value)
    expr = None
    for bound, label in steps:
        cond = (v >= F.lit(bound)) if inclusive else (v > F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
