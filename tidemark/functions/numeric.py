"""Exact rounding for money and ratios.

Spark rounds decimals half up (away from zero), but a decimal division is first
rounded to a fixed scale, so rounding its result again can round twice. The
helpers below divide integers exactly with ``div`` and round once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must hold whole numbers (integers or decimals of scale
    0). The result is ``decimal(38, places)``; NULL when ``den`` is 0 or either
    side is NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    scale = 10**places
    doubled = F.abs(d) * F.lit(2)
    quotient = F.call_function("div", F.abs(n) * F.lit(2 * scale) + F.abs(d), doubled)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    value = signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(f"decimal(38,{places})"))


def decimal_ratio_half_up(num: Column | str, den: Column | str, num_scale: int, places: int) -> Column:
    """``num / den`` for a decimal ``num`` of scale ``num_scale`` and whole ``den``."""
    factor = F.lit(10**num_scale).cast("decimal(38,0)")
    whole = (_col(num) * factor).cast("decimal(38,0)")
    return ratio_half_up(whole, _col(den).cast("decimal(38,0)") * factor, places)


def percent_half_up(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` for counts, rounded half up, as a double."""
    return ratio_half_up(_col(part).cast("decimal(38,0)") * F.lit(100), whole, places).cast("double")


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` for counts, not rounded, as one double division."""
    return (_col(part) * F.lit(100)).cast("double") / _col(whole).cast("double")


def money(total: Column | str) -> Column:
    """A decimal amount rounded half up to cents, as ``decimal(38,2)``."""
    return F.round(_col(total), 2).cast("decimal(38,2)")
