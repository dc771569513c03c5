"""Numeric conventions of the indicators.

Money is summed as ``decimal(38,10)``: the sum is exact, so it does not depend
on how rows are split across tasks, and rounding a half cent goes away from
zero every time. Results are doubles. Ratios are taken from unrounded sums and
rounded last; a zero or null divisor gives null instead of an error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Exact type that money is summed in.
MONEY_SUM_TYPE = "decimal(38,10)"
# Values from here on (a barcode typed as an amount, say) are summed as doubles.
EXACT_BELOW = 1e18


def round_half_away(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, as a double.

    A decimal is rounded exactly; a double is rounded through its shortest
    decimal form, so ``1.005`` gives ``1.01`` and ``-2.5`` gives ``-3``.
    """
    return F.round(F.col(col) if isinstance(col, str) else col, places).cast("double")


def money_sum(col: Column | str) -> Column:
    """Exact sum of money values; null when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_SUM_TYPE))


def money_total(col: Column | str, places: int = 2) -> Column:
    """Rounded sum of any amounts as a double: exact but for values beyond ``EXACT_BELOW``."""
    c = F.col(col) if isinstance(col, str) else col
    large = F.abs(c) >= EXACT_BELOW
    exact, rest = money_sum(F.when(~large, c)), F.sum(F.when(large, c.cast("double")))
    rounded = round_half_away(exact, places)
    return F.when(rest.isNull(), rounded).otherwise(rest + F.coalesce(rounded, F.lit(0.0)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the divisor is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def share_pct(matches: Column, total: Column, places: int = 2) -> Column:
    """``100 * matches / total`` rounded; null when ``matches`` or ``total`` is null or 0."""
    return round_half_away(ratio(matches * F.lit(100.0), total), places)
