"""Money and ratio expressions. Money stays decimal so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(price: Column | str = "price", freight: Column | str = "freight_value",
               freight_optional: bool = False) -> Column:
    """Price plus freight of one order line.

    By default a missing part voids the line (NULL), so such a line adds
    nothing to a revenue sum, not even its price. With ``freight_optional`` a
    missing freight counts as zero; a missing price still voids the line.
    """
    p, f = _col(price), _col(freight)
    if freight_optional:
        f = F.coalesce(f, F.lit(0).cast(f"decimal(18,2)"))
    return p + f


def percentage(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))
