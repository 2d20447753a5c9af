"""Aggregate expressions whose results do not depend on the order rows are combined in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading values carry a few decimals; summing them as decimals makes totals exact and
# independent of how partial sums are combined across tasks.
EXACT_SUM_TYPE = "decimal(38,10)"


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column computed in decimal arithmetic, returned as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(EXACT_SUM_TYPE)).cast("double")


def exact_avg(c: Column | str) -> Column:
    """Mean of a double column from an exact sum, as a double (NULL when no values)."""
    col = F.col(c) if isinstance(c, str) else c
    return exact_sum(col) / F.count(col).cast("double")
