"""Label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solarspark.functions.timefns import _col


def threshold_label(value, threshold) -> Column:
    """'1' when value reaches the threshold (a tie is '1'), else '0'; a missing value gives '0'."""
    v = _col(value)
    return F.when(v.isNotNull() & ~F.isnan(v) & (v >= _col(threshold)), F.lit("1")).otherwise(F.lit("0"))
