"""Report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_report(value: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero, on the shortest decimal
    form of the double (so 1.025 gives 1.03).  Spark's ``round`` works on that form."""
    return F.round(value, digits)
