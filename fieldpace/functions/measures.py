"""Column expressions for progress measures, which are fractions from 0 to 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

# Progress counts as behind or ahead at a gap of ten percentage points.
GAP_THRESHOLD = 0.1


def is_in_range(measure: str) -> Column:
    """Check whether the measure is between 0 and 1 inclusive. Returns null for a null measure."""
    return col(measure).between(0.0, 1.0)


def null_if_out_of_range(measure: str) -> Column:
    """Return the measure if it is between 0 and 1 inclusive, otherwise null."""
    return when(is_in_range(measure), col(measure))


def difference(value: Column, baseline: Column) -> Column:
    """Return `value - baseline` rounded to six decimals, so floating-point error doesn't affect threshold checks."""
    return F.round(value - baseline, 6)
