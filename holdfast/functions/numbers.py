"""Numeric helpers that always represent missing values as null, rather than returning NaN or raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from holdfast.schemas import BIGINT, STRING


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(col_name, F.lit(None))


def total(col_name: str) -> Column:
    """Sum a column, ignoring null and NaN. Return 0 if there are no other values."""
    return F.coalesce(F.sum(nan_to_null(col_name)), F.lit(0.0))


def round_to_cents(col_name: str) -> Column:
    """Round an amount to two decimals, removing floating-point noise caused by summation order."""
    return F.round(col_name, 2)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def lenient_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to ``target_type``, or null on failure. Accepts integers written as 41.0, which is common in exports."""
    if (source_type, target_type) == (STRING, BIGINT):
        value = F.regexp_replace(value, r"(?<=[0-9])\.0*\z", "")
    return value.try_cast(target_type)
