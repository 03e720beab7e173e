"""Exact decimal arithmetic. Measures remain decimals from staging onward and are cast to double only for output."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MWH_PER_KWH = Decimal("0.001")


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Divide a decimal sum by its count, returning null if the count is zero.

    Spark's decimal ``avg`` adds only four digits of scale, which can change later rounding at a
    half-cent boundary. Division keeps enough precision to round these cases correctly.
    """
    return try_divide(total, _to_column(count).cast("bigint"))


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, _to_column(amount))), lit(0))


def to_price_per_kwh(price_eur_mwh: Column) -> Column:
    """Convert a price per MWh to a price per kWh without losing precision."""
    return price_eur_mwh * lit(MWH_PER_KWH)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for charting and BI tools."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: col(name).cast("double") for name in decimal_cols})
        if decimal_cols
        else df
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
