"""Schema enforcement and validation for declared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotheat.errors import SchemaError
from spotheat.tables import Table


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order. Columns missing from ``df`` become typed nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in table.fields
        )
    )


def enforce_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, raising at execution time if a required column contains a null.

    The check is evaluated as part of the downstream write, so it needs no extra pass over the data.
    """
    return df.selectExpr(
        *(
            (
                f"coalesce({name}, raise_error('{table.name}.{name} must not be null')) AS {name}"
                if name in table.required_columns
                else name
            )
            for name in table.columns
        )
    )


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's columns."""
    return conform_to_schema(spark.range(0).limit(0), table)


def validate_schema(df: DataFrame, table: Table) -> None:
    """Raise ``SchemaError`` unless ``df`` has the table's columns with their declared types.

    Nullable columns may be missing to allow for schema evolution: older files lack columns added later.
    """
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in table.fields
        if actual_types.get(field.name) != field.dataType.simpleString()
        and (field.name in actual_types or not field.nullable)
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")
