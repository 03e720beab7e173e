"""Test data builders that provide defaults for any fields a test does not specify."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from spotheat import Warehouse
from spotheat.tables import Table

MIDNIGHT = dt.datetime(2026, 1, 15)
TODAY = MIDNIGHT.date()


def at_hour(hours: float) -> dt.datetime:
    """Return the naive datetime ``hours`` after the start of the test day."""
    return MIDNIGHT + dt.timedelta(hours=hours)


def utc(hours: float) -> dt.datetime:
    """Return the timezone-aware datetime ``hours`` after the start of the test day in UTC."""
    return at_hour(hours).replace(tzinfo=dt.UTC)


def day(offset: int) -> dt.date:
    return TODAY + dt.timedelta(days=offset)


def run(run_id="r1", start_hour=0, status="success", **changes) -> dict:
    fields = {
        "fetched_at": utc(start_hour),
        "source_name": "test",
        "forecast_days": 2,
        "status": status,
    }
    return {"run_id": run_id, **fields, **changes}


def location(location_id="a", **changes) -> dict:
    return {
        "location_id": location_id,
        "location_name": str(location_id).upper(),
        "country": "EE",
        "county": "North",
        "location_type": "farm",
        "latitude": 58,
        "longitude": 25,
        "display_order": 10,
        "is_active": True,
    } | changes


def hour(time=0, temperature=10, price=50, **changes) -> dict:
    """Build a staging or correction row. ``time`` is a naive datetime or an hour offset for ``at_hour``."""
    return {
        "run_id": "r1",
        "location_id": "a",
        "location_name": "As staged",
        "latitude": 58,
        "longitude": 25,
        "forecast_time": at_hour(time) if isinstance(time, int | float) else time,
        "temperature_c": temperature,
        "price_eur_mwh": price,
        "fetched_at": utc(0),
        "source_url": "https://forecast.example/staged",
    } | changes


def make_forecast_payload(times: list, temperatures: list) -> str:
    timestamps = [
        at_hour(time).isoformat(timespec="minutes") if isinstance(time, int) else time
        for time in times
    ]
    return json.dumps({"hourly": {"time": timestamps, "temperature_2m": temperatures}})


def forecast(response_id: int, payload: str | None, **changes) -> dict:
    return {
        "response_id": response_id,
        "run_id": "r1",
        "location_id": "a",
        "attempt": 1,
        "received_at": utc(0),
        "http_status": 200,
        "source_url": f"https://forecast.example/{response_id}",
        "payload": payload,
    } | changes


def prices(prices_by_hour: dict, run_id="r1", **changes) -> dict:
    """Build a price response row. The keys of ``prices_by_hour`` are hour offsets for ``utc``."""
    series = [
        {"timestamp": int(utc(time).timestamp()), "price": price}
        for time, price in prices_by_hour.items()
    ]
    payload = json.dumps({"data": {"ee": series}})
    return {
        "run_id": run_id,
        "received_at": utc(0),
        "http_status": 200,
        "payload": payload,
    } | changes


def create_df(table: Table, rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        _to_arrow_table(table, rows), table.schema.toNullable()
    )


def publish_tables(
    warehouse: Warehouse, rows_by_table: dict[Table, list[dict]]
) -> None:
    warehouse.publish(
        *(
            warehouse.replace(table, create_df(table, rows))
            for table, rows in rows_by_table.items()
        )
    )


def write_parquet(path: Path, table: Table, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_inputs(directory: Path, rows_by_table: dict[Table, list[dict]]) -> Path:
    for table, rows in rows_by_table.items():
        write_parquet(directory / f"{table.short_name}.parquet", table, rows)
    return directory


def write_text_files(directory: Path, contents: dict[str, str]) -> str:
    """Write text files, gzipping those named ``*.gz``, with an mtime of 03:00 UTC on the test day."""
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        os.utime(directory / name, (utc(3).timestamp(),) * 2)
    return str(directory)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new instance of the warehouse to see the state another process would read."""
    return Warehouse(warehouse.spark, warehouse.folder.root)


def listed(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples (scalars for a single column), converting decimals to floats."""
    records = df.select(*columns or "*").toArrow().to_pylist()
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in record.values())
        for record in records
    ]
    return [row[0] if len(row) == 1 else row for row in rows]


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows like ``listed`` and sort them with nulls first."""

    def nulls_first_key(row: object) -> list:
        return [
            (value is not None, value)
            for value in (row if isinstance(row, tuple) else [row])
        ]

    return sorted(listed(df, *columns), key=nulls_first_key)


def _to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    decimal_columns = {
        field.name for field in table.fields if isinstance(field.dataType, DecimalType)
    }
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        converted_rows, to_arrow_schema(table.schema.toNullable())
    )
