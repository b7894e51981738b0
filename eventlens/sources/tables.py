"""Declared schemas of the shop's raw tables and a reader that applies them.

Nothing is inferred from the data: each table is read with its declared
``StructType`` so a drifting file fails loudly instead of changing types, and
only the columns a job names are read (the scan prunes the rest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "behavior_log": _schema(("pos", LongType()), ("line", StringType())),
    "click_log": _schema(
        ("offset", LongType()), ("user", StringType()), ("url", StringType()), ("ts", LongType()), ("received", LongType())
    ),
    "login_log": _schema(
        ("event_id", LongType()), ("user_id", StringType()), ("result", StringType()), ("ip", StringType()), ("ts", LongType())
    ),
    "order_log": _schema(("event_id", LongType()), ("order_id", StringType()), ("action", StringType()), ("ts", LongType())),
    "app_ledger": _schema(
        ("entry_id", LongType()), ("txn_id", StringType()), ("shop_id", StringType()), ("amount_cents", LongType()),
        ("ts", LongType()),
    ),
    "bank_ledger": _schema(
        ("entry_id", LongType()), ("txn_id", StringType()), ("amount_cents", LongType()), ("ts", LongType())
    ),
    "sensor_readings": _schema(
        ("seq", LongType()), ("sensor_id", StringType()), ("temperature", DoubleType()), ("ts", TimestampType())
    ),
    "control_feed": _schema(("seq", LongType()), ("query", StringType()), ("ts", LongType())),
    "word_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "key_time_lines": _schema(("line_no", LongType()), ("line", StringType())),
    "url_snapshot": _schema(("username", StringType()), ("url", StringType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
