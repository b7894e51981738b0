"""Write small hand-made tables in the raw layout the jobs read."""

from __future__ import annotations

from eventlens.sources.tables import SCHEMAS


def write_tables(spark, folder, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
