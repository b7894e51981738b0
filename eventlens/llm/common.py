"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the table that was written.

    Later branches read it (with column pruning) instead of repeating the work,
    and a lost executor costs nothing but the tasks it was running.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_blocks(sizes: Iterable[int], limit: int) -> Iterable[slice]:
    """Cut a run of rows into slices of at most ``limit`` total size (one row at least)."""
    begin = total = end = 0
    for end, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(begin, end)
            begin, total = end, 0
        total += size
    if total or end >= begin:
        yield slice(begin, None)
