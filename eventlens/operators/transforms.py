"""Row-level transforms: filters, rule-based replication, routing, rebalancing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_dir


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` (case-sensitive); nulls never match."""
    return df.where(F.col(column).contains(needle))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def replicate_rows(df: DataFrame, column: str, times: Mapping[str, int]) -> DataFrame:
    """Emit each row as many times as ``times`` gives for its ``column`` value, else never.

    Rows of other values are filtered out before the explode, so the
    generator only sees rows that produce output.
    """
    n: Column = F.lit(0)
    for value, k in times.items():
        n = F.when(F.col(column) == F.lit(value), F.lit(int(k))).otherwise(n)
    kept = df.where(F.col(column).isin(list(times)))
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), n))).drop("_copy")


def route_rows(df: DataFrame, is_side: Column, side: str, main: str = "main", column: str = "route") -> DataFrame:
    """Tag each row with the output it goes to; consumers filter on the tag."""
    return df.withColumn(column, F.when(is_side, F.lit(side)).otherwise(F.lit(main)))


def separate_outputs(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Write the rows of each ``column`` value to a table of their own, in one pass, and return them all.

    The tables are the folders ``<column>=<value>`` of ``out``, a new folder
    (default: below the checkpoint folder), for consumers of one output alone.
    """
    out = out or scratch_dir(df.sparkSession, "outputs")
    df.write.partitionBy(column).parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly (round robin) over ``n`` partitions."""
    return df.repartition(n)
