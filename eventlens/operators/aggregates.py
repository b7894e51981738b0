"""Keyed aggregates: summary statistics, running statistics, sorted positions, tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import java_split, trunc_div
from eventlens.operators.scan import prefix_fold


def tokens(df: DataFrame, line_col: str = "line", sep: str = " ", out: str = "word") -> DataFrame:
    """One row per token of each line, split on a literal separator (trailing empties dropped)."""
    return df.select(F.explode(java_split(line_col, sep)).alias(out))


def word_count(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of each token over all lines (map-side partial counts)."""
    return tokens(df, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def summary_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "") -> DataFrame:
    """min, max, sum, count and truncated integer mean of the non-null ``value`` per key."""
    v = F.col(value)
    agg = df.groupBy(*keys).agg(
        F.min(v).alias("_min"), F.max(v).alias("_max"), F.sum(v).alias("_sum"), F.count(v).alias("_n")
    )
    return agg.select(*keys, *stats_columns("_min", "_max", "_sum", "_n", prefix))


def stats_columns(mn: str, mx: str, sm: str, n: str, prefix: str = "") -> list[Column]:
    return [
        F.col(mn).cast("bigint").alias(f"min{prefix}"),
        F.col(mx).cast("bigint").alias(f"max{prefix}"),
        F.col(sm).cast("bigint").alias(f"sum{prefix}"),
        F.col(n).cast("bigint").alias("n"),
        trunc_div(F.col(sm), F.col(n)).alias(f"mean{prefix}"),
    ]


def running_stats(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, chunk: Column
) -> DataFrame:
    """After each row, the key's running min, max, sum and count of the non-null ``value``.

    ``order`` must be unique within a key; ``chunk`` a non-decreasing bucket of
    it (for example an hour of event time), so a busy key is scanned in
    parallel pieces.  Adds ``_rmin``, ``_rmax``, ``_rsum`` and ``_rn``.
    """
    v = F.col(value)
    return prefix_fold(
        df,
        keys=keys,
        order=order,
        chunk=chunk,
        aggs={"_rmin": ("min", v), "_rmax": ("max", v), "_rsum": ("sum", v), "_rn": ("count", v)},
    )


def sorted_positions(
    df: DataFrame,
    key: str,
    value: str,
    *,
    value_bucket: int = 1024,
    piece_rows: int = 100_000,
) -> DataFrame:
    """Every non-null ``value`` of each key with its 1-based position in ascending order.

    Values are counted per (key, value) first, so only distinct values are
    sorted; their running totals come from a chunked prefix scan.  Positions
    are then generated from the counts in pieces of at most ``piece_rows``,
    spread over the cluster, so a value repeated a billion times does not
    land in one task.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    chunk = F.floor(F.col(value) / F.lit(value_bucket)).cast("bigint")
    before = prefix_fold(counts, [key], [value], chunk, {"_before": ("sum", F.col("_cnt"))}, inclusive=False)
    before = before.withColumn("_before", F.coalesce("_before", F.lit(0)))
    n_pieces = F.ceil(F.col("_cnt") / F.lit(piece_rows)).cast("bigint")
    pieces = before.select(
        key, value, "_cnt", "_before", F.explode(F.sequence(F.lit(0).cast("bigint"), n_pieces - 1)).alias("_piece")
    )
    pieces = pieces.repartition(key, value, "_piece")
    lo = F.col("_before") + F.col("_piece") * piece_rows + 1
    hi = F.least(F.col("_before") + F.col("_cnt"), lo + piece_rows - 1)
    return pieces.select(key, F.explode(F.sequence(lo, hi)).alias("position"), F.col(value))
