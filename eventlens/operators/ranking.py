"""Top-n per group and running leaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import prefix_fold
from eventlens.session import materialize


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1.. within each group by ``order``, keeping numbers 1 to ``n``.

    ``row_number() <= n`` is planned as a WindowGroupLimit on both sides of
    the shuffle, so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= n)


def running_leader(
    df: DataFrame, group: Sequence[str], arrival: str, score: str, leader_col: str, leader_score_col: str
) -> DataFrame:
    """For each row, the best row so far in its group in ``arrival`` order.

    Best is the highest ``score``; ties go to the smaller ``arrival`` value,
    i.e. the earlier arrival keeps the lead.
    """
    # A fixed number of partitions: rows of large groups are small when shuffled,
    # and tasks merged by that size would have too many of them to sort.
    df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group)
    w = Window.partitionBy(*group).orderBy(arrival).rowsBetween(Window.unboundedPreceding, 0)
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(arrival).alias("id"))).over(w)
    return df.withColumn("_best", best).select(
        *df.columns,
        F.col("_best.id").alias(leader_col),
        (-F.col("_best.neg")).alias(leader_score_col),
    )


def running_leader_ranged(
    df: DataFrame, group: Sequence[str], arrival: str, score: str, leader_col: str, leader_score_col: str
) -> DataFrame:
    """``running_leader`` without putting a whole group in one task.

    Rows are range-partitioned on (group, arrival), so a large group spans
    several partitions in order; the partition id (pinned by a checkpoint)
    is then a chunk that never decreases along the order, and the chunked
    prefix scan carries the best row so far across partitions.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *group, arrival).withColumn("_part", F.spark_partition_id()))
    best = F.struct((-F.col(score)).alias("neg"), F.col(arrival).alias("id"))
    led = prefix_fold(ranged, group, [arrival], F.col("_part"), {"_best": ("min", best)})
    return led.select(
        *df.columns, F.col("_best.id").alias(leader_col), (-F.col("_best.neg")).alias(leader_score_col)
    )
