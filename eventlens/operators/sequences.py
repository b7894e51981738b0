"""Event-sequence detection per key: adjacent steps, repeats, deadlines.

Rows of a key are numbered in order with a chunked prefix count, so a key
with a huge share of the rows is still numbered in parallel; "the next row"
is then an equi-join on (key, position + 1), which spreads over the cluster
instead of needing the whole key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import prefix_fold
from eventlens.session import materialize


def repeats(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    predicate: Column,
    n: int,
    carry: Sequence[str],
) -> DataFrame:
    """Every run of ``n`` adjacent rows of a key that all satisfy ``predicate``.

    Matches overlap: ``n + 1`` hits in a row give two.  Output: keys and, for
    each step ``i`` in 1..n, ``s{i}_<col>`` for every column in ``carry``.
    """
    keys = list(keys)
    data = df.withColumn("_hit", predicate)
    data = prefix_fold(
        data, keys, order, chunk, {"_pos": ("count", F.lit(1)), "_hits": ("count", F.when(F.col("_hit"), F.lit(1)))}
    )
    # The numbered rows feed one join per step; number them once.
    data = materialize(data.select(*keys, "_pos", "_hits", "_hit", *carry))
    hits = data.where("_hit").select(*keys, "_pos", "_hits", *carry)
    # A run of n hits ends at p when the hit count rose by n over the last n rows.
    ends = hits.alias("e")
    anchor = data.select(*keys, (F.col("_pos") + n).alias("_apos"), F.col("_hits").alias("_ahits")).alias("a")
    cond = F.col("e._pos") == F.col("a._apos")
    for k in keys:
        cond = cond & F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}"))
    # Positions are dense, so the row n places back exists whenever the end is past position n.
    joined = ends.join(anchor, cond, "left").select(
        *[F.col(f"e.{k}").alias(k) for k in keys],
        F.col("e._pos").alias("_end"),
        (F.col("e._hits") - F.coalesce(F.col("a._ahits"), F.lit(0))).alias("_run_hits"),
        *[F.col(f"e.{c}").alias(f"s{n}_{c}") for c in carry],
    )
    matches = joined.where(F.col("_run_hits") == n)
    for i in range(1, n):
        step = hits.select(
            *[F.col(k).alias(f"_k_{k}") for k in keys],
            (F.col("_pos") + (n - i)).alias("_spos"),
            *[F.col(c).alias(f"s{i}_{c}") for c in carry],
        )
        cond = F.col("_end") == F.col("_spos")
        for k in keys:
            cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        matches = matches.join(step, cond, "inner").drop("_spos", *[f"_k_{k}" for k in keys])
    return matches.drop("_run_hits")
