"""Ordered prefix scans that do not funnel a key, or the whole input, into one task.

A running aggregate over an ordered key (``Window.partitionBy(k).orderBy(t)``)
puts every row of a key into one task, and a scan over global arrival order
puts *everything* into one task.  Both break at scale when one key holds a
large share of the rows.  ``prefix_fold`` splits the order into chunks:

1. aggregate each (key, chunk) to one summary row (partial aggregation runs
   map-side, so a hot key is pre-reduced before the shuffle);
2. scan the small summary table per key to get each chunk's carry-in;
3. run the window inside each (key, chunk) only and combine it with the
   carry-in.

Only associative aggregates are supported: sum, count, min, max and "last
non-null value in order".  The chunk expression must never decrease along the
order within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "min", "max", "last")


def prefix_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    aggs: dict[str, tuple[str, Column | str]],
    *,
    frame: str = "rows",
    inclusive: bool = True,
) -> DataFrame:
    """Add one running-aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, column)``.  With ``frame="rows"``
    the order columns must be unique within a key and the frame is "all rows up
    to this one"; with ``frame="range"`` ``order`` is one integral column and
    rows with an equal order value see each other (or, when ``inclusive`` is
    false, do not: the frame is "rows with a strictly smaller order value").
    """
    keys = list(keys)
    order = list(order)
    for kind, _ in aggs.values():
        if kind not in KINDS:
            raise ValueError(f"unsupported aggregate kind {kind!r}")
    if frame == "range" and len(order) != 1:
        raise ValueError("a range frame takes exactly one order column")

    data = df.withColumn("_chunk", chunk)
    for name, (_, c) in aggs.items():
        data = data.withColumn(f"_v_{name}", F.col(c) if isinstance(c, str) else c)
    # The summary branch reads only the chunk and value columns and is
    # partially aggregated before its shuffle: one row per chunk per task.
    order_struct = F.struct(*[F.col(o) for o in order])

    summary_aggs = []
    for name, (kind, _) in aggs.items():
        v = F.col(f"_v_{name}")
        if kind == "last":
            s = F.max_by(v, F.when(v.isNotNull(), order_struct))
        else:
            s = getattr(F, kind)(v)
        summary_aggs.append(s.alias(f"_s_{name}"))
    summary = data.groupBy(*keys, "_chunk").agg(*summary_aggs)

    w_chunks = (Window.partitionBy(*keys) if keys else Window).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_cols = []
    for name, (kind, _) in aggs.items():
        s = F.col(f"_s_{name}")
        if kind in ("sum", "count"):
            c = F.sum(s).over(w_chunks)
        elif kind == "last":
            c = F.last(s, ignorenulls=True).over(w_chunks)
        else:
            c = getattr(F, kind)(s).over(w_chunks)
        carry_cols.append(c.alias(f"_c_{name}"))
    carry = summary.select(*keys, "_chunk", *carry_cols)

    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    end = 0 if inclusive else -1
    w_in = w_in.rowsBetween(Window.unboundedPreceding, end) if frame == "rows" else w_in.rangeBetween(
        Window.unboundedPreceding, end
    )
    local = data
    for name, (kind, _) in aggs.items():
        v = F.col(f"_v_{name}")
        if kind == "last":
            lc = F.last(v, ignorenulls=True).over(w_in)
        else:
            lc = getattr(F, kind)(v).over(w_in)
        local = local.withColumn(f"_l_{name}", lc)

    carry = carry.withColumnsRenamed({k: f"_k_{k}" for k in keys}).withColumnRenamed("_chunk", "_k_chunk")
    if not keys:
        # A global scan has one carry row per chunk, and callers size chunks
        # to about a million rows each: the table stays small (a million rows
        # at 10^12 input rows), so every task receives it whole.
        carry = F.broadcast(carry)
    joined = local.join(carry, on=_key_cond_renamed(keys), how="left")
    out = joined
    for name, (kind, _) in aggs.items():
        lc, cc = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if kind == "sum":
            res = F.when(lc.isNull() & cc.isNull(), F.lit(None)).otherwise(F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0)))
        elif kind == "count":
            res = F.coalesce(lc, F.lit(0)) + F.coalesce(cc, F.lit(0))
        elif kind == "min":
            res = F.least(lc, cc)
        elif kind == "max":
            res = F.greatest(lc, cc)
        else:
            res = F.coalesce(lc, cc)
        out = out.withColumn(name, res)
    drop = ["_chunk", "_k_chunk"] + [f"_k_{k}" for k in keys]
    for name in aggs:
        drop += [f"_v_{name}", f"_l_{name}", f"_c_{name}"]
    return out.drop(*drop)


def _key_cond_renamed(keys: Sequence[str]) -> Column:
    cond = F.col("_chunk") == F.col("_k_chunk")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return cond


def order_bounds(df: DataFrame, order_col: str) -> tuple[int | None, int | None]:
    """Minimum and maximum of an order column (two scalars)."""
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


ROWS_PER_CHUNK = 1_000_000
MIN_CHUNKS = 64


def order_chunks(
    df: DataFrame, order_col: str, n_chunks: int | None = None, bounds: tuple[int | None, int | None] | None = None
) -> Column:
    """Equal-width chunks of an integral arrival-order column.

    Arrival positions are dense, so equal width gives chunks of about equal
    row count.  By default a chunk spans about ``ROWS_PER_CHUNK`` positions
    (at least ``MIN_CHUNKS`` chunks), so the work per task stays flat as the
    input grows while the chunk summary table stays small enough to scan in
    one task (a million rows at 10^12 input rows).  ``bounds`` may be any range
    covering the column (for example that of the raw table, cheaper to read
    than a parsed one); otherwise the column's minimum and maximum are read once.
    """
    lo, hi = bounds if bounds is not None else order_bounds(df, order_col)
    if lo is None:
        return F.lit(0).cast("bigint")
    span = hi - lo + 1
    if n_chunks is None:
        n_chunks = max(MIN_CHUNKS, -(-span // ROWS_PER_CHUNK))
    width = max(1, -(-span // max(1, n_chunks)))
    return F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("bigint")


def time_chunk_width(df: DataFrame, ts_col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> int:
    """A chunk width (in ``ts_col`` units) giving about ``rows_per_chunk`` rows per chunk on average.

    Reads the column's minimum, maximum and count once (three scalars).
    """
    row = df.agg(F.min(ts_col).alias("lo"), F.max(ts_col).alias("hi"), F.count(ts_col).alias("n")).first()
    if row is None or row["lo"] is None or not row["n"]:
        return 1
    span = row["hi"] - row["lo"] + 1
    return max(1, int(span * rows_per_chunk // row["n"]))


def arrival_high_water(
    df: DataFrame,
    ts_col: str,
    order_col: str,
    out_col: str = "prev_max_ts",
    n_chunks: int | None = None,
    bounds: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """For each row, the largest ``ts_col`` among rows with a smaller ``order_col``.

    This is the event-time high-water mark a row meets when rows arrive in
    ``order_col`` order: rows sharing an order value (redelivered copies)
    arrive together and do not see each other.  Null times raise nothing.
    The global order is split into ranges of about a million positions (or
    ``n_chunks`` ranges) so no task holds more than its share of rows.
    """
    chunk = order_chunks(df, order_col, n_chunks, bounds)
    return prefix_fold(
        df,
        keys=[],
        order=[order_col],
        chunk=chunk,
        aggs={out_col: ("max", F.col(ts_col))},
        frame="range",
        inclusive=False,
    )
