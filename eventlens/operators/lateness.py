"""Event-time lateness judged by arrival order, row by row.

The watermark a row meets is the largest event time among rows that arrived
strictly before it, minus the tolerated disorder and 1 ms.  Copies of one
arrival position arrive together and do not see each other.  With windows of
``size_ms`` and ``last = window end - 1 ms``:

* on time     -- no watermark yet, or ``wm < last``;
* correction  -- ``last <= wm < last + lateness``: the window already fired
  and is kept open for stragglers;
* diverted    -- later still.

All times are epoch milliseconds.  The arrival-order scan is the chunked
``arrival_high_water``, so no task holds more than one chunk of arrivals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import arrival_high_water
from eventlens.session import materialize

ON_TIME, CORRECTION, DIVERTED = "on_time", "correction", "diverted"


def with_watermark(df: DataFrame, ts_ms: str, arrival: str, delay_ms: int, out: str = "wm") -> DataFrame:
    """Add ``out``: the watermark each row met on arrival (null for the first rows)."""
    marked = arrival_high_water(df, ts_ms, arrival, "_prev_max")
    return marked.withColumn(out, F.col("_prev_max") - F.lit(delay_ms) - F.lit(1)).drop("_prev_max")


def classify(
    df: DataFrame,
    ts_ms: str,
    arrival: str,
    *,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int = 0,
) -> DataFrame:
    """Add ``_ws`` (window start, ms) and ``lateness_class`` to rows with a non-null time.

    The result is materialised: the jobs split it into several outputs.
    """
    rows = df.where(F.col(ts_ms).isNotNull())
    marked = with_watermark(rows, ts_ms, arrival, delay_ms)
    ws = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(size_ms))
    last = ws + F.lit(size_ms - 1)
    wm = F.col("wm")
    cls = (
        F.when(wm.isNull() | (wm < last), F.lit(ON_TIME))
        .when(wm < last + F.lit(lateness_ms), F.lit(CORRECTION))
        .otherwise(F.lit(DIVERTED))
    )
    return materialize(marked.withColumn("_ws", ws).withColumn("lateness_class", cls))


def window_fires(classified: DataFrame, keys: Sequence[str], arrival: str) -> DataFrame:
    """Results of windows that tolerate stragglers, one row per firing.

    Per (keys, window): the on-time count, if any, then one row per
    correction in arrival order carrying the running count.  Columns: keys,
    ``_ws``, ``revision`` (0-based), ``cnt`` and ``offset_of`` (the
    correction's arrival position, null for the on-time firing).
    """
    on_time = (
        classified.where(F.col("lateness_class") == ON_TIME)
        .groupBy(*keys, "_ws")
        .agg(F.count(F.lit(1)).alias("_on_time"))
    )
    corr = classified.where(F.col("lateness_class") == CORRECTION).select(*keys, "_ws", F.col(arrival).alias("offset_of"))
    w = Window.partitionBy(*keys, "_ws").orderBy("offset_of")
    corr = corr.withColumn("_k", F.row_number().over(w))
    on_r = on_time.withColumnsRenamed({k: f"_o_{k}" for k in keys}).withColumnRenamed("_ws", "_o_ws")
    cond = F.col("_ws") == F.col("_o_ws")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    corr = corr.join(on_r, on=cond, how="left").withColumn("_base", F.coalesce("_on_time", F.lit(0)))
    corrections = corr.select(
        *keys,
        "_ws",
        (F.col("_k") - F.when(F.col("_base") > 0, 0).otherwise(1)).cast("bigint").alias("revision"),
        (F.col("_base") + F.col("_k")).cast("bigint").alias("cnt"),
        "offset_of",
    )
    firsts = on_time.select(
        *keys,
        "_ws",
        F.lit(0).cast("bigint").alias("revision"),
        F.col("_on_time").cast("bigint").alias("cnt"),
        F.lit(None).cast("bigint").alias("offset_of"),
    )
    return firsts.unionByName(corrections)
