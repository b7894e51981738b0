"""Event-time window counts: tumbling, sliding (hop) and session windows.

Windows are ``[start, end)`` aligned to the epoch and exist only when they
hold a row.  Times are epoch milliseconds in, timestamps out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import col_of, ms_to_ts, window_floor
from eventlens.session import materialize


def tumbling_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    size_ms: int,
    *,
    count_of: Column | None = None,
    out: str = "cnt",
) -> DataFrame:
    """Rows (or non-null ``count_of`` values) per key per tumbling window.

    The window start is plain arithmetic on the epoch-ms column, so the
    grouping key is a bigint and partial aggregation runs map-side.
    """
    start = window_floor(ts_ms, size_ms)
    agg = F.count(count_of) if count_of is not None else F.count(F.lit(1))
    counted = df.groupBy(*keys, start.alias("_ws")).agg(agg.alias(out))
    return counted.select(
        *keys,
        ms_to_ts("_ws").alias("window_start"),
        ms_to_ts(F.col("_ws") + size_ms).alias("window_end"),
        out,
    )


def hop_counts_ms(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    size_ms: int,
    slide_ms: int,
    *,
    closed_before: Column | str | None = None,
    weight: Column | str | None = None,
    out: str = "cnt",
) -> DataFrame:
    """Rows (or summed ``weight``) per key per hop window, keyed by window end ``_we`` in ms.

    Each row lies in ``size_ms / slide_ms`` windows.  Instead of expanding
    every row that many times, rows are first counted per (key, slide, first
    window) -- a map-side partial aggregate that collapses hot keys.  Each of
    those counts enters at its first window and leaves after its last, so a
    running sum over these steps is the count of every window from one step to
    the next, and windows are written out without holding them in memory.

    ``closed_before`` (epoch ms, optional) makes a row count only toward
    windows whose end is greater than it: the windows that were still open
    when the row arrived.
    """
    if size_ms % slide_ms:
        raise ValueError("the window size must be a multiple of the slide")
    per_row = size_ms // slide_ms
    t = col_of(ts_ms)
    slide_idx = F.floor(t / F.lit(slide_ms)).cast("bigint")
    if closed_before is None:
        first = F.lit(1).cast("bigint")
    else:
        cut = col_of(closed_before)
        first = F.when(cut.isNull(), F.lit(1)).otherwise(
            F.greatest(F.lit(1), F.floor(cut / F.lit(slide_ms)) - slide_idx + 1)
        ).cast("bigint")
    w = F.lit(1).cast("bigint") if weight is None else col_of(weight)
    pre = (
        df.select(*keys, slide_idx.alias("_s"), first.alias("_f"), w.alias("_w"))
        .where(F.col("_f") <= per_row)
        .groupBy(*keys, "_s", "_f")
        .agg(F.sum("_w").alias("_n"))
    )
    if keys:
        # A fixed number of partitions: tasks merged by the size of these counts
        # would be too large for the windows they grow into.
        pre = pre.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    enters = F.struct((F.col("_s") + F.col("_f")).alias("at"), F.col("_n").alias("change"))
    leaves = F.struct((F.col("_s") + per_row + 1).alias("at"), (-F.col("_n")).alias("change"))
    steps = pre.select(*keys, F.inline(F.array(enters, leaves)))
    w = Window.partitionBy(*keys).orderBy("at")
    running = steps.select(
        *keys, "at", F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(out), F.lead("at").over(w).alias("_next")
    ).where((F.col(out) > 0) & (F.col("_next") > F.col("at")))
    windows = running.select(*keys, out, F.explode(F.sequence("at", F.col("_next") - 1)).alias("_e"))
    return windows.select(*keys, (F.col("_e") * slide_ms).alias("_we"), out)


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    size_ms: int,
    slide_ms: int,
    *,
    closed_before: Column | str | None = None,
    out: str = "cnt",
) -> DataFrame:
    """Rows per key per hop window: keys, window_start, window_end (timestamps) and ``out``."""
    counted = hop_counts_ms(df, keys, ts_ms, size_ms, slide_ms, closed_before=closed_before, out=out)
    return counted.select(
        *keys,
        ms_to_ts(F.col("_we") - size_ms).alias("window_start"),
        ms_to_ts("_we").alias("window_end"),
        out,
    )


def session_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    gap_ms: int,
    *,
    chunk_ms: int = 60_000,
) -> DataFrame:
    """Sessions per key: maximal runs whose consecutive rows are at most ``gap_ms`` apart.

    A session opens at its first row and ends ``gap_ms`` after its last row.
    To keep a busy key from landing in one task, each key's timeline is cut
    into ``chunk_ms`` chunks: sessions are found inside every (key, chunk),
    then stitched across chunk borders using one summary row per chunk.
    Output: keys, session_start, session_end (timestamps) and cnt.
    """
    if chunk_ms < gap_ms:
        chunk_ms = gap_ms
    t = F.col(ts_ms)
    rows = df.select(*keys, t.alias("_t")).withColumn("_c", window_floor("_t", chunk_ms))

    # Local sessions within each (key, chunk).
    w = Window.partitionBy(*keys, "_c").orderBy("_t")
    local = rows.withColumn(
        "_new", F.coalesce((F.col("_t") - F.lag("_t").over(w)) > gap_ms, F.lit(True)).cast("int")
    ).withColumn("_ls", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = materialize(local.groupBy(*keys, "_c", "_ls").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_n")
    ))

    # Stitch: does each chunk's first local session continue the previous chunk's last one?
    chunks = sessions.groupBy(*keys, "_c").agg(
        F.min("_first").alias("_cfirst"),
        F.max("_last").alias("_clast"),
        F.max("_ls").alias("_nloc"),
        F.max_by("_first", "_ls").alias("_last_start"),
    )
    wc = Window.partitionBy(*keys).orderBy("_c")
    chunks = chunks.withColumn(
        "_opens", F.coalesce((F.col("_cfirst") - F.lag("_clast").over(wc)) > gap_ms, F.lit(True))
    )
    # Start of the session still open at the end of each chunk, carried forward.
    chunks = chunks.withColumn(
        "_own_start", F.when(F.col("_opens") | (F.col("_nloc") > 1), F.col("_last_start"))
    ).withColumn(
        "_carry", F.last("_own_start", ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1))
    )
    joined = sessions.join(
        chunks.select(*keys, "_c", "_opens", "_carry").withColumnsRenamed({k: f"_k_{k}" for k in keys})
        .withColumnRenamed("_c", "_kc"),
        on=_eq_null_safe(keys, "_c", "_kc"),
        how="inner",
    )
    start = F.when((F.col("_ls") == 1) & ~F.col("_opens"), F.col("_carry")).otherwise(F.col("_first"))
    merged = joined.groupBy(*keys, start.alias("_start")).agg(
        F.max("_last").alias("_end"), F.sum("_n").alias("cnt")
    )
    return merged.select(
        *keys,
        ms_to_ts("_start").alias("session_start"),
        ms_to_ts(F.col("_end") + gap_ms).alias("session_end"),
        "cnt",
    )


def _eq_null_safe(keys: Sequence[str], left_extra: str, right_extra: str) -> Column:
    cond = F.col(left_extra) == F.col(right_extra)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return cond
