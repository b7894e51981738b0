"""Timer-driven reports computed from the rows themselves.

A keyed timer service is a sequential device; these functions compute the
times it would fire from the rows: gaps and falls cut each key's timeline into
independent pieces (found with chunked prefix scans), and each piece's chain
of armings is one linear pass over its sorted rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import prefix_fold
from eventlens.session import materialize, ship_code


def _chain_pass(group_cols: list[str], ts_col: str, period_ms: int):
    """Per sorted partition: the times that arm a timer, and whether each is its group's last."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev, due, pending, out = None, None, None, []
        for pdf in batches:
            keys = pdf[group_cols].itertuples(index=False, name=None)
            for key, t in zip(keys, pdf[ts_col].to_numpy()):
                t = int(t)
                if key != prev:
                    if pending is not None:
                        out.append((*pending, True))
                    prev, due, pending = key, None, None
                if due is None or t > due:
                    if pending is not None:
                        out.append((*pending, False))
                    pending, due = (*key, t), t + period_ms
            if len(out) >= 65536:
                yield pd.DataFrame(out, columns=[*group_cols, "_arm", "_last"])
                out = []
        if pending is not None:
            out.append((*pending, True))
        if out:
            yield pd.DataFrame(out, columns=[*group_cols, "_arm", "_last"])

    return run


def timer_arms(df: DataFrame, group_cols: Sequence[str], ts_col: str, period_ms: int) -> DataFrame:
    """The times that arm a single pending timer of ``period_ms`` in each group, in time order.

    A time arms when no timer is pending: the group's first time does, then
    the first time after each arming + ``period_ms``.  Groups are sorted
    within their partitions and walked batch by batch, so a group of any size
    is processed in one linear pass without being collected.  Adds ``_last``:
    whether the arming is its group's last.
    """
    ship_code()
    group_cols = list(group_cols)
    rows = df.select(*group_cols, F.col(ts_col).cast("bigint").alias(ts_col))
    ordered = rows.repartition(*group_cols).sortWithinPartitions(*group_cols, ts_col)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in group_cols)
    return ordered.mapInPandas(_chain_pass(group_cols, ts_col, period_ms), f"{fields}, _arm bigint, _last boolean")


def runs_by_gap(
    df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, gap_ms: int, chunk_ms: int = 3_600_000
) -> DataFrame:
    """Add ``_run``: the start time of each row's run, where a run breaks at a gap > ``gap_ms``.

    Both steps are chunked prefix scans, so a busy key is split by time.
    """
    chunk = F.col(ts) - F.pmod(F.col(ts), F.lit(chunk_ms))
    with_prev = prefix_fold(df, keys, [ts, tiebreak], chunk, {"_prev": ("last", F.col(ts))}, inclusive=False)
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col(ts) - F.col("_prev") > gap_ms), F.col(ts))
    )
    return prefix_fold(starts, keys, [ts, tiebreak], chunk, {"_run": ("last", F.col("_start"))}).drop("_prev", "_start")


def throttled_fire_times(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, period_ms: int) -> DataFrame:
    """Times (``fire_ms``) at which a single pending ``period_ms`` timer per key fires.

    A row arms the timer at its ts + period unless one is pending; the timer
    fires and the next row after the firing arms it again; end of input fires
    a pending timer.  A gap longer than the period always finds no timer
    pending, so the chain restarts there and each run is chained separately.
    """
    runs = runs_by_gap(df.select(*keys, ts, tiebreak), keys, ts, tiebreak, period_ms)
    arms = timer_arms(runs, [*keys, "_run"], ts, period_ms)
    return arms.select(*keys, (F.col("_arm") + F.lit(period_ms)).alias("fire_ms"))


def rising_alerts(
    readings: DataFrame, key: str, ts_ms: str, seq: str, value: str, hold_ms: int, chunk_ms: int = 3_600_000
) -> DataFrame:
    """Alert times when a value rises and does not fall again within ``hold_ms``.

    A strict rise arms a timer at its time + ``hold_ms`` unless one is armed; a
    strict fall cancels it; an equal value does nothing; a reading at the due
    time is handled before the timer; end of input fires armed timers.
    Since a fall always leaves no timer armed, the readings between two falls
    form independent segments, processed in parallel: in each, the arming
    rises are a greedy chain, every arming but the last fires, and the last
    fires only if the segment's closing fall comes after its due time.
    """
    r = readings.where(F.col(value).isNotNull()).select(key, ts_ms, seq, value)
    chunk = F.col(ts_ms) - F.pmod(F.col(ts_ms), F.lit(chunk_ms))
    r = prefix_fold(r, [key], [ts_ms, seq], chunk, {"_prev": ("last", F.col(value))}, inclusive=False)
    r = r.withColumn("_dir", F.signum(F.col(value) - F.col("_prev")))
    r = prefix_fold(
        r, [key], [ts_ms, seq], chunk, {"_seg": ("count", F.when(F.col("_dir") < 0, F.lit(1)))}, inclusive=True
    )
    r = materialize(r.select(key, ts_ms, "_dir", "_seg"))
    arms = timer_arms(r.where(F.col("_dir") > 0), [key, "_seg"], ts_ms, hold_ms)
    falls = r.where(F.col("_dir") < 0).select(
        F.col(key).alias("_fk"), (F.col("_seg") - 1).alias("_fseg"), F.col(ts_ms).alias("_fall_ts")
    )
    arms = arms.join(falls, (F.col(key) == F.col("_fk")) & (F.col("_seg") == F.col("_fseg")), "left")
    # Every arming but a segment's last fires; the last fires unless the closing fall comes by its due time.
    fires = arms.where(
        ~F.col("_last") | F.col("_fall_ts").isNull() | (F.col("_arm") + hold_ms < F.col("_fall_ts"))
    )
    return fires.select(key, (F.col("_arm") + F.lit(hold_ms)).alias("alert_ms"))
