"""Jobs over the click log: filters, counts, windows, lateness audits, control filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import ms_to_ts
from eventlens.operators import lateness
from eventlens.operators.joins import named_by_control
from eventlens.operators.transforms import filter_contains as _filter_contains
from eventlens.operators.transforms import filter_equals as _filter_equals
from eventlens.operators.transforms import rebalance as _rebalance
from eventlens.operators.transforms import replicate_rows as _replicate_rows
from eventlens.operators.transforms import route_rows, separate_outputs
from eventlens.operators.windows import session_counts, tumbling_counts
from eventlens.session import materialize
from eventlens.sources.tables import read_table

CLICK_COLUMNS = ["offset", "user", "url", "ts", "received"]
TEN_S = 10_000


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def filter_contains(spark: SparkSession, data_dir: str, *, needle: str = "./prod") -> DataFrame:
    """Clicks whose URL contains ``needle``."""
    return _filter_contains(_clicks(spark, data_dir), "url", needle).select(*CLICK_COLUMNS)


def filter_equals(spark: SparkSession, data_dir: str, *, name: str = "quietlynx") -> DataFrame:
    """Clicks of the user called exactly ``name``."""
    return _filter_equals(_clicks(spark, data_dir), "user", name).select(*CLICK_COLUMNS)


def rebalance(spark: SparkSession, data_dir: str, *, n: int = 4) -> DataFrame:
    """All clicks, spread evenly over ``n`` partitions although busy users made some larger; ``part`` names each row's."""
    # Stored in between: of two repartitions in one plan Spark would leave out the first.
    by_user = materialize(_clicks(spark, data_dir).select(*CLICK_COLUMNS).repartition("user"))
    return _rebalance(by_user, n).withColumn("part", F.spark_partition_id())


def replicate_rows(
    spark: SparkSession, data_dir: str, *, once_user: str = "quietlynx", twice_user: str = "tallheron"
) -> DataFrame:
    """Each click of ``once_user`` once, of ``twice_user`` twice, others never."""
    return _replicate_rows(_clicks(spark, data_dir), "user", {once_user: 1, twice_user: 2}).select(*CLICK_COLUMNS)


def pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (user, url) pair; null is a group value of its own."""
    return _clicks(spark, data_dir).groupBy("user", "url").agg(F.count(F.lit(1)).alias("cnt"))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, a map from each URL to its click count.

    Counting (user, url) pairs first is a map-side partial aggregate; only
    the per-user distinct URLs are gathered into the map.
    """
    pairs = (
        _clicks(spark, data_dir)
        .where(F.col("user").isNotNull() & F.col("url").isNotNull())
        .groupBy("user", "url")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return pairs.groupBy("user").agg(F.map_from_entries(F.collect_list(F.struct("url", "cnt"))).alias("urls"))


def tumbling_count(spark: SparkSession, data_dir: str, *, size_ms: int = TEN_S) -> DataFrame:
    """Clicks per user per tumbling event-time window; every row counts however late."""
    clicks = _clicks(spark, data_dir).where(F.col("ts").isNotNull())
    return tumbling_counts(clicks, ["user"], "ts", size_ms)


def arrival_time_count(spark: SparkSession, data_dir: str, *, size_ms: int = TEN_S) -> DataFrame:
    """Clicks per user per tumbling window of arrival (processing) time."""
    return tumbling_counts(_clicks(spark, data_dir), ["user"], "received", size_ms)


def session_count(spark: SparkSession, data_dir: str, *, gap_ms: int = 5_000) -> DataFrame:
    """Clicks per user session in arrival time; a session ends after ``gap_ms`` without a click."""
    return session_counts(_clicks(spark, data_dir), ["user"], "received", gap_ms)


def event_followups(spark: SparkSession, data_dir: str, *, delay_ms: int = 5_000) -> DataFrame:
    """One follow-up per (user, due time), due ``delay_ms`` of event time after each click."""
    clicks = _clicks(spark, data_dir).where(F.col("ts").isNotNull())
    return clicks.select("user", ms_to_ts(F.col("ts") + delay_ms).alias("due")).distinct()


def arrival_reminders(spark: SparkSession, data_dir: str, *, delays_ms: tuple[int, ...] = (10_000, 60_000)) -> DataFrame:
    """One reminder per (user, due time), due each delay after a click arrives."""
    clicks = _clicks(spark, data_dir)
    due = F.explode(F.array(*[F.col("received") + F.lit(d) for d in delays_ms]))
    return clicks.select("user", due.alias("_due")).distinct().select("user", ms_to_ts("_due").alias("due"))


def watermark_audit(spark: SparkSession, data_dir: str, *, delay_ms: int = 5_000) -> DataFrame:
    """The event-time watermark each click met on arrival, and whether it was late."""
    marked = lateness.with_watermark(_clicks(spark, data_dir), "ts", "offset", delay_ms)
    return marked.select(
        "offset",
        ms_to_ts("ts").alias("ts"),
        ms_to_ts("wm").alias("watermark"),
        (F.col("ts") <= F.col("wm")).alias("late"),
    )


def late_rows(spark: SparkSession, data_dir: str, *, delay_ms: int = 0, out: str | None = None) -> DataFrame:
    """Every click with a time, routed to 'main' or, if at or behind its watermark, to 'late'.

    Each route is a table of its own in the new folder ``out``.
    """
    clicks = _clicks(spark, data_dir).where(F.col("ts").isNotNull())
    marked = lateness.with_watermark(clicks, "ts", "offset", delay_ms)
    is_late = F.col("wm").isNotNull() & (F.col("ts") <= F.col("wm"))
    return separate_outputs(route_rows(marked, is_late, "late").select(*CLICK_COLUMNS, "route"), "route", out)


def _classified(spark: SparkSession, data_dir: str, delay_ms: int, lateness_ms: int, size_ms: int) -> DataFrame:
    return lateness.classify(
        _clicks(spark, data_dir), "ts", "offset", size_ms=size_ms, delay_ms=delay_ms, lateness_ms=lateness_ms
    )


def _window_cols(ws: str = "_ws", size_ms: int = TEN_S):
    return [ms_to_ts(ws).alias("window_start"), ms_to_ts(F.col(ws) + size_ms).alias("window_end")]


def window_late_rows(
    spark: SparkSession, data_dir: str, *, size_ms: int = TEN_S, delay_ms: int = 5_000, out: str | None = None
) -> DataFrame:
    """Per-user window counts of rows that arrived in time, plus each row whose window had closed.

    Counts and diverted rows are tables of their own in the new folder ``out``.
    """
    c = _classified(spark, data_dir, delay_ms, 0, size_ms)
    counted = c.where(F.col("lateness_class") == lateness.ON_TIME).groupBy("user", "_ws").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    counts = counted.select(
        F.lit("count").alias("kind"), "user", *_window_cols("_ws", size_ms), "cnt", F.lit(None).cast("bigint").alias("offset")
    )
    diverted = c.where(F.col("lateness_class") != lateness.ON_TIME).select(
        F.lit("diverted").alias("kind"), "user", *_window_cols("_ws", size_ms), F.lit(None).cast("bigint").alias("cnt"), "offset"
    )
    return separate_outputs(counts.unionByName(diverted), "kind", out)


def allowed_lateness(
    spark: SparkSession, data_dir: str, *, size_ms: int = TEN_S, delay_ms: int = 5_000, lateness_ms: int = 5_000, out: str | None = None
) -> DataFrame:
    """Window counts that stay open ``lateness_ms`` after closing; stragglers re-fire, later rows divert.

    Firings and diverted rows are tables of their own in the new folder ``out``.
    """
    c = _classified(spark, data_dir, delay_ms, lateness_ms, size_ms)
    fires = lateness.window_fires(c, ["user"], "offset").select(
        F.lit("fire").alias("kind"), "user", *_window_cols("_ws", size_ms), "cnt", F.col("offset_of").alias("offset")
    )
    diverted = c.where(F.col("lateness_class") == lateness.DIVERTED).select(
        F.lit("diverted").alias("kind"), "user", *_window_cols("_ws", size_ms), F.lit(None).cast("bigint").alias("cnt"), "offset"
    )
    return separate_outputs(fires.unionByName(diverted), "kind", out)


def window_revisions(
    spark: SparkSession, data_dir: str, *, size_ms: int = TEN_S, delay_ms: int = 5_000, lateness_ms: int = 5_000
) -> DataFrame:
    """The firings of ``allowed_lateness`` numbered per window: 'first', then 'correction's."""
    c = _classified(spark, data_dir, delay_ms, lateness_ms, size_ms)
    fires = lateness.window_fires(c, ["user"], "offset")
    return fires.select(
        "user",
        *_window_cols("_ws", size_ms),
        "revision",
        F.when(F.col("revision") == 0, F.lit("first")).otherwise(F.lit("correction")).alias("label"),
        "cnt",
    )


def lateness_summary(
    spark: SparkSession, data_dir: str, *, size_ms: int = TEN_S, delay_ms: int = 5_000, lateness_ms: int = 5_000
) -> DataFrame:
    """Per window, how many clicks were on time, corrections or diverted: every row accounted for."""
    c = _classified(spark, data_dir, delay_ms, lateness_ms, size_ms)
    cls = F.col("lateness_class")
    agg = c.groupBy("_ws").agg(
        F.count_if(cls == lateness.ON_TIME).alias("on_time"),
        F.count_if(cls == lateness.CORRECTION).alias("corrections"),
        F.count_if(cls == lateness.DIVERTED).alias("diverted"),
    )
    return agg.select(*_window_cols("_ws", size_ms), "on_time", "corrections", "diverted")


def window_count_per_event(spark: SparkSession, data_dir: str, *, size_ms: int = TEN_S) -> DataFrame:
    """For each click, its user's window count so far; then each window's final count."""
    clicks = _clicks(spark, data_dir).where(F.col("ts").isNotNull())
    clicks = clicks.withColumn("_ws", F.col("ts") - F.pmod("ts", F.lit(size_ms)))
    w = Window.partitionBy("user", "_ws").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    per_row = clicks.select(
        "user", *_window_cols("_ws", size_ms), F.lit("element").alias("fire"), "offset",
        F.count(F.lit(1)).over(w).alias("cnt"),
    )
    finals = clicks.groupBy("user", "_ws").agg(F.count(F.lit(1)).alias("cnt")).select(
        "user", *_window_cols("_ws", size_ms), F.lit("final").alias("fire"), F.lit(None).cast("bigint").alias("offset"), "cnt"
    )
    return per_row.unionByName(finals)


def control_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose user equals the control value in force at the click's time."""
    clicks = _clicks(spark, data_dir).where(F.col("ts").isNotNull())
    controls = read_table(spark, data_dir, "control_feed")
    named = named_by_control(
        clicks.select(*CLICK_COLUMNS), controls,
        event_ts="ts", event_key="user", control_ts="ts", control_order="seq", control_value="query",
    )
    return named.select(*CLICK_COLUMNS)
