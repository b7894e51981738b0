"""Continuous forms of the jobs.

Each function reads its tables as file streams from ``data_dir`` (files named
``<table>*.parquet``), runs every micro-batch available now under a stable
checkpoint folder and returns the job's result table as it stands afterwards.
Called again with the same ``out`` after more files arrived, a job continues
where it stopped.

Two designs are used:

* built-in stateful operators (aggregation in ``update`` mode, stream-stream
  joins with watermarks) where their semantics are the job's semantics;
* ``foreachBatch`` with state kept per batch id (``BatchStore``) where a job
  judges lateness row by row in arrival order -- Spark's own watermark is
  advanced per batch, so rows would be judged by batch boundaries instead.
  These jobs carry the event-time high-water mark and the open windows from
  batch to batch, and close every window at the end of the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import ms_to_ts
from eventlens.operators.aggregates import stats_columns
from eventlens.operators.aggregates import word_count as _word_count
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import arrival_high_water
from eventlens.operators.windows import hop_counts_ms
from eventlens.session import scratch_dir
from eventlens.sources.behavior import behavior_views, parse_behavior
from eventlens.sources.upsert import changes, init_target, latest_per_key, merged_state
from eventlens.sources.tables import read_table
from eventlens.sources.tablestore import create_table, replace_contents
from eventlens.streaming.keyed import KeyedResult
from eventlens.streaming.runner import run_available, table_stream
from eventlens.streaming.state import BatchStore

HOUR_MS = 3_600_000
FIVE_MIN_MS = 300_000
TEN_S = 10_000


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return (out or scratch_dir(spark, name)).rstrip("/")


# --- keyed results kept current by built-in streaming aggregation -------------

def word_count_stream(spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Count per word, updated after every batch of text lines."""
    out = _out(spark, out, "word_count_stream")
    counts = _word_count(table_stream(spark, data_dir, "word_lines", max_files=max_files))
    result = KeyedResult(spark, f"{out}/result", ["word"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(result.write_batch), f"{out}/checkpoint")
    return result.current().select("word", "cnt")


def sliding_count_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Views per product per 1 h / 5 min window, every view counted however late.

    The streaming state holds one count per (product, 5-minute slide), a
    twelfth of the per-window state; windows are summed from slides when the
    result is read.  Lines that do not parse go to ``<out>/quarantine``.
    """
    out = _out(spark, out, "sliding_count_stream")
    lines = table_stream(spark, data_dir, "behavior_log", max_files=max_files)
    run_available(_rejected_lines(lines).writeStream.format("parquet").option("path", f"{out}/quarantine"),
                  f"{out}/checkpoint-quarantine")
    views = behavior_views(lines)
    per_slide = views.groupBy("product_id", F.floor(F.col("ts_ms") / FIVE_MIN_MS).cast("bigint").alias("_slide")).agg(
        F.count(F.lit(1)).alias("n")
    )
    result = KeyedResult(spark, f"{out}/result", ["product_id", "_slide"])
    run_available(per_slide.writeStream.outputMode("update").foreachBatch(result.write_batch), f"{out}/checkpoint")
    slides = result.current(spread_by=["product_id"]).withColumn("_t", F.col("_slide") * FIVE_MIN_MS)
    counted = hop_counts_ms(slides, ["product_id"], "_t", HOUR_MS, FIVE_MIN_MS, weight="n", out="views")
    return counted.select(
        "product_id", ms_to_ts(F.col("_we") - HOUR_MS).alias("window_start"), ms_to_ts("_we").alias("window_end"),
        F.col("views").cast("bigint").alias("views"),
    )


def summary_stats_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-shop payment statistics, updated after every batch of ledger entries."""
    out = _out(spark, out, "summary_stats_stream")
    app = table_stream(spark, data_dir, "app_ledger", max_files=max_files)
    v = F.col("amount_cents")
    stats = app.groupBy("shop_id").agg(
        F.min(v).alias("_min"), F.max(v).alias("_max"), F.sum(v).alias("_sum"), F.count(v).alias("_n")
    )
    result = KeyedResult(spark, f"{out}/result", ["shop_id"])
    run_available(stats.writeStream.outputMode("update").foreachBatch(result.write_batch), f"{out}/checkpoint")
    return result.current().select("shop_id", *stats_columns("_min", "_max", "_sum", "_n", "_cents"))


# --- stream-stream joins ------------------------------------------------------

def _ledger_streams(spark: SparkSession, data_dir: str, max_files: int | None, delay: str | None):
    app = table_stream(spark, data_dir, "app_ledger", max_files=max_files).select(
        F.col("txn_id").alias("app_txn"), F.col("entry_id").alias("app_entry_id"), ms_to_ts("ts").alias("app_ts"),
        F.col("amount_cents").alias("app_cents"),
    )
    bank = table_stream(spark, data_dir, "bank_ledger", max_files=max_files).select(
        F.col("txn_id").alias("bank_txn"), F.col("entry_id").alias("bank_entry_id"), ms_to_ts("ts").alias("bank_ts"),
        F.col("amount_cents").alias("bank_cents"),
    )
    if delay:
        app, bank = app.withWatermark("app_ts", delay), bank.withWatermark("bank_ts", delay)
    return app, bank


PAIR = ["txn_id", "app_entry_id", "bank_entry_id", "app_ts", "bank_ts", "app_cents", "bank_cents"]


def _join_to_files(joined: DataFrame, out: str) -> DataFrame:
    pairs = joined.withColumn("txn_id", F.col("app_txn"))
    cols = PAIR + (["window_start"] if "window_start" in joined.columns else [])
    run_available(pairs.select(*cols).writeStream.format("parquet").option("path", f"{out}/pairs"), f"{out}/checkpoint")
    return joined.sparkSession.read.parquet(f"{out}/pairs").select(*cols)


def history_join_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    retention_s: int | None = None,
) -> DataFrame:
    """Every app/bank pair of one transaction, emitted when its second row arrives.

    State never expires unless ``retention_s`` is given; then rows further
    apart than that no longer pair and each side's state is dropped once the
    other side's watermark has passed it by the retention.
    """
    out = _out(spark, out, "history_join_stream")
    delay = f"{int(retention_s)} seconds" if retention_s else None
    app, bank = _ledger_streams(spark, data_dir, max_files, delay)
    cond = F.col("app_txn") == F.col("bank_txn")
    if retention_s:
        span = F.expr(f"INTERVAL {int(retention_s)} SECONDS")
        cond = cond & (F.col("bank_ts") >= F.col("app_ts") - span) & (F.col("bank_ts") <= F.col("app_ts") + span)
    return _join_to_files(app.join(bank, cond, "inner"), out)


def interval_join_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    bound_s: int = 5, delay: str = "1 hour",
) -> DataFrame:
    """App/bank pairs within ``bound_s`` seconds; each side's state ends once the other side's watermark passes it."""
    out = _out(spark, out, "interval_join_stream")
    app, bank = _ledger_streams(spark, data_dir, max_files, delay)
    cond = (
        (F.col("app_txn") == F.col("bank_txn"))
        & (F.col("bank_ts") >= F.col("app_ts") - F.expr(f"INTERVAL {int(bound_s)} SECONDS"))
        & (F.col("bank_ts") <= F.col("app_ts") + F.expr(f"INTERVAL {int(bound_s)} SECONDS"))
    )
    return _join_to_files(app.join(bank, cond, "inner"), out)


def window_join_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    size_s: int = 10, delay: str = "1 hour",
) -> DataFrame:
    """App/bank pairs of one transaction in the same tumbling window; a window's state ends with the watermark."""
    out = _out(spark, out, "window_join_stream")
    app, bank = _ledger_streams(spark, data_dir, max_files, delay)
    size_ms = size_s * 1000
    app = app.withColumn("app_ws", F.unix_millis("app_ts") - F.pmod(F.unix_millis("app_ts"), F.lit(size_ms)))
    bank = bank.withColumn("bank_ws", F.unix_millis("bank_ts") - F.pmod(F.unix_millis("bank_ts"), F.lit(size_ms)))
    # Same window implies the times are less than one window apart; stating that
    # bound lets the join drop a row's state once the watermark passes it.
    cond = (
        (F.col("app_txn") == F.col("bank_txn"))
        & (F.col("app_ws") == F.col("bank_ws"))
        & (F.col("bank_ts") > F.col("app_ts") - F.expr(f"INTERVAL {int(size_s)} SECONDS"))
        & (F.col("bank_ts") < F.col("app_ts") + F.expr(f"INTERVAL {int(size_s)} SECONDS"))
    )
    joined = app.join(bank, cond, "inner").withColumn("window_start", ms_to_ts("app_ws"))
    return _join_to_files(joined, out)


# --- keyed target merged by every batch ---------------------------------------

def upsert_latest_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    target: str = "url_latest_stream",
) -> DataFrame:
    """Merge each batch's latest URL per user into the target; also record each batch's row changes.

    The target is kept as a keyed result: the stored snapshot as its base and
    one folder of changed rows per batch, compacted now and then.  A batch
    reads the current rows of its own users only, so its cost follows the
    batch, not the table.  The state after batch ``b`` depends only on the
    state before it, so a retried batch rewrites the same rows and the same
    change records.  When the run ends the catalog table ``target`` is
    switched to the merged state.
    """
    out = _out(spark, out, "upsert_latest_stream")
    state = KeyedResult(spark, f"{out}/target", ["username"])
    changes_store = BatchStore(spark, f"{out}/state")
    snapshot = read_table(spark, data_dir, "url_snapshot").select(
        "username", "url", F.lit(None).cast("bigint").alias("last_offset"))
    state.set_base(snapshot)

    def step(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch, "user", "url", "offset").persist()
        mine = latest.select(F.col("k").alias("username"))
        before = state.current(upto=batch_id - 1).join(mine, "username", "left_semi").persist()
        after = merged_state(before, latest)
        changed = after.join(before, ["username", "url", "last_offset"], "left_anti")
        state.write_batch(changed, batch_id)
        new_rows = state.store.get(state.name, batch_id).drop("batch_id")
        kept = before.join(new_rows.select("username"), "username", "left_anti")
        changes_store.put("changes", batch_id, changes(before, kept.unionByName(new_rows), "username", "url"))
        before.unpersist()
        latest.unpersist()

    clicks = table_stream(spark, data_dir, "click_log", max_files=max_files)
    run_available(clicks.writeStream.foreachBatch(step), f"{out}/checkpoint")
    init_target(spark, target, snapshot.select("username", "url"), f"{out}/table")
    replace_contents(spark, target, state.current(), f"{out}/table")
    return spark.table(target).select("username", "url")


def changelog_stream(spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """The row changes each batch of the streaming upsert made to its target, with the batch id."""
    out = _out(spark, out, "changelog_stream")
    upsert_latest_stream(spark, data_dir, out=out, max_files=max_files, target="url_latest_changelog")
    return BatchStore(spark, f"{out}/state").all("changes").select("batch_id", "op", "username", "url")


# --- arrival-order lateness across batches --------------------------------------

def _high_water(store: BatchStore, batch_id: int) -> int | None:
    prev = store.previous("high_water", batch_id)
    row = prev.first() if prev is not None else None
    return row["ts"] if row is not None else None


def _marked(df: DataFrame, ts: str, order: str, carried: int | None) -> DataFrame:
    """Rows with ``prev_max``: the largest earlier time, this batch's earlier rows and all earlier batches."""
    marked = arrival_high_water(df, ts, order, "_in_batch")
    carried_col = F.lit(carried).cast("bigint")
    return marked.withColumn("prev_max", F.greatest(F.col("_in_batch"), carried_col)).drop("_in_batch")


def _save_high_water(store: BatchStore, batch_id: int, rows: DataFrame, ts: str, carried: int | None) -> int | None:
    top = rows.agg(F.max(ts).alias("m")).first()["m"]
    new = max([v for v in (top, carried) if v is not None], default=None)
    spark = rows.sparkSession
    store.put("high_water", batch_id, spark.createDataFrame([(new,)], "ts bigint"))
    return new


def _windowed_stream(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    prepare: Callable[[DataFrame], DataFrame],
    ts: str,
    order: str,
    count_open: Callable[[DataFrame], DataFrame],
    merge_open: Callable[[DataFrame], DataFrame],
    closes_at: Callable[[DataFrame], F.Column],
    emit: Callable[[DataFrame], DataFrame],
    quarantine: Callable[[DataFrame], DataFrame] | None = None,
    emit_to: Callable[[DataFrame, int], None] | None = None,
) -> BatchStore:
    """Shared loop of the windowed jobs that judge lateness in arrival order.

    Per batch: mark each row with the high-water mark it met, fold its
    contribution into the open windows (``count_open`` on the batch, then
    ``merge_open`` over old and new open rows), emit the windows whose close
    time the new high-water mark has reached, and keep the rest open.  At the
    end of the input every open window is emitted.  ``quarantine``, if given,
    picks the batch's rejected input rows for a side table.  ``emit_to``, if
    given, receives each batch's emitted rows (and, with batch id -1, those
    emitted at the end of the input) instead of the batch store.
    """
    store = BatchStore(spark, f"{out}/state")

    def step(batch: DataFrame, batch_id: int) -> None:
        if quarantine is not None:
            store.put("quarantine", batch_id, quarantine(batch))
        rows = prepare(batch).persist()
        carried = _high_water(store, batch_id)
        contrib = count_open(_marked(rows, ts, order, carried))
        prev = store.previous("open", batch_id)
        merged = merge_open(contrib if prev is None else prev.drop("batch_id").unionByName(contrib))
        new_hw = _save_high_water(store, batch_id, rows, ts, carried)
        hw = F.lit(new_hw).cast("bigint")
        store.put("open", batch_id, merged.where(~(closes_at(merged) <= hw) | hw.isNull()))
        closed = emit(merged.where(closes_at(merged) <= hw))
        if emit_to is None:
            store.put("emitted", batch_id, closed)
        else:
            emit_to(closed, batch_id)
        rows.unpersist()

    run_available(stream.writeStream.foreachBatch(step), f"{out}/checkpoint")
    last = store.latest("open")
    if last is not None:
        # End of input closes every window still open.
        final = emit(last[1].drop("batch_id"))
        if emit_to is None:
            final.write.mode("overwrite").parquet(f"{out}/state/at_end")
        else:
            emit_to(final, -1)
    return store


def _emitted(store: BatchStore, out: str) -> DataFrame:
    emitted = store.all("emitted").drop("batch_id")
    at_end = store.read_path("at_end")
    return emitted if at_end is None else emitted.unionByName(at_end)


def hot_items_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None, n: int = 3
) -> DataFrame:
    """Top ``n`` products per 1 h / 5 min window, appended once per window after it closes."""
    out = _out(spark, out, "hot_items_stream")

    def count_open(marked: DataFrame) -> DataFrame:
        return hop_counts_ms(marked, ["product_id"], "ts_ms", HOUR_MS, FIVE_MIN_MS, closed_before="prev_max", out="views")

    def merge_open(rows: DataFrame) -> DataFrame:
        return rows.groupBy("product_id", "_we").agg(F.sum("views").alias("views"))

    def emit(windows: DataFrame) -> DataFrame:
        ranked = top_n(windows, ["_we"], [F.col("views").desc(), F.col("product_id").asc()], n)
        return ranked.select(
            ms_to_ts(F.col("_we") - HOUR_MS).alias("window_start"), ms_to_ts("_we").alias("window_end"), "rank",
            "product_id", F.col("views").cast("bigint").alias("views"),
        )

    stream = table_stream(spark, data_dir, "behavior_log", max_files=max_files)
    store = _windowed_stream(
        spark, stream, out, behavior_views, "ts_ms", "pos", count_open, merge_open, lambda w: F.col("_we"), emit,
        quarantine=_rejected_lines,
    )
    return _emitted(store, out)


def _rejected_lines(lines: DataFrame) -> DataFrame:
    return parse_behavior(lines).where(~F.col("valid")).select("pos", "raw")


def _hourly_visitors(spark: SparkSession, data_dir: str, out: str, max_files: int | None, exact: bool) -> DataFrame:
    def count_open(marked: DataFrame) -> DataFrame:
        ws = F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))
        counted = marked.where(F.col("prev_max").isNull() | (F.col("prev_max") < ws + HOUR_MS))
        if exact:
            return counted.select(ws.alias("_ws"), "user_id").distinct()
        return counted.groupBy(ws.alias("_ws")).agg(F.hll_sketch_agg("user_id", 14).alias("sketch"))

    def merge_open(rows: DataFrame) -> DataFrame:
        if exact:
            return rows.distinct()
        return rows.groupBy("_ws").agg(F.hll_union_agg("sketch").alias("sketch"))

    def emit(open_rows: DataFrame) -> DataFrame:
        if exact:
            agg = open_rows.groupBy("_ws").agg(F.count(F.lit(1)).alias("uv"))
        else:
            agg = open_rows.select("_ws", F.hll_sketch_estimate("sketch").cast("double").alias("uv_estimate"))
        return agg.select(
            ms_to_ts("_ws").alias("window_start"), ms_to_ts(F.col("_ws") + HOUR_MS).alias("window_end"),
            *[c for c in agg.columns if c != "_ws"],
        )

    stream = table_stream(spark, data_dir, "behavior_log", max_files=max_files)
    store = _windowed_stream(
        spark, stream, out, behavior_views, "ts_ms", "pos", count_open, merge_open,
        lambda w: F.col("_ws") + HOUR_MS, emit,
    )
    return _emitted(store, out)


def unique_visitors_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Exact distinct viewers per hour, emitted once each hour closes (0 s tolerated disorder)."""
    return _hourly_visitors(spark, data_dir, _out(spark, out, "unique_visitors_stream"), max_files, True)


def approx_unique_visitors_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Distinct viewers per hour estimated from a fixed-size sketch per open hour."""
    return _hourly_visitors(spark, data_dir, _out(spark, out, "approx_unique_visitors_stream"), max_files, False)


def tumbling_count_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    size_ms: int = TEN_S, delay_ms: int = 5_000,
) -> DataFrame:
    """Clicks per user per 10 s window with 5 s tolerated disorder, appended once per window when it closes."""
    out = _out(spark, out, "tumbling_count_stream")

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("ts").isNotNull())

    def count_open(marked: DataFrame) -> DataFrame:
        ws = F.col("ts") - F.pmod("ts", F.lit(size_ms))
        wm = F.col("prev_max") - delay_ms - 1
        on_time = marked.where(wm.isNull() | (wm < ws + size_ms - 1))
        return on_time.groupBy("user", ws.alias("_ws")).agg(F.count(F.lit(1)).alias("cnt"))

    def merge_open(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user", "_ws").agg(F.sum("cnt").alias("cnt"))

    def emit(windows: DataFrame) -> DataFrame:
        return windows.select(
            "user", ms_to_ts("_ws").alias("window_start"), ms_to_ts(F.col("_ws") + size_ms).alias("window_end"),
            F.col("cnt").cast("bigint").alias("cnt"),
        )

    stream = table_stream(spark, data_dir, "click_log", max_files=max_files)
    store = _windowed_stream(
        spark, stream, out, prepare, "ts", "offset", count_open, merge_open,
        lambda w: F.col("_ws") + size_ms + delay_ms, emit,
    )
    return _emitted(store, out)


def sql_tumble_count_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    delay_ms: int = 3_000, result: str = "hourly_user_clicks_stream",
) -> DataFrame:
    """Hourly clicks per user as a continuous SQL insert, 3 s watermark judged in arrival order.

    Each batch is exposed to SQL as ``click_batch`` with the high-water mark
    every row met; the batch's counted rows are aggregated by SQL and folded
    into the open hours, which are inserted once closed.
    """
    out = _out(spark, out, "sql_tumble_count_stream")

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("ts").isNotNull()).withColumn("time_ltz", F.timestamp_millis("ts"))

    def count_open(marked: DataFrame) -> DataFrame:
        marked.createOrReplaceTempView("click_batch")
        return marked.sparkSession.sql(f"""
            SELECT user, unix_millis(win.end) AS _we, count(user) AS cnt
            FROM (SELECT user, prev_max, window(time_ltz, '1 hour') AS win FROM click_batch) b
            WHERE prev_max IS NULL OR prev_max < unix_millis(win.end) + {int(delay_ms)}
            GROUP BY user, win.end
        """)

    def merge_open(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user", "_we").agg(F.sum("cnt").alias("cnt"))

    def emit(windows: DataFrame) -> DataFrame:
        return windows.select("user", ms_to_ts("_we").alias("window_end"), F.col("cnt").cast("bigint").alias("cnt"))

    # The declared result table: one partition per micro-batch (and -1 for the
    # end of the input), each written with INSERT OVERWRITE, so a retried
    # batch replaces its own rows instead of adding them again.
    create_table(spark, result, "user STRING, window_end TIMESTAMP, cnt BIGINT, batch_id BIGINT", f"{out}/result",
                 partitioned_by="batch_id")

    def insert(closed: DataFrame, batch_id: int) -> None:
        closed.createOrReplaceTempView("closed_hours")
        closed.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {result} PARTITION (batch_id = {int(batch_id)}) "
            "SELECT user, window_end, cnt FROM closed_hours"
        )

    stream = table_stream(spark, data_dir, "click_log", max_files=max_files)
    _windowed_stream(
        spark, stream, out, prepare, "ts", "offset", count_open, merge_open,
        lambda w: F.col("_we") + delay_ms, emit, emit_to=insert,
    )
    spark.catalog.refreshTable(result)
    return spark.table(result).select("user", "window_end", "cnt")


def late_rows_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None, delay_ms: int = 0
) -> DataFrame:
    """Clicks split into a main table and a table of late rows, judged against all earlier arrivals."""
    out = _out(spark, out, "late_rows_stream")
    store = BatchStore(spark, f"{out}/state")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ts").isNotNull()).persist()
        carried = _high_water(store, batch_id)
        marked = _marked(rows, "ts", "offset", carried)
        wm = F.col("prev_max") - delay_ms - 1
        late = wm.isNotNull() & (F.col("ts") <= wm)
        cols = ["offset", "user", "url", "ts", "received"]
        store.put("main", batch_id, marked.where(~late).select(*cols))
        store.put("late", batch_id, marked.where(late).select(*cols))
        _save_high_water(store, batch_id, rows, "ts", carried)
        rows.unpersist()

    run_available(table_stream(spark, data_dir, "click_log", max_files=max_files).writeStream.foreachBatch(step),
                  f"{out}/checkpoint")
    cols = ["offset", "user", "url", "ts", "received"]
    main = store.all("main").select(*cols, F.lit("main").alias("route"))
    late = store.all("late").select(*cols, F.lit("late").alias("route"))
    return main.unionByName(late)


def session_count_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None, gap_ms: int = 5_000
) -> DataFrame:
    """Per-user arrival-time sessions, each emitted once closed.

    Arrival time never falls as offsets rise, so once the stream has seen a
    time beyond a session's last click + gap, nothing can extend it.  Open
    sessions (start, last, count) are carried to the next batch as weighted
    rows and stitched with the new clicks.
    """
    out = _out(spark, out, "session_count_stream")
    store = BatchStore(spark, f"{out}/state")

    def stitch(rows: DataFrame) -> DataFrame:
        w = Window.partitionBy("user").orderBy("_first", "_last")
        prev_last = F.max("_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
        marked = rows.withColumn("_new", F.coalesce((F.col("_first") - prev_last) > gap_ms, F.lit(True)).cast("int"))
        marked = marked.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return marked.groupBy("user", "_sid").agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n")
        ).drop("_sid")

    def emit(sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "user", ms_to_ts("_first").alias("session_start"), ms_to_ts(F.col("_last") + gap_ms).alias("session_end"),
            F.col("_n").cast("bigint").alias("cnt"),
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("user", F.col("received").alias("_first"), F.col("received").alias("_last"),
                            F.lit(1).cast("bigint").alias("_n"))
        prev = store.previous("open", batch_id)
        carried = _high_water(store, batch_id)
        sessions = stitch(rows if prev is None else prev.drop("batch_id").unionByName(rows)).persist()
        new_hw = _save_high_water(store, batch_id, batch, "received", carried)
        closed = (F.col("_last") + gap_ms) < F.lit(new_hw)
        store.put("open", batch_id, sessions.where(~closed))
        store.put("emitted", batch_id, emit(sessions.where(closed)))
        sessions.unpersist()

    run_available(table_stream(spark, data_dir, "click_log", max_files=max_files).writeStream.foreachBatch(step),
                  f"{out}/checkpoint")
    last = store.latest("open")
    if last is not None:
        emit(last[1].drop("batch_id")).write.mode("overwrite").parquet(f"{out}/state/at_end")
    return _emitted(store, out)


def window_revisions_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    size_ms: int = TEN_S, delay_ms: int = 5_000, lateness_ms: int = 5_000,
) -> DataFrame:
    """Per-user window counts: a first firing when each window closes, then one correction per straggler.

    State per open window: its on-time count, corrections so far and whether
    it fired.  A window leaves the state once the watermark is past its
    lateness; rows later than that go to the ``diverted`` table.
    """
    out = _out(spark, out, "window_revisions_stream")
    store = BatchStore(spark, f"{out}/state")
    last_of = F.col("_ws") + (size_ms - 1)

    def revision_rows(df: DataFrame) -> DataFrame:
        return df.select(
            "user", ms_to_ts("_ws").alias("window_start"), ms_to_ts(F.col("_ws") + size_ms).alias("window_end"),
            F.col("revision").cast("bigint").alias("revision"),
            F.when(F.col("revision") == 0, F.lit("first")).otherwise(F.lit("correction")).alias("label"),
            F.col("cnt").cast("bigint").alias("cnt"),
        )

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("ts").isNotNull()).persist()
        carried = _high_water(store, batch_id)
        marked = _marked(rows, "ts", "offset", carried).withColumn("_ws", F.col("ts") - F.pmod("ts", F.lit(size_ms)))
        wm = F.col("prev_max") - delay_ms - 1
        marked = marked.withColumn(
            "_cls", F.when(wm.isNull() | (wm < last_of), 0).when(wm < last_of + lateness_ms, 1).otherwise(2)
        )
        prev = store.previous("windows", batch_id)
        # A window may begin with a correction; it is then kept with no row on time.
        fresh = marked.where("_cls < 2").groupBy("user", "_ws").agg(F.count_if(F.col("_cls") == 0).alias("on_time"))
        fresh = fresh.select("user", "_ws", "on_time", F.lit(0).cast("bigint").alias("n_corr"), F.lit(False).alias("fired"))
        if prev is not None:
            fresh = prev.drop("batch_id").unionByName(fresh)
        windows = fresh.groupBy("user", "_ws").agg(
            F.sum("on_time").alias("on_time"), F.sum("n_corr").alias("n_corr"), F.max("fired").alias("fired")
        ).persist()
        # Corrections of this batch, numbered after the window's earlier ones.
        corr = marked.where("_cls = 1").select("user", "_ws", "offset")
        wr = Window.partitionBy("user", "_ws").orderBy("offset")
        corr = corr.withColumn("_r", F.row_number().over(wr))
        w = windows.select(F.col("user").alias("_u"), F.col("_ws").alias("_w"), "on_time", "n_corr")
        corr = corr.join(w, F.col("user").eqNullSafe(F.col("_u")) & (F.col("_ws") == F.col("_w")), "left")
        corr = corr.select(
            "user", "_ws",
            (F.when(F.col("on_time") > 0, 1).otherwise(0) + F.col("n_corr") + F.col("_r") - 1).alias("revision"),
            (F.col("on_time") + F.col("n_corr") + F.col("_r")).alias("cnt"),
        )
        added = marked.where("_cls = 1").groupBy("user", "_ws").agg(F.count(F.lit(1)).alias("_added"))
        new_hw = _save_high_water(store, batch_id, rows, "ts", carried)
        hw_wm = F.lit(new_hw).cast("bigint") - delay_ms - 1
        closes = hw_wm >= last_of
        firsts = windows.where(~F.col("fired") & (F.col("on_time") > 0) & closes).select(
            "user", "_ws", F.lit(0).alias("revision"), F.col("on_time").alias("cnt")
        )
        store.put("revisions", batch_id, revision_rows(firsts.unionByName(corr)))
        store.put("diverted", batch_id, marked.where("_cls = 2").select("offset", "user", "url", "ts", "received"))
        a = added.select(F.col("user").alias("_u"), F.col("_ws").alias("_w"), "_added")
        nxt = windows.join(a, F.col("user").eqNullSafe(F.col("_u")) & (F.col("_ws") == F.col("_w")), "left").select(
            "user", "_ws", "on_time", (F.col("n_corr") + F.coalesce("_added", F.lit(0))).alias("n_corr"),
            (F.col("fired") | ((F.col("on_time") > 0) & closes)).alias("fired"),
        )
        store.put("windows", batch_id, nxt.where(~(hw_wm >= last_of + lateness_ms)))
        windows.unpersist()
        rows.unpersist()

    run_available(table_stream(spark, data_dir, "click_log", max_files=max_files).writeStream.foreachBatch(step),
                  f"{out}/checkpoint")
    last = store.latest("windows")
    if last is not None:
        # End of input fires every window that has on-time rows and has not fired.
        pending = last[1].where(~F.col("fired") & (F.col("on_time") > 0)).select(
            "user", "_ws", F.lit(0).alias("revision"), F.col("on_time").alias("cnt"))
        revision_rows(pending).write.mode("overwrite").parquet(f"{out}/state/at_end")
    revisions = store.all("revisions").drop("batch_id")
    at_end = store.read_path("at_end")
    return revisions if at_end is None else revisions.unionByName(at_end)


def ingest_time_count_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None, size: str = "10 seconds"
) -> DataFrame:
    """Clicks per user per window of the wall-clock time at which the stream reads them."""
    out = _out(spark, out, "ingest_time_count_stream")
    clicks = table_stream(spark, data_dir, "click_log", max_files=max_files).withColumn("read_at", F.current_timestamp())
    counts = clicks.groupBy("user", F.window("read_at", size).alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        "user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"
    )
    result = KeyedResult(spark, f"{out}/result", ["user", "window_start"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(result.write_batch), f"{out}/checkpoint")
    return result.current().select("user", "window_start", "window_end", "cnt")


def throttled_stats_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None,
    period: str | None = None, run_s: int = 60,
) -> DataFrame:
    """Per-shop payment statistics kept current but published once per ``period`` of wall-clock time.

    With ``period`` set the query runs for ``run_s`` seconds, and until its
    first publication at least: entries accumulate in state and each period
    publishes the shops they changed, stamped with the publication time.
    Without it, everything available is processed and published now.  Returns
    every publication.
    """
    out = _out(spark, out, "throttled_stats_stream")
    app = table_stream(spark, data_dir, "app_ledger", max_files=max_files)
    v = F.col("amount_cents")
    stats = app.groupBy("shop_id").agg(
        F.min(v).alias("_min"), F.max(v).alias("_max"), F.sum(v).alias("_sum"), F.count(v).alias("_n")
    )
    store = BatchStore(spark, f"{out}/state")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.put("published", batch_id, batch.select(
            "shop_id", F.current_timestamp().alias("published_at"), *stats_columns("_min", "_max", "_sum", "_n", "_cents")
        ))

    writer = stats.writeStream.outputMode("update").foreachBatch(publish)
    if period:
        query = writer.option("checkpointLocation", f"{out}/checkpoint").trigger(processingTime=period).start()
        try:
            ended = query.awaitTermination(run_s)  # raises if the query failed
            while not ended and not store.batch_ids("published"):
                ended = query.awaitTermination(1)
        finally:
            query.stop()
    else:
        run_available(writer, f"{out}/checkpoint")
    return store.all("published").select(
        "batch_id", "shop_id", "published_at", "min_cents", "max_cents", "sum_cents", "n", "mean_cents"
    )


def control_filter_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Clicks of the user named by the control in force at the click's time, with controls as a second stream.

    Controls arrive in time order, so once the control stream has passed a
    click's time no later control can change the answer: such clicks are
    decided; the others wait in state.  The control history is small and is
    read by every task deciding clicks.  End of input decides the rest.
    """
    from eventlens.operators.joins import named_by_control

    out = _out(spark, out, "control_filter_stream")
    store = BatchStore(spark, f"{out}/state")
    click_cols = ["offset", "user", "url", "ts", "received"]
    clicks = table_stream(spark, data_dir, "click_log", max_files=max_files).select(
        F.lit("click").alias("_src"), *click_cols, F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("query"),
    )
    controls = table_stream(spark, data_dir, "control_feed", max_files=max_files).select(
        F.lit("control").alias("_src"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("string").alias("user"), F.lit(None).cast("string").alias("url"),
        "ts", F.lit(None).cast("bigint").alias("received"), "seq", "query",
    )

    def decide(pending: DataFrame, history: DataFrame) -> DataFrame:
        return named_by_control(pending.select(*click_cols), history,
                                event_ts="ts", event_key="user", control_ts="ts", control_order="seq", control_value="query")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_ctl = batch.where(F.col("_src") == "control").select("seq", "query", "ts")
        prev_ctl = store.previous("controls", batch_id)
        history = new_ctl if prev_ctl is None else prev_ctl.drop("batch_id").unionByName(new_ctl)
        store.put("controls", batch_id, history)
        history = store.get("controls", batch_id).drop("batch_id")
        top = history.agg(F.max("ts").alias("m")).first()["m"]
        new_clicks = batch.where((F.col("_src") == "click") & F.col("ts").isNotNull()).select(*click_cols)
        prev_pending = store.previous("pending", batch_id)
        pending = new_clicks if prev_pending is None else prev_pending.drop("batch_id").unionByName(new_clicks)
        ready = F.lit(top).isNotNull() & (F.col("ts") < F.lit(top))
        store.put("passed", batch_id, decide(pending.where(ready), history))
        store.put("pending", batch_id, pending.where(~ready))
        batch.unpersist()

    run_available(clicks.unionByName(controls).writeStream.foreachBatch(step), f"{out}/checkpoint")
    passed = store.all("passed").select(*click_cols)
    last = store.latest("pending")
    ctl = store.latest("controls")
    if last is not None and ctl is not None:
        decide(last[1].select(*click_cols), ctl[1].drop("batch_id")).write.mode("overwrite").parquet(
            f"{out}/state/at_end")
        passed = passed.unionByName(spark.read.parquet(f"{out}/state/at_end"))
    return passed
