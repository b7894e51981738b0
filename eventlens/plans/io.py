"""Jobs that declare tables, write results and move data between systems."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import arrival_high_water
from eventlens.session import scratch_dir
from eventlens.sources.behavior import parse_behavior
from eventlens.sources.tables import read_table, table_path
from eventlens.sources.tablestore import create_table, declare_source
from eventlens.sources.text import csv_rows, read_lines
from eventlens.sources.upsert import changes, init_target, merge_latest
from eventlens.streaming.runner import file_stream, run_available, table_stream

CLICK_DDL = "offset BIGINT, user STRING, url STRING, ts BIGINT, received BIGINT"


def declare_clicks(
    spark: SparkSession, data_dir: str, view: str = "click_table", ddl: str = "user STRING, url STRING, ts BIGINT"
) -> str:
    """Declare the click data as a SQL table with a fixed schema (nothing inferred)."""
    return declare_source(spark, view, ddl, table_path(data_dir, "click_log"), fmt="parquet")


GROUP_COUNT_SQL = "INSERT INTO {result} SELECT user, count(user) AS cnt FROM {source} GROUP BY user"


def sql_group_count(spark: SparkSession, data_dir: str, *, result: str = "user_click_counts") -> DataFrame:
    """Each user's non-null click count, written by SQL into a declared result table."""
    source = declare_clicks(spark, data_dir)
    create_table(spark, result, "user STRING, cnt BIGINT", scratch_dir(spark, result))
    spark.sql(GROUP_COUNT_SQL.format(result=result, source=source))
    return spark.table(result)


CSV_COUNT_SQL = "SELECT user, count(user) AS cnt FROM {source} GROUP BY user"


def csv_click_counts(spark: SparkSession, folder: str, *, source: str = "click_files") -> DataFrame:
    """Each user's clicks in the CSV files of ``folder``, declared as the SQL table ``source``.

    The files have no header; lines hold user, url and ts.  Rows without a user
    form one row with count 0.
    """
    csv_rows(read_lines(spark, folder), "user STRING, url STRING, ts BIGINT").createOrReplaceTempView(source)
    return spark.sql(CSV_COUNT_SQL.format(source=source))


def collect_lines(spark: SparkSession, folder: str, out: str, *, max_files: int | None = None) -> DataFrame:
    """The lines of all text files that ``folder`` has had so far, taken up by a stream that continues where it stopped."""
    lines = read_lines(spark, folder, streaming=True, max_files=max_files)
    run_available(lines.writeStream.format("parquet").option("path", f"{out}/lines"), f"{out}/checkpoint")
    return spark.read.schema("value string").parquet(f"{out}/lines")


# Hourly clicks per user labelled by window end.  Batch SQL has no watermark,
# so each row carries the event-time high-water mark of the rows that arrived
# before it; a row is counted only if its hour had not closed by then, i.e.
# that mark is below window end + the 3 s of tolerated disorder.
TUMBLE_SQL = """
INSERT INTO {result}
SELECT user, win.end AS window_end, count(user) AS cnt
FROM (SELECT user, prev_max_ts, window(time_ltz, '1 hour') AS win FROM {source} WHERE time_ltz IS NOT NULL) w
WHERE prev_max_ts IS NULL OR prev_max_ts < unix_millis(win.end) + {delay_ms}
GROUP BY user, win.end
"""


def sql_tumble_count(
    spark: SparkSession, data_dir: str, *, result: str = "hourly_user_clicks", delay_ms: int = 3_000
) -> DataFrame:
    """Hourly click count per user from a declared table with a computed event time and a 3 s watermark."""
    declare_clicks(spark, data_dir, "click_events", CLICK_DDL)
    timed = spark.table("click_events").withColumn("time_ltz", F.timestamp_millis("ts"))
    timed = arrival_high_water(timed.where(F.col("ts").isNotNull()), "ts", "offset", "prev_max_ts")
    timed.createOrReplaceTempView("click_events_timed")
    create_table(spark, result, "user STRING, window_end TIMESTAMP, cnt BIGINT", scratch_dir(spark, result))
    spark.sql(TUMBLE_SQL.format(result=result, source="click_events_timed", delay_ms=int(delay_ms)))
    return spark.table(result)


def upsert_latest(spark: SparkSession, data_dir: str, *, target: str | None = None) -> DataFrame:
    """Each user's latest clicked URL merged into the keyed table ``target``.

    A target that does not exist yet starts as the stored snapshot; one that
    does is kept and merged into.  Without a name, a new table is made.
    """
    target = target or f"url_latest_{uuid.uuid4().hex[:12]}"
    root = scratch_dir(spark, target)
    init_target(spark, target, read_table(spark, data_dir, "url_snapshot"), root)
    merge_latest(spark, target, read_table(spark, data_dir, "click_log", ["offset", "user", "url"]), root)
    return spark.table(target).select("username", "url")


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level changes from the stored URL table to its upserted state."""
    old = read_table(spark, data_dir, "url_snapshot")
    new = upsert_latest(spark, data_dir)
    return changes(old, new, "username", "url")


def export_exactly_once(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Export every click to a folder whose files become visible only on commit.

    Spark's file sink records each committed batch in the folder's
    ``_spark_metadata`` log; readers of the folder list only committed files,
    and a restarted query re-runs an uncommitted batch, so every row lands once.
    """
    out = out or scratch_dir(spark, "click_export")
    clicks = table_stream(spark, data_dir, "click_log", max_files=max_files)
    run_available(clicks.writeStream.format("parquet").option("path", f"{out}/data"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/data").select("offset", "user", "url", "ts", "received")


def ingest_stream(
    spark: SparkSession, source: str, out: str, *, file_glob: str | None = None, max_files: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse behaviour files as they arrive into a typed table and a quarantine table.

    Two file-sink queries read the same source, each with its own checkpoint,
    so each output is exactly-once on its own.  Returns (valid, quarantine).
    """
    lines = file_stream(spark, source, "behavior_log", file_glob=file_glob, max_files=max_files)
    parsed = parse_behavior(lines)
    valid = parsed.where("valid").select("pos", "user_id", "product_id", "category_id", "type", "ts")
    bad = parsed.where(~F.col("valid")).select("pos", "raw")
    run_available(valid.writeStream.format("parquet").option("path", f"{out}/valid"), f"{out}/ckpt-valid")
    run_available(bad.writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{out}/ckpt-quarantine")
    return spark.read.parquet(f"{out}/valid"), spark.read.parquet(f"{out}/quarantine")


def resume_ingest(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Ingest the behaviour file as a restartable stream; the typed table once all files are read."""
    out = out or scratch_dir(spark, "behavior_ingest")
    valid, _ = ingest_stream(spark, f"{data_dir}/behavior_log*.parquet", out, max_files=max_files)
    return valid
