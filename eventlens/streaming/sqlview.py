"""One SQL text for a stored table and for the stream that feeds it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import ms_to_ts
from eventlens.session import scratch_dir
from eventlens.sources.behavior import behavior_views
from eventlens.sources.tables import SCHEMAS, read_table
from eventlens.sources.tablestore import create_table
from eventlens.streaming.process import use_rocksdb
from eventlens.streaming.runner import table_stream

VIEW = "product_views"

# Counts per hour, every 5 minutes.  The 12 windows that end in the second half of
# a two-hour span lie in that span, so they are counted as 12 columns of one
# group: a view enters 2 groups, not 12, and a stream keeps as many fewer open.
_WINDOW_COUNTS = ", ".join(f"count_if(slot BETWEEN {i} AND {i + 11})" for i in range(1, 13))
HOURLY_VIEWS_SQL = f"""
SELECT product_id, span.start + make_interval(0, 0, 0, 0, 1, 5 * (i + 1), 0) AS window_end, cnt
FROM (
  SELECT product_id, span, array({_WINDOW_COUNTS}) AS counts
  FROM (
    SELECT product_id, span, floor((unix_millis(ts) - unix_millis(span.start)) / 300000) AS slot
    FROM (SELECT product_id, ts, window(ts, '2 hours', '1 hour') AS span FROM {VIEW})
  )
  GROUP BY product_id, span
) LATERAL VIEW posexplode(counts) AS i, cnt
WHERE cnt > 0
"""

# A line that ends the stream: its time is past every window.
LAST_SECOND = 32_503_680_000
LAST_LINE = f",,,pv,{LAST_SECOND}"


def _product_views(lines: DataFrame) -> DataFrame:
    return behavior_views(lines).select("user_id", "product_id", ms_to_ts("ts_ms").alias("ts"))


def table_view(spark: SparkSession, data_dir: str, sql: str = HOURLY_VIEWS_SQL) -> DataFrame:
    """The answer of ``sql`` over the stored views (``product_views``: user_id, product_id, ts)."""
    _product_views(read_table(spark, data_dir, "behavior_log")).createOrReplaceTempView(VIEW)
    return spark.sql(sql)


def stream_view(
    spark: SparkSession, data_dir: str, sql: str = HOURLY_VIEWS_SQL, *, out: str | None = None,
    max_files: int | None = None, disorder: str = "0 seconds", result: str | None = None, last_run: bool = True,
) -> DataFrame:
    """Append the answer of ``sql`` over the stream of views to the declared table ``result``.

    ``product_views`` is then the stream itself, with ``ts`` as its event time
    and ``disorder`` tolerated, so ``sql`` may group by time windows; each group
    is appended once, when its window has closed.  Views that come later than
    that are left out.  The same text runs on the stored table with
    ``table_view``.  Spark keeps the open windows and the read position under
    ``out``.  The last run closes all windows; set ``last_run=False`` while more
    files are to follow.
    """
    use_rocksdb(spark)
    out = (out or scratch_dir(spark, "stream_view")).rstrip("/")
    result = result or f"view_counts_{uuid.uuid4().hex[:12]}"
    ending = f"{out}/ending"
    spark.createDataFrame([], SCHEMAS["behavior_log"]).write.mode("ignore").parquet(ending)
    endings = spark.readStream.schema(SCHEMAS["behavior_log"]).parquet(ending)
    lines = table_stream(spark, data_dir, "behavior_log", max_files=max_files).unionByName(endings)
    views = _product_views(lines).withWatermark("ts", disorder)
    views.where(F.col("ts") < F.timestamp_seconds(F.lit(LAST_SECOND))).createOrReplaceTempView(VIEW)
    answer = spark.sql(sql)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in answer.schema)
    create_table(spark, result, columns, f"{out}/result")

    def append() -> None:
        writer = answer.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoint")
        query = writer.trigger(availableNow=True).toTable(result)
        query.awaitTermination()

    append()
    if last_run:
        spark.createDataFrame([(None, LAST_LINE)], SCHEMAS["behavior_log"]).write.mode("append").parquet(ending)
        append()
    spark.catalog.refreshTable(result)
    return spark.table(result)
