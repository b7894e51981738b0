"""Click tables kept current by a stream: URL counts per user, and clean clicks filed by day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_dir
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.keyed import KeyedResult
from eventlens.streaming.runner import run_available, table_stream

DAY_MS = 86_400_000


def value_histogram_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each user's map from clicked URL to click count, current after every batch.

    Spark's state holds one count per user and URL, so a click changes one
    entry however many URLs its user has, and a busy user's entries spread
    over the tasks.  A batch writes the entries it changed; the maps are put
    together when the table is read.  Clicks without a user or URL are left out.
    """
    out = (out or scratch_dir(spark, "value_histogram_stream")).rstrip("/")
    clicks = table_stream(spark, data_dir, "click_log", max_files=max_files).where("user IS NOT NULL AND url IS NOT NULL")
    counts = clicks.groupBy("user", "url").agg(F.count(F.lit(1)).alias("cnt"))
    result = KeyedResult(spark, f"{out}/result", ["user", "url"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(result.write_batch), f"{out}/checkpoint")
    entries = F.collect_list(F.struct("url", "cnt"))
    return result.current().groupBy("user").agg(F.map_from_entries(entries).alias("urls"))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows while nothing is written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def clean_clicks(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each delivered click once, filed by the UTC day of its time; clicks without a time go to a quarantine.

    Rows with one ``offset`` are copies of a click, and may come in different
    runs.  Each batch adds the clicks that the stored tables don't hold yet.
    Copies share a day, so only the stored days that a batch touches are read.
    A batch writes its own partitions and replaces them if it is repeated, so
    a stopped run neither loses nor repeats a click.  ``<out>/quarantine`` holds
    the clicks without a time, also once each.
    """
    out = (out or scratch_dir(spark, "clean_clicks")).rstrip("/")
    columns = SCHEMAS["click_log"].fieldNames()
    stored_schema = "offset long, user string, url string, ts long, received long, day date, batch_id long"

    def add_new(rows: DataFrame, path: str, batch_id: int) -> None:
        stored = _stored(spark, path, stored_schema).where(F.col("batch_id") < batch_id).select("day", "offset")
        held = stored.join(rows.select(F.col("day").alias("_day")).distinct(), F.col("day").eqNullSafe(F.col("_day")), "left_semi")
        fresh = rows.dropDuplicates(["offset"]).join(held.select("offset"), "offset", "left_anti")
        (fresh.select(*columns, "day", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .repartition("day", F.pmod(F.hash("offset"), F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.date_from_unix_date(F.floor(F.col("ts") / DAY_MS).cast("int"))).persist()
        add_new(rows.where("ts IS NOT NULL"), f"{out}/clicks", batch_id)
        add_new(rows.where("ts IS NULL"), f"{out}/quarantine", batch_id)
        rows.unpersist()

    run_available(table_stream(spark, data_dir, "click_log", max_files=max_files).writeStream.foreachBatch(step),
                  f"{out}/checkpoint")
    return _stored(spark, f"{out}/clicks", stored_schema).select(*columns, "day")
