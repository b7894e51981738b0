"""Message-queue topics through Spark's Kafka source and sink.

Needs the ``spark-sql-kafka`` connector on the classpath and a reachable
broker; both are supplied by the deployment.  Broker address and topic are
always parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Unkeyed records: a null binary key and the line as UTF-8 text, unchanged."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col(line_col).cast("string").alias("value"))


def publish(lines: DataFrame, bootstrap: str, topic: str, *, line_col: str = "line") -> None:
    """Write every row of a table to ``topic`` as one record."""
    (as_records(lines, line_col).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save())


def publish_stream(
    lines: DataFrame, bootstrap: str, topic: str, checkpoint: str, *, line_col: str = "line"
) -> StreamingQuery:
    """Continuously publish a stream of lines; the checkpoint makes restarts resume where they stopped."""
    return (as_records(lines, line_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def topic_stream(spark: SparkSession, bootstrap: str, topic: str, *, starting: str = "earliest") -> DataFrame:
    """A stream of the topic's records as text (``value``), from the earliest record by default.

    The read position is kept in the consuming query's checkpoint, so a
    restarted query continues after the last batch it committed.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic).option("startingOffsets", starting).load())
    return raw.select(F.col("value").cast("string").alias("value"))


def consume(spark: SparkSession, bootstrap: str, topic: str, out: str) -> DataFrame:
    """Copy everything available on ``topic`` into files under ``out`` exactly once; returns all copied rows."""
    q = (topic_stream(spark, bootstrap, topic).writeStream.format("parquet").option("path", f"{out}/records")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/records")
