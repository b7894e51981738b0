"""Run streaming queries over the files present now, with a stable checkpoint.

``availableNow`` processes every file that exists when the query starts, in
as many micro-batches as the source limits allow, then stops.  Restarting
with the same checkpoint location continues after the last committed batch,
so files added in between are read once and nothing is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.sources.tables import SCHEMAS


def file_stream(
    spark: SparkSession,
    directory: str,
    table: str,
    *,
    file_glob: str | None = None,
    max_files: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream of the rows of the files in ``directory`` with ``table``'s declared schema.

    ``file_glob`` keeps only matching file names, for folders that hold the
    files of several tables.  ``max_files`` bounds the files per micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(directory)


def table_stream(spark: SparkSession, data_dir: str, table: str, *, max_files: int | None = None) -> DataFrame:
    """Stream ``table``: ``<table>.parquet`` and any later ``<table>*.parquet`` in ``data_dir``, each a file or a folder of files."""
    return file_stream(spark, f"{data_dir}/{table}*.parquet", table, max_files=max_files)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` on everything available now, wait for it to finish, raise on failure."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return q
