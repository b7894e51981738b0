"""Per-batch tables for ``foreachBatch`` jobs that carry state of their own.

Every micro-batch ``b`` writes what it produces -- outputs and its new state
-- to folders named after ``b``, overwriting them.  Batch ``b`` reads only the
state written by the batch before it.  A batch that is retried after a
failure therefore recomputes exactly the same folders, and a restarted query
(same checkpoint) picks up the state of its last committed batch: nothing is
lost or counted twice.  All folders live under one root on shared storage.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={int(batch_id)}"

    def put(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as ``name`` of batch ``batch_id`` (replacing an earlier attempt)."""
        df.write.mode("overwrite").parquet(self._path(name, batch_id))

    def get(self, name: str, batch_id: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(name, batch_id))
        except AnalysisException:
            return None

    def previous(self, name: str, batch_id: int) -> DataFrame | None:
        """``name`` as the most recent batch before ``batch_id`` left it, or None for the first batch."""
        for b in range(int(batch_id) - 1, -1, -1):
            df = self.get(name, b)
            if df is not None:
                return df
        return None

    def batch_ids(self, name: str) -> list[int]:
        """Batch ids with ``name`` written, from the folder listing alone (no rows are read)."""
        try:
            files = self.spark.read.parquet(f"{self.root}/{name}").inputFiles()
        except AnalysisException:
            return []
        return sorted({int(m.group(1)) for f in files if (m := re.search(r"/batch_id=(-?[0-9]+)/", f))})

    def latest(self, name: str) -> tuple[int, DataFrame] | None:
        """The highest batch id with ``name`` written, and its rows."""
        ids = self.batch_ids(name)
        return (ids[-1], self.get(name, ids[-1])) if ids else None

    def read_path(self, relative: str) -> DataFrame | None:
        """Rows of a folder under the root that a job wrote directly, or None if absent."""
        try:
            return self.spark.read.parquet(f"{self.root}/{relative}")
        except AnalysisException:
            return None

    def all(self, name: str) -> DataFrame | None:
        """Rows of ``name`` over all batches, with their ``batch_id``."""
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None
