"""A keyed result table kept current by a stream of per-batch updates.

Each micro-batch appends its changed rows (``update`` output mode) under its
batch id; the current table is the row of the highest batch id per key.  Writes
stay proportional to the batch, a retried batch rewrites its own folder, and
readers always see the latest committed value of every key.  Every
``compact_every`` batches the current table is written as a base, so readers
combine one base with the updates after it instead of every update ever made.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.streaming.state import BatchStore


class KeyedResult:
    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], name: str = "updates", compact_every: int = 100
    ):
        self.store = BatchStore(spark, root)
        self.keys = list(keys)
        self.name = name
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.put(self.name, batch_id, batch)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.store.put("base", batch_id, self.current(upto=batch_id).drop("batch_id"))

    def set_base(self, rows: DataFrame, batch_id: int = -1) -> None:
        """Start from ``rows`` (as if written before batch 0) unless a base already exists."""
        if not self.store.batch_ids("base"):
            self.store.put("base", batch_id, rows)

    def current(self, upto: int | None = None, *, spread_by: Sequence[str] | None = None) -> DataFrame | None:
        """The latest row of every key, None before the first batch.

        ``spread_by``, some of the keys, deals the rows over a fixed number of
        partitions.  Results that are small when shuffled but have very many
        keys are then not merged into few large tasks, and later grouping by
        these keys needs no further shuffle.
        """
        rows = self.store.all(self.name)
        base_ids = [b for b in self.store.batch_ids("base") if upto is None or b <= upto]
        if rows is None:
            if not base_ids:
                return None
            rows = self.store.get("base", base_ids[-1]).withColumn("batch_id", F.lit(0)).where(F.lit(False))
        if upto is not None:
            rows = rows.where(F.col("batch_id") <= upto)
        if base_ids:
            b = base_ids[-1]
            base = self.store.get("base", b).withColumn("batch_id", F.lit(b))
            rows = base.unionByName(rows.where(F.col("batch_id") > b))
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        if spread_by:
            rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *spread_by)
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v")
        )
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
