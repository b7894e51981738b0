"""Running statistics: one result row for every row that arrives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventlens.functions.columns import ms_to_ts
from eventlens.operators.aggregates import stats_columns
from eventlens.session import scratch_dir, ship_code
from eventlens.streaming.process import use_rocksdb
from eventlens.streaming.runner import run_available, table_stream

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class RunningStats(StatefulProcessor):
    """A shop's minimum, maximum, sum and count so far, as four numbers of keyed state.

    The rows of one shop in one batch are put in order and summed as arrays, so
    the state is read and written once per shop and batch.
    """

    output_schema = "entry_id long, shop_id string, ts timestamp, low long, high long, total long, n long"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stats = handle.getValueState("stats", "low long, high long, total long, n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        low, high, total, n = self.stats.get() or (HIGHEST, LOWEST, 0, 0)
        batch = pd.concat(list(rows)).sort_values("entry_id")
        amount, known = batch["amount"].to_numpy(), batch["known"].to_numpy()
        result = pd.DataFrame({
            "entry_id": batch["entry_id"].to_numpy(),
            "shop_id": key[0],
            "ts": batch["ts"].to_numpy(),
            "low": np.minimum(np.minimum.accumulate(np.where(known, amount, HIGHEST)), low),
            "high": np.maximum(np.maximum.accumulate(np.where(known, amount, LOWEST)), high),
            "total": np.cumsum(np.where(known, amount, 0)) + total,
            "n": np.cumsum(known, dtype=np.int64) + n,
        })
        self.stats.update(tuple(int(v) for v in result[["low", "high", "total", "n"]].iloc[-1]))
        yield result

    def close(self) -> None:
        pass


def running_aggregate_stream(
    spark: SparkSession, data_dir: str, *, out: str | None = None, max_files: int | None = None
) -> DataFrame:
    """After each ledger entry, its shop's running statistics, in the order the entries arrive.

    Entries count in ``entry_id`` order and each gives one row, which is never
    revised.  Null amounts change nothing; before a shop's first amount all
    but the count are null.  ``max_files`` bounds a batch, and with it the rows
    of one shop that a task sorts at once.  No entries give no rows.
    """
    out = (out or scratch_dir(spark, "running_aggregate_stream")).rstrip("/")
    use_rocksdb(spark)
    ship_code()
    entries = table_stream(spark, data_dir, "app_ledger", max_files=max_files).select(
        "entry_id", "shop_id", ms_to_ts("ts").alias("ts"), F.coalesce("amount_cents", F.lit(0)).alias("amount"),
        F.col("amount_cents").isNotNull().alias("known"),
    )
    stats = entries.groupBy("shop_id").transformWithStateInPandas(
        RunningStats(), RunningStats.output_schema, "append", "None")
    known = [F.when(F.col("n") > 0, F.col(c)).alias(c) for c in ("low", "high", "total")]
    rows = stats.select("entry_id", "shop_id", "ts", *known, "n").select(
        "entry_id", "shop_id", "ts", *stats_columns("low", "high", "total", "n", "_cents"))
    run_available(rows.writeStream.format("parquet").option("path", f"{out}/rows"), f"{out}/checkpoint")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")
