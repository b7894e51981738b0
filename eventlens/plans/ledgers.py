"""Jobs over the two payment ledgers: shop statistics, joins and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.columns import ms_to_ts
from eventlens.operators.aggregates import running_stats, sorted_positions, stats_columns
from eventlens.operators.aggregates import summary_stats as _summary_stats
from eventlens.operators.joins import history_join as _history_join
from eventlens.operators.joins import interval_join as _interval_join
from eventlens.operators.joins import window_join as _window_join
from eventlens.operators.reconcile import reconcile as _reconcile
from eventlens.operators.timers import throttled_fire_times
from eventlens.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
PAIR_COLUMNS = ["txn_id", "app_entry_id", "bank_entry_id", "app_ts", "bank_ts", "app_cents", "bank_cents"]


def _app(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_ledger")


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    app = _app(spark, data_dir).select(
        "txn_id", F.col("entry_id").alias("app_entry_id"), F.col("ts").alias("app_ms"), F.col("amount_cents").alias("app_cents")
    )
    bank = read_table(spark, data_dir, "bank_ledger").select(
        "txn_id", F.col("entry_id").alias("bank_entry_id"), F.col("ts").alias("bank_ms"), F.col("amount_cents").alias("bank_cents")
    )
    return app, bank


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(
        "txn_id", "app_entry_id", "bank_entry_id", ms_to_ts("app_ms").alias("app_ts"), ms_to_ts("bank_ms").alias("bank_ts"),
        "app_cents", "bank_cents",
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop: min, max, sum, count and truncated mean of payment amounts in cents."""
    return _summary_stats(_app(spark, data_dir), ["shop_id"], "amount_cents", prefix="_cents")


def running_aggregate(spark: SparkSession, data_dir: str, *, chunk_ms: int = HOUR_MS) -> DataFrame:
    """After each entry, its shop's running statistics in (ts, entry_id) order."""
    app = _app(spark, data_dir)
    chunk = F.col("ts") - F.pmod("ts", F.lit(chunk_ms))
    run = running_stats(app, ["shop_id"], ["ts", "entry_id"], "amount_cents", chunk)
    return run.select(
        "entry_id", "shop_id", ms_to_ts("ts").alias("ts"), *stats_columns("_rmin", "_rmax", "_rsum", "_rn", "_cents")
    )


def sorted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, every amount in ascending order, one row per position."""
    return sorted_positions(_app(spark, data_dir), "shop_id", "amount_cents").select(
        "shop_id", F.col("position").cast("bigint").alias("position"), "amount_cents"
    )


def throttled_stats(
    spark: SparkSession, data_dir: str, *, period_ms: int = 10_000, chunk_ms: int = HOUR_MS
) -> DataFrame:
    """Per shop, running statistics reported only when a pending ``period_ms`` timer fires."""
    app = _app(spark, data_dir)
    fires = throttled_fire_times(app, ["shop_id"], "ts", "entry_id", period_ms)
    # Merge firings into each shop's entry timeline; a firing sorts after
    # entries at the same time (it covers ts <= fire time) and carries no value.
    entries = app.select("shop_id", "ts", F.lit(0).alias("_kind"), "entry_id", "amount_cents")
    marks = fires.select(
        "shop_id", F.col("fire_ms").alias("ts"), F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("entry_id"),
        F.lit(None).cast("bigint").alias("amount_cents"),
    )
    timeline = entries.unionByName(marks)
    chunk = F.col("ts") - F.pmod("ts", F.lit(chunk_ms))
    run = running_stats(timeline, ["shop_id"], ["ts", "_kind", "entry_id"], "amount_cents", chunk)
    return run.where(F.col("_kind") == 1).select(
        "shop_id", ms_to_ts("ts").alias("fire_time"), *stats_columns("_rmin", "_rmax", "_rsum", "_rn", "_cents")
    )


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app entry paired with every bank entry of the same transaction."""
    app, bank = _sides(spark, data_dir)
    return _pairs(_history_join(app, bank, "txn_id"))


def interval_join(spark: SparkSession, data_dir: str, *, bound_ms: int = 5_000) -> DataFrame:
    """App and bank entries of one transaction booked within ``bound_ms`` of each other."""
    app, bank = _sides(spark, data_dir)
    return _pairs(_interval_join(app, bank, "txn_id", "app_ms", "bank_ms", -bound_ms, bound_ms))


def window_join(spark: SparkSession, data_dir: str, *, size_ms: int = 10_000) -> DataFrame:
    """App and bank entries of one transaction in the same tumbling window."""
    app, bank = _sides(spark, data_dir)
    joined = _window_join(app, bank, "txn_id", "app_ms", "bank_ms", size_ms)
    return joined.select(
        "txn_id", "app_entry_id", "bank_entry_id", ms_to_ts("app_ms").alias("app_ts"), ms_to_ts("bank_ms").alias("bank_ts"),
        "app_cents", "bank_cents", ms_to_ts("_ws").alias("window_start"),
    )


def reconcile(spark: SparkSession, data_dir: str, *, bound_ms: int = 5_000) -> DataFrame:
    """One-to-one reconciliation of the ledgers within ``bound_ms``."""
    app = _app(spark, data_dir).select("txn_id", "entry_id", "ts")
    bank = read_table(spark, data_dir, "bank_ledger").select("txn_id", "entry_id", "ts")
    return _reconcile(app, bank, "txn_id", bound_ms)


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and shop: how the payments settled, and both ledgers' totals.

    An outcome of ``reconcile`` counts for the shop and UTC day of its app
    entry; one without an app entry for no shop and its bank entry's day.
    Matched amounts differ unless both are known and equal.
    """
    outcomes = reconcile(spark, data_dir)
    app = _app(spark, data_dir).select(
        F.col("entry_id").alias("app_entry_id"), "shop_id", F.col("ts").alias("app_ms"), F.col("amount_cents").alias("app_amount"))
    bank = read_table(spark, data_dir, "bank_ledger").select(
        F.col("entry_id").alias("bank_entry_id"), F.col("ts").alias("bank_ms"), F.col("amount_cents").alias("bank_amount"))
    entries = outcomes.join(app, "app_entry_id", "left").join(bank, "bank_entry_id", "left")
    # Whole days since the epoch, so the session's time zone plays no part.
    day = F.date_from_unix_date(F.floor(F.coalesce("app_ms", "bank_ms") / DAY_MS).cast("int"))
    equal = F.coalesce(F.col("app_amount") == F.col("bank_amount"), F.lit(False))
    counts = [F.count_if(F.col("status") == s).alias(s) for s in ("matched", "app_only", "bank_only", "superseded")]
    differing = F.count_if((F.col("status") == "matched") & ~equal).alias("differing")
    totals = [F.coalesce(F.sum(f"{side}_amount"), F.lit(0)).alias(f"{side}_cents") for side in ("app", "bank")]
    return entries.groupBy(day.alias("day"), "shop_id").agg(*counts, differing, *totals).select(
        "day", "shop_id", "matched", "differing", "app_only", "bank_only", "superseded", "app_cents", "bank_cents")
