"""One-to-one reconciliation of two ledgers.

Per key, rows of both sides are taken in (ts, side, id) order with at most one
row pending.  A row meets the pending row:

* other side, within ``bound_ms`` of it -> both are 'matched', in the order
  they came (``first_side`` is the pending row's side);
* same side, within the bound -> the pending row is 'superseded';
* beyond the bound -> the pending row expired: '<side>_only'.

Otherwise the row becomes pending; a row left pending at the end is
'<side>_only'.  Because a consumed pair empties the state, the pending row is
always the previous row unless that row consumed its own predecessor.  So a
row consumes its predecessor exactly when it "could" (other side, in time) and
its position within the current run of such rows is odd -- which window
functions compute without a sequential fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reconcile(
    app: DataFrame, bank: DataFrame, key: str, bound_ms: int, *, left_name: str = "app", right_name: str = "bank"
) -> DataFrame:
    """``app``/``bank``: (key, entry_id, ts ms).  Output: key, status, first_side, app_entry_id, bank_entry_id."""
    rows = app.select(key, "entry_id", "ts", F.lit(0).alias("_side")).unionByName(
        bank.select(key, "entry_id", "ts", F.lit(1).alias("_side"))
    )
    w = Window.partitionBy(key).orderBy("ts", "_side", "entry_id")
    prev_side, prev_ts = F.lag("_side").over(w), F.lag("ts").over(w)
    rows = rows.withColumn("_i", F.row_number().over(w)).withColumn(
        "_can", F.coalesce((prev_side != F.col("_side")) & (F.col("ts") <= prev_ts + bound_ms), F.lit(False))
    )
    # Last position (so far) whose row could not consume; runs of consumers start after it.
    rows = rows.withColumn(
        "_z", F.max(F.when(~F.col("_can"), F.col("_i"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    rows = rows.withColumn("_eats", F.col("_can") & (F.pmod(F.col("_i") - F.col("_z"), F.lit(2)) == 1))
    rows = rows.select(
        "*",
        F.lag("entry_id").over(w).alias("_prev_id"),
        F.lag("_side").over(w).alias("_prev_side"),
        F.lead("_eats").over(w).alias("_next_eats"),
        F.lead("_side").over(w).alias("_next_side"),
        F.lead("ts").over(w).alias("_next_ts"),
    )
    names = F.when(F.col("_side") == 0, F.lit(left_name)).otherwise(F.lit(right_name))
    prev_name = F.when(F.col("_prev_side") == 0, F.lit(left_name)).otherwise(F.lit(right_name))
    matched = rows.where("_eats").select(
        key,
        F.lit("matched").alias("status"),
        prev_name.alias("first_side"),
        F.when(F.col("_side") == 0, F.col("entry_id")).otherwise(F.col("_prev_id")).alias(f"{left_name}_entry_id"),
        F.when(F.col("_side") == 1, F.col("entry_id")).otherwise(F.col("_prev_id")).alias(f"{right_name}_entry_id"),
    )
    superseded = (F.col("_next_side") == F.col("_side")) & (F.col("_next_ts") <= F.col("ts") + bound_ms)
    single = rows.where(~F.col("_eats") & ~F.coalesce(F.col("_next_eats"), F.lit(False))).select(
        key,
        F.when(superseded, F.lit("superseded")).otherwise(F.concat(names, F.lit("_only"))).alias("status"),
        F.lit(None).cast("string").alias("first_side"),
        F.when(F.col("_side") == 0, F.col("entry_id")).alias(f"{left_name}_entry_id"),
        F.when(F.col("_side") == 1, F.col("entry_id")).alias(f"{right_name}_entry_id"),
    )
    return matched.unionByName(single)
