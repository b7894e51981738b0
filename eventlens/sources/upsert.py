"""Keep each user's latest value in a keyed target table.

Updates carry the arrival position (``offset``) of the click they come from.
The target stores that position beside each value and a row is replaced only
by a strictly newer one, so applying a batch twice, or an older batch after a
newer one, changes nothing.  The merged table is written to a fresh folder and
swapped in atomically (see ``tablestore``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sources.tablestore import create_table, replace_contents

TARGET_COLUMNS = "username STRING, url STRING, last_offset BIGINT"


def latest_per_key(rows: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """The value of the highest ``order`` per non-null key: (key, value, order).

    ``max_by`` is a map-side partial aggregate, so a busy key is reduced
    before the shuffle.  Copies of one order value carry the same value.
    """
    latest = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(F.col(value).alias("v"), F.col(order).alias("o")), F.col(order)).alias("_m")
    )
    return latest.select(F.col(key).alias("k"), F.col("_m.v").alias("v"), F.col("_m.o").alias("o"))


def merged_state(target: DataFrame, latest: DataFrame) -> DataFrame:
    """Target rows after applying ``latest`` (k, v, o): newer positions win, new keys are inserted."""
    t = target.alias("t")
    u = latest.alias("u")
    joined = t.join(u, F.col("t.username") == F.col("u.k"), "full_outer")
    newer = F.col("u.k").isNotNull() & (F.col("t.last_offset").isNull() | (F.col("u.o") > F.col("t.last_offset")))
    return joined.select(
        F.coalesce(F.col("t.username"), F.col("u.k")).alias("username"),
        F.when(newer, F.col("u.v")).otherwise(F.col("t.url")).alias("url"),
        F.when(newer, F.col("u.o")).otherwise(F.col("t.last_offset")).alias("last_offset"),
    )


def init_target(spark: SparkSession, name: str, snapshot: DataFrame, root: str) -> None:
    """Declare the target table, filled from a snapshot of (username, url); a table that exists stays as it is."""
    if spark.catalog.tableExists(name):
        return
    location = f"{root.rstrip('/')}/v-initial-{uuid.uuid4().hex}"
    snapshot.select("username", "url", F.lit(None).cast("bigint").alias("last_offset")).write.parquet(location)
    create_table(spark, name, TARGET_COLUMNS, location)


def merge_latest(spark: SparkSession, name: str, clicks: DataFrame, root: str) -> None:
    """Merge the latest URL per user of ``clicks`` (offset, user, url) into table ``name``."""
    latest = latest_per_key(clicks, "user", "url", "offset")
    replace_contents(spark, name, merged_state(spark.table(name), latest), root)


def changes(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """Row-level changes from ``old`` to ``new`` keyed by ``key``: ``+I``, ``-U``/``+U``, ``-D``.

    Values compare null-safely; unchanged keys give no row.
    """
    o = old.select(F.col(key).alias("_k"), F.col(value).alias("_old")).alias("o")
    n = new.select(F.col(key).alias("_k"), F.col(value).alias("_new")).alias("n")
    j = o.join(n, F.col("o._k") == F.col("n._k"), "full_outer").select(
        F.coalesce(F.col("o._k"), F.col("n._k")).alias("_key"),
        F.col("o._k").isNotNull().alias("_in_old"),
        F.col("n._k").isNotNull().alias("_in_new"),
        F.col("_old"),
        F.col("_new"),
    )
    entries = (
        F.when(~F.col("_in_old"), F.array(F.struct(F.lit("+I").alias("op"), F.col("_new").alias("v"))))
        .when(~F.col("_in_new"), F.array(F.struct(F.lit("-D").alias("op"), F.col("_old").alias("v"))))
        .when(
            ~F.col("_old").eqNullSafe(F.col("_new")),
            F.array(
                F.struct(F.lit("-U").alias("op"), F.col("_old").alias("v")),
                F.struct(F.lit("+U").alias("op"), F.col("_new").alias("v")),
            ),
        )
        .otherwise(F.array().cast("array<struct<op:string,v:string>>"))
    )
    return j.select("_key", F.explode(entries).alias("_e")).select(
        F.col("_e.op").alias("op"), F.col("_key").alias(key), F.col("_e.v").alias(value)
    )
