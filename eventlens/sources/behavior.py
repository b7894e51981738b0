"""The shop's behaviour file: ``user_id,product_id,category_id,type,seconds`` lines.

A line is valid when, split on commas with trailing empty fields dropped, it
has at least five fields and the fifth is a base-10 integer written exactly
(no spaces, no carriage return).  Fields after the fifth are ignored.  The
check is one anchored regular expression, so it runs inside generated code;
invalid lines are kept, flagged, for a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fifth field must be a base-10 integer, written exactly: optional sign,
# digits, nothing else.  \A and \z anchor the whole field, so a trailing
# carriage return or a leading space makes the line invalid.
# Numbers beyond what a timestamp can hold are invalid too.
SECONDS_FIELD = r"\A[+-]?[0-9]+\z"
LARGEST_SECONDS = (2**63 - 1) // 10**6

BEHAVIOR_COLUMNS = ["pos", "user_id", "product_id", "category_id", "type", "ts", "valid", "raw"]


def whole_seconds(field: Column) -> Column:
    """Epoch seconds of a field that holds just an integer, of any written length; else null."""
    seconds = F.when(field.rlike(SECONDS_FIELD), field.try_cast("bigint"))
    return F.when(seconds.between(-LARGEST_SECONDS, LARGEST_SECONDS), seconds)


def parse_behavior(lines: DataFrame, line_col: str = "line", pos_col: str = "pos") -> DataFrame:
    """Typed rows for every line: the five fields, ``ts`` as a timestamp, ``valid``, ``raw``.

    One split with a limit of six keeps fields one to five apart and leaves the
    rest of the line (ignored) in a sixth part.  Dropping trailing empty fields
    only matters when the fifth field would be empty, which is invalid anyway.
    The split is computed once per line and the fields are read from it.
    """
    split = lines.select(F.col(pos_col).alias("pos"), F.col(line_col).alias("raw"), F.split(line_col, ",", 6).alias("_p"))
    parts = F.col("_p")
    seconds = whole_seconds(F.get(parts, 4))
    valid = seconds.isNotNull()

    def field(i: int) -> Column:
        return F.when(valid, F.get(parts, i))

    return split.select(
        "pos",
        field(0).alias("user_id"),
        field(1).alias("product_id"),
        field(2).alias("category_id"),
        field(3).alias("type"),
        F.timestamp_seconds(seconds).alias("ts"),
        valid.alias("valid"),
        "raw",
    )


def behavior_views(lines: DataFrame, view_type: str = "pv") -> DataFrame:
    """Valid lines whose type is exactly ``view_type``: pos, user_id, product_id, ts_ms."""
    split = lines.select("pos", F.split("line", ",", 6).alias("_p"))
    parts = F.col("_p")
    keep = (F.get(parts, 3) == view_type) & whole_seconds(F.get(parts, 4)).isNotNull()
    return split.where(keep).select(
        "pos",
        F.get(parts, 0).alias("user_id"),
        F.get(parts, 1).alias("product_id"),
        (F.get(parts, 4).cast("bigint") * 1000).alias("ts_ms"),
    )
