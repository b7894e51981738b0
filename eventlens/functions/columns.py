"""Scalar column helpers.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a timestamp; independent of the session zone."""
    return F.timestamp_millis(col_of(c))


def epoch_ms(c: Column | str) -> Column:
    """Timestamp to epoch milliseconds (bigint)."""
    return F.unix_millis(col_of(c))


def window_floor(ms: Column | str, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned window of ``size_ms`` holding ``ms``.

    ``pmod`` keeps the floor correct for times before the epoch as well.
    """
    c = col_of(ms)
    return c - F.pmod(c, F.lit(size_ms))


def trunc_div(num: Column | str, den: Column | str) -> Column:
    """Integer division truncated toward zero (-7 / 2 = -3), null on a zero or null divisor."""
    n, d = col_of(num), col_of(den)
    return F.when(d != 0, F.call_function("div", n.cast("bigint"), d.cast("bigint")))


def java_split(line: Column | str, sep: str = " ") -> Column:
    """Split on a literal single-character separator, dropping trailing empty tokens.

    This is the behaviour of a plain string split in the JVM world: an empty
    line yields one empty token, a non-empty line made only of separators
    yields none, and empty tokens inside or at the start of the line are kept.
    """
    c = col_of(line)
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    trimmed = F.regexp_replace(c, rf"(?:{pattern})+\z", "")
    return F.when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, pattern)
    )
