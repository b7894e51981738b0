"""Column expressions shared by the operators (all JVM-side built-ins)."""

from eventlens.functions.columns import (
    epoch_ms,
    java_split,
    ms_to_ts,
    trunc_div,
    window_floor,
)
