"""Finite-state machines run per key over ordered rows.

A transition table maps (state, symbol) to the next state; some transitions
raise an alert.  Running it over a key's rows is a fold, and a fold of a
finite machine splits into independent pieces:

1. each (key, chunk) computes the function "state at chunk start -> state at
   chunk end" (one entry per state), in one streaming pass over rows sorted
   within their partition;
2. composing those small functions along a key's chunks (JVM-side, over one
   short array per key) gives every chunk's start state;
3. a second streaming pass replays each chunk from its start state and keeps
   the rows whose transition raises an alert.

Both passes read sorted partitions batch by batch (``mapInPandas``), so a
chunk of any size is processed in linear time without being collected, and
a key with a huge share of the rows is split over its chunks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import ship_code


@dataclass(frozen=True)
class StateMachine:
    states: Sequence[str]
    symbols: Sequence[str]
    start: str
    transitions: Mapping[tuple[str, str], str]
    alerts: frozenset = field(default_factory=frozenset)

    def table(self) -> tuple[list[int], list[bool]]:
        """Flat next-state and alert tables indexed by ``state * len(symbols) + symbol``."""
        nxt, alert = [], []
        for s in self.states:
            for y in self.symbols:
                nxt.append(self.states.index(self.transitions[(s, y)]))
                alert.append((s, y) in self.alerts)
        return nxt, alert


def _group_starts(pdf: pd.DataFrame, group_cols: list[str], prev: tuple | None) -> tuple[np.ndarray, tuple | None]:
    """Which rows start a new group (compared with the previous row, across batches)."""
    keys = list(pdf[group_cols].itertuples(index=False, name=None))
    starts = np.fromiter(((k != p) for k, p in zip(keys, [prev] + keys[:-1])), dtype=bool, count=len(keys))
    return starts, (keys[-1] if keys else prev)


def _chunk_functions(group_cols: list[str], nxt: list[int], n_states: int, n_sym: int):
    table = np.asarray(nxt, dtype=np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev, vec, out = None, None, []
        for pdf in batches:
            starts, last = _group_starts(pdf, group_cols, prev)
            keys = pdf[group_cols].itertuples(index=False, name=None)
            for key, new, y in zip(keys, starts, pdf["_y"].to_numpy()):
                if new:
                    if vec is not None:
                        out.append((*prev_key, vec.tolist()))
                    prev_key, vec = key, np.arange(n_states, dtype=np.int64)
                vec = table[vec * n_sym + int(y)]
            prev = last
        if vec is not None:
            out.append((*prev_key, vec.tolist()))
        if out:
            yield pd.DataFrame(out, columns=[*group_cols, "_fn"])

    return run


def _replay(group_cols: list[str], out_cols: list[str], nxt: list[int], alert: list[bool], n_sym: int):
    table = np.asarray(nxt, dtype=np.int64)
    raises = np.asarray(alert, dtype=bool)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev, state = None, 0
        for pdf in batches:
            starts, prev = _group_starts(pdf, group_cols, prev)
            s0 = pdf["_s0"].to_numpy()
            ys = pdf["_y"].to_numpy()
            hits = np.zeros(len(pdf), dtype=bool)
            for i in range(len(pdf)):
                if starts[i]:
                    state = int(s0[i])
                idx = state * n_sym + int(ys[i])
                hits[i] = raises[idx]
                state = int(table[idx])
            if hits.any():
                yield pdf.loc[hits, out_cols]

    return run


def run_state_machine(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    symbol: Column,
    machine: StateMachine,
    carry: Sequence[str],
) -> DataFrame:
    """Rows (keys and ``carry`` columns) whose transition raises an alert.

    ``symbol`` must evaluate to one of ``machine.symbols``; ``chunk`` must not
    decrease along ``order`` within a key.
    """
    ship_code()
    keys = list(keys)
    group = [*keys, "_c"]
    n_sym = len(machine.symbols)
    nxt, alert = machine.table()
    sym_idx = F.array_position(F.array(*[F.lit(s) for s in machine.symbols]), symbol).cast("int") - 1
    rows = df.select(*keys, *[c for c in dict.fromkeys([*order, *carry])], chunk.cast("bigint").alias("_c"),
                     sym_idx.alias("_y"))
    ordered = rows.repartition(*group).sortWithinPartitions(*group, *order)

    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in group)
    fns = ordered.mapInPandas(
        _chunk_functions(group, nxt, len(machine.states), n_sym), f"{key_fields}, _fn array<bigint>"
    )
    # Compose along each key's chunks: the start state of every chunk.
    start = F.lit(machine.states.index(machine.start)).cast("bigint")
    per_key = fns.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_c", "_fn"))).alias("_chain"))
    starts = F.aggregate(
        F.col("_chain"),
        F.struct(start.alias("s"), F.array().cast("array<struct<c:bigint,s:bigint>>").alias("out")),
        lambda acc, x: F.struct(
            F.element_at(x["_fn"], (acc["s"] + 1).cast("int")).alias("s"),
            F.concat(acc["out"], F.array(F.struct(x["_c"].alias("c"), acc["s"].alias("s")))).alias("out"),
        ),
    )["out"]
    chunk_starts = per_key.select(*keys, F.explode(starts).alias("_cs")).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_cs.c").alias("_kc"), F.col("_cs.s").alias("_s0")
    )
    cond = F.col("_c") == F.col("_kc")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    with_start = rows.join(chunk_starts, cond, "inner").drop("_kc", *[f"_k_{k}" for k in keys])
    replay_in = with_start.repartition(*group).sortWithinPartitions(*group, *order)
    out_cols = [*keys, *carry]
    out_fields = ", ".join(
        next(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name == c) for c in out_cols
    )
    return replay_in.mapInPandas(_replay(group, out_cols, nxt, alert, n_sym), out_fields)
