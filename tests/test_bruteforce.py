"""Sequential jobs against straightforward one-row-at-a-time simulations of their rules."""

from collections import Counter, defaultdict

import pytest

from eventlens.plans import ledgers

DATA = ["sf0.001", "sf0.01", "odd"]


def _rows(spark, data_dir, table, cols):
    return [tuple(r) for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select(*cols).collect()]


def reconcile_by_hand(app, bank, bound=5000):
    per_txn = defaultdict(list)
    for entry, txn, ts in app:
        per_txn[txn].append((ts, 0, entry))
    for entry, txn, ts in bank:
        per_txn[txn].append((ts, 1, entry))
    side = {0: "app", 1: "bank"}
    out = []

    def single(txn, row, status):
        ids = (row[2], None) if row[1] == 0 else (None, row[2])
        out.append((txn, status, None) + ids)

    for txn, rows in per_txn.items():
        pending = None
        for row in sorted(rows):
            if pending is not None and row[0] > pending[0] + bound:
                single(txn, pending, side[pending[1]] + "_only")
                pending = None
            if pending is None:
                pending = row
            elif pending[1] != row[1]:
                ids = (pending[2], row[2]) if pending[1] == 0 else (row[2], pending[2])
                out.append((txn, "matched", side[pending[1]]) + ids)
                pending = None
            else:
                single(txn, pending, "superseded")
                pending = row
        if pending is not None:
            single(txn, pending, side[pending[1]] + "_only")
    return out


@pytest.mark.parametrize("scale", DATA)
def test_reconcile(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    app = _rows(spark, d, "app_ledger", ["entry_id", "txn_id", "ts"])
    bank = _rows(spark, d, "bank_ledger", ["entry_id", "txn_id", "ts"])
    got = Counter(tuple(r) for r in ledgers.reconcile(spark, d).collect())
    want = Counter(reconcile_by_hand(app, bank))
    assert got == want
    # Every ledger row appears in exactly one outcome.
    assert sum(got.values()) + sum(1 for r in got.elements() if r[1] == "matched") == len(app) + len(bank)


def rising_by_hand(readings, hold=1000):
    per_sensor = defaultdict(list)
    for seq, sensor, temp, ts in readings:
        if temp is not None:
            per_sensor[sensor].append((ts, seq, temp))
    out = []
    for sensor, rows in per_sensor.items():
        prev, due = None, None
        for ts, _, temp in sorted(rows):
            if due is not None and ts > due:
                out.append((sensor, due))
                due = None
            if prev is not None:
                if temp > prev and due is None:
                    due = ts + hold
                elif temp < prev:
                    due = None
            prev = temp
        if due is not None:
            out.append((sensor, due))
    return out


def throttled_by_hand(app, period=10000):
    per_shop = defaultdict(list)
    for entry, shop, amount, ts in app:
        per_shop[shop].append((ts, entry, amount))
    out = []
    for shop, rows in per_shop.items():
        rows.sort()
        fires, due = [], None
        for ts, _, _ in rows:
            if due is not None and ts > due:
                fires.append(due)
                due = None
            if due is None:
                due = ts + period
        if due is not None:
            fires.append(due)
        for f in fires:
            vals = [a for ts, _, a in rows if ts <= f and a is not None]
            if vals:
                s, n = sum(vals), len(vals)
                mean = abs(s) // n * (1 if s >= 0 else -1)
                out.append((shop, f, min(vals), max(vals), s, n, mean))
            else:
                out.append((shop, f, None, None, None, 0, None))
    return out


@pytest.mark.parametrize("scale", DATA)
def test_throttled_stats(spark, data_root, scale):
    from pyspark.sql import functions as F

    d = f"{data_root}/{scale}"
    app = _rows(spark, d, "app_ledger", ["entry_id", "shop_id", "amount_cents", "ts"])
    res = ledgers.throttled_stats(spark, d).select(
        "shop_id", F.unix_millis("fire_time"), "min_cents", "max_cents", "sum_cents", "n", "mean_cents"
    )
    assert Counter(tuple(r) for r in res.collect()) == Counter(throttled_by_hand(app))


def machine_by_hand(logins, machine):
    per_user = defaultdict(list)
    for event_id, user, result, ts in logins:
        per_user[user].append((ts, event_id, "fail" if result == "fail" else "success"))
    out = []
    for user, rows in per_user.items():
        state = machine.start
        for ts, event_id, sym in sorted(rows):
            if (state, sym) in machine.alerts:
                out.append((user, event_id, ts))
            state = machine.transitions[(state, sym)]
    return out
