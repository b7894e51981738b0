"""Streams fed file by file, stopped and restarted, must end with the batch result."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventlens.plans import result_sql
from eventlens.streaming import jobs
from tests.compare import assert_same, duck_rows

ORDER = {
    "behavior_log": "pos", "click_log": "offset", "app_ledger": "entry_id", "bank_ledger": "entry_id",
    "word_lines": "line_no", "control_feed": "seq",
}

PARTS = 4
_stamp = [1_700_000_000]


def add_parts(src: str, dst: str, table: str, parts: range) -> None:
    """Write parts of ``table`` (in arrival order) as separate files, with rising modification times."""
    t = pq.read_table(f"{src}/{table}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[(ORDER[table], "ascending")]))
    size = -(-t.num_rows // PARTS)
    for i in parts:
        path = f"{dst}/{table}-{i:03d}.parquet"
        pq.write_table(t.slice(i * size, size), path)
        _stamp[0] += 10
        os.utime(path, (_stamp[0], _stamp[0]))


def test_approx_visitors_stream_within_tolerance(spark, sf001, tmp_path):
    out = str(tmp_path / "job")
    est = {r["window_start"]: r["uv_estimate"] for r in jobs.approx_unique_visitors_stream(spark, sf001, out=out).collect()}
    _, exact = duck_rows(result_sql("unique_visitors_stream"), sf001)
    exact = {r[0]: r[2] for r in exact}
    assert set(est) == set(exact)
    for k, uv in exact.items():
        assert abs(est[k] - uv) <= 0.03 * uv


def test_changelog_stream_records_each_batch(spark, sf001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    pq.write_table(pq.read_table(f"{sf001}/url_snapshot.parquet"), f"{data}/url_snapshot.parquet")
    add_parts(sf001, str(data), "click_log", range(0, PARTS))
    changes = jobs.changelog_stream(spark, str(data), out=str(tmp_path / "job"), max_files=1)
    assert changes.select("batch_id").distinct().count() == PARTS
    # Replaying the per-batch changes over the snapshot gives the final target.
    final = {}
    for r in spark.read.parquet(f"{data}/url_snapshot.parquet").collect():
        final[r["username"]] = r["url"]
    for r in changes.orderBy("batch_id", "op").collect():
        if r["op"] in ("+I", "+U"):
            final[r["username"]] = r["url"]
        elif r["op"] == "-D":
            final.pop(r["username"], None)
    _, want = duck_rows(result_sql("upsert_latest"), sf001)
    assert final == dict(want)
ORDER.update({"login_log": "event_id", "order_log": "event_id", "sensor_readings": "seq"})


def test_keyed_result_keeps_latest_value_across_compactions(spark, tmp_path):
    from eventlens.streaming.keyed import KeyedResult

    result = KeyedResult(spark, str(tmp_path), ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 9)]]
    for batch_id, rows in enumerate(batches):
        result.write_batch(spark.createDataFrame(rows, "k string, v long"), batch_id)
    # A retried batch rewrites its own folder and changes nothing more.
    result.write_batch(spark.createDataFrame([("a", 9)], "k string, v long"), 4)
    assert sorted(map(tuple, result.current().collect())) == [("a", 9), ("b", 5), ("c", 1)]


def test_history_join_with_retention_equals_interval_join(spark, sf001, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    for table in ["app_ledger", "bank_ledger"]:
        add_parts(sf001, str(data), table, range(0, PARTS))
    pairs = jobs.history_join_stream(spark, str(data), out=str(tmp_path / "job"), max_files=1, retention_s=5)
    assert_same(pairs, result_sql("interval_join"), sf001)
