"""Continuous jobs that keep state, timers or stored tables, stopped and restarted."""

import datetime as dt
import random
import time

import pytest

from eventlens.plans import ledgers, result_sql
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming.clicktables import clean_clicks, value_histogram_stream
from eventlens.streaming.jobs import throttled_stats_stream
from eventlens.streaming.running import running_aggregate_stream
from eventlens.streaming.sqlview import stream_view, table_view
from tests.compare import assert_same
from tests.tables import write_tables
from tests.test_streaming import PARTS, add_parts

EPOCH = dt.datetime(1970, 1, 1)


def rows_in_parts(spark, source, folder, out, table, job, **options):
    """The job's result after two runs: two files in the first, the others in the second."""
    folder.mkdir()
    for parts in (range(0, 2), range(2, PARTS)):
        add_parts(source, str(folder), table, parts)
        result = job(spark, str(folder), out=str(out), max_files=1, **options)
    return result


def as_seconds(row) -> tuple:
    return tuple((v - EPOCH).total_seconds() if isinstance(v, dt.datetime) else v for v in row)


def test_url_counts_stay_current(spark, sf001, tmp_path):
    result = rows_in_parts(spark, sf001, tmp_path / "in", tmp_path / "out", "click_log", value_histogram_stream)
    assert_same(result, result_sql("value_histogram"), sf001)


def test_every_ledger_entry_gets_its_running_statistics(spark, tmp_path):
    rng = random.Random(1)
    # A shop without amounts, negative means and amounts beyond what a float holds exactly.
    entries = [(i, f"t{i}", rng.choice("abc"), rng.choice([None, rng.randint(-9, 9), 2**60 + i]), i * 10) for i in range(4, 44)]
    entries += [(1, "t1", "quiet", None, 0), (2, "t2", "quiet", None, 0), (3, "t3", "a", None, 1)]
    data = write_tables(spark, tmp_path / "all", {"app_ledger": entries[:20] + entries[40:] + [entries[20]]})
    whole = running_aggregate_stream(spark, data, out=f"{tmp_path}/whole")
    assert sorted(whole.collect()) == sorted(ledgers.running_aggregate(spark, data).collect())


def test_running_statistics_go_on_after_a_restart(spark, sf001, tmp_path):
    result = rows_in_parts(spark, sf001, tmp_path / "in", tmp_path / "out", "app_ledger", running_aggregate_stream)
    assert_same(result, result_sql("running_aggregate"), sf001)


def expected_ticks(readings, disorder, size):
    """Late readings and reported counts, one reading and one second at a time."""
    highest, late, kept = None, [], {}
    for seq, sensor, ms in readings:
        if highest is not None and ms < highest - disorder:
            late.append(seq)
        else:
            kept.setdefault((sensor, ms // size * size), []).append(ms)
        highest = ms if highest is None else max(highest, ms)
    ticks = set()
    for (sensor, day), times in kept.items():
        for tick in range(min(times) // 1000 * 1000 + 1000, day + size, 1000):
            ticks.add((sensor, day / 1000, tick / 1000, sum(t <= tick for t in times), False))
        ticks.add((sensor, day / 1000, (day + size) / 1000, len(times), True))
    return late, ticks


def test_statistics_are_published_once_per_period(spark, tmp_path):
    data = write_tables(spark, tmp_path / "in", {"app_ledger": [(i, f"t{i}", "s", i, i) for i in range(1, 5)]})
    found = throttled_stats_stream(spark, data, out=f"{tmp_path}/out", max_files=1, period="3 seconds", run_s=4).collect()
    assert [(r.shop_id, r.min_cents, r.max_cents, r.sum_cents, r.n, r.mean_cents) for r in found] == [("s", 1, 4, 10, 4, 2)]
    assert not spark.streams.active


def test_one_sql_text_on_the_table_and_the_stream(spark, tmp_path):
    lines = [f"u{i % 7},p{i % 3},c,{'pv' if i % 4 else 'buy'},{i * 97}" for i in range(200)] + ["bad"]
    data = write_tables(spark, tmp_path / "all", {"behavior_log": list(enumerate(lines))})
    (tmp_path / "file").mkdir()
    spark.read.parquet(f"{data}/behavior_log.parquet").toPandas().to_parquet(f"{tmp_path}/file/behavior_log.parquet")
    stored = sorted(map(tuple, table_view(spark, data).collect()))
    folder, out = tmp_path / "in", f"{tmp_path}/out"
    folder.mkdir()
    add_parts(f"{tmp_path}/file", str(folder), "behavior_log", range(0, 2))
    early = stream_view(spark, str(folder), out=out, max_files=1, result="views_by_hour", last_run=False).count()
    add_parts(f"{tmp_path}/file", str(folder), "behavior_log", range(2, PARTS))
    result = stream_view(spark, str(folder), out=out, max_files=1, result="views_by_hour")
    assert 0 < early < len(stored) and sorted(map(tuple, result.collect())) == stored
    assert spark.table("views_by_hour").count() == len(stored)


def test_clean_clicks_hold_each_click_once(spark, sf001, tmp_path):
    day = 86_400_000
    # Made up for the test: copies in one file and across files, clicks without a time, look-alikes.
    files = [[(1, "a", "x", 5, 0), (1, "a", "x", 5, 0), (2, None, None, None, 0)],
             [(1, "a", "x", 5, 0), (2, None, None, None, 0), (3, "a", "x", 5, 0), (4, "b", " ", -1, 0), (5, "b", "y", day, 0)]]
    data, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SCHEMAS["click_log"]).coalesce(1).write.parquet(f"{data}/click_log-{i}.parquet")
        result = clean_clicks(spark, data, out=out)
    assert {(r.offset, r.user, r.url, r.ts, str(r.day)) for r in result.collect()} == {
        (1, "a", "x", 5, "1970-01-01"), (3, "a", "x", 5, "1970-01-01"), (4, "b", " ", -1, "1969-12-31"), (5, "b", "y", day, "1970-01-02")}
    assert result.count() == 4 and [r.offset for r in spark.read.parquet(f"{out}/quarantine").collect()] == [2]
    whole = rows_in_parts(spark, sf001, tmp_path / "parts", tmp_path / "all", "click_log", clean_clicks)
    assert_same(whole.drop("day"), 'SELECT DISTINCT "offset", "user", url, ts, received FROM click_log WHERE ts IS NOT NULL', sf001)
