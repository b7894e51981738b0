"""Small hand-built inputs with known results, one per rule and boundary of the jobs."""

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F
from eventlens.plans import clicks, io, ledgers
from eventlens.sources.upsert import changes
from tests.tables import write_tables

S = 1000  # one second in ms
EPOCH = dt.datetime(1970, 1, 1)


def at(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def click(offset, ts, user="a", url="./home", received=None):
    return (offset, user, url, ts, received if received is not None else ts)


def test_tumbling_windows_and_late_rows(spark, tmp_path):
    ts = [1, 2, 15, 3, 20, 4]
    d = write_tables(spark, tmp_path, {"click_log": [click(i, t * S) for i, t in enumerate(ts)]})
    assert rows(clicks.tumbling_count(spark, d), "window_start", "cnt") == [(at(0), 4), (at(10 * S), 1), (at(20 * S), 1)]
    wl = clicks.window_late_rows(spark, d)
    assert rows(wl.where("kind = 'count'"), "window_start", "cnt") == [(at(0), 2), (at(10 * S), 1), (at(20 * S), 1)]
    assert rows(wl.where("kind = 'diverted'"), "offset") == [(3,), (5,)]


def test_allowed_lateness_and_revisions(spark, tmp_path):
    ts = [1, 2, 15, 3, 20, 4]
    d = write_tables(spark, tmp_path, {"click_log": [click(i, t * S) for i, t in enumerate(ts)]})
    fires = clicks.allowed_lateness(spark, d)
    assert rows(fires.where("kind = 'fire'"), "window_start", "cnt", "offset") == [
        (at(0), 2, None), (at(0), 3, 3), (at(10 * S), 1, None), (at(20 * S), 1, None)
    ]
    assert rows(fires.where("kind = 'diverted'"), "offset") == [(5,)]
    rev = clicks.window_revisions(spark, d)
    assert rows(rev, "window_start", "revision", "label", "cnt") == [
        (at(0), 0, "first", 2), (at(0), 1, "correction", 3), (at(10 * S), 0, "first", 1), (at(20 * S), 0, "first", 1)
    ]
    summary = rows(clicks.lateness_summary(spark, d), "window_start", "on_time", "corrections", "diverted")
    assert summary == [(at(0), 2, 1, 1), (at(10 * S), 1, 0, 0), (at(20 * S), 1, 0, 0)]


def test_late_rows_watermark_is_one_ms_below_max(spark, tmp_path):
    d = write_tables(spark, tmp_path, {"click_log": [click(0, 1000), click(1, 2000), click(2, 1500)]})
    assert rows(clicks.late_rows(spark, d), "offset", "route") == [(0, "main"), (1, "main"), (2, "late")]
    audit = rows(clicks.watermark_audit(spark, d, delay_ms=0), "offset", "watermark")
    assert audit == [(0, None), (1, at(999)), (2, at(1999))]


def test_redelivered_copies_do_not_see_each_other(spark, tmp_path):
    # Two copies of offset 1 arrive together: neither is late relative to the other.
    d = write_tables(spark, tmp_path, {"click_log": [click(0, 5000), click(1, 9000), click(1, 9000), click(2, 8000)]})
    assert rows(clicks.late_rows(spark, d), "offset", "route") == [(0, "main"), (1, "main"), (1, "main"), (2, "late")]


def test_sessions_in_arrival_time(spark, tmp_path):
    recv = [0, 1, 11, 16, 30]
    d = write_tables(spark, tmp_path, {"click_log": [click(i, None, received=r * S) for i, r in enumerate(recv)]})
    # 11 and 16 are exactly 5 s apart and share a session.
    assert rows(clicks.session_count(spark, d), "session_start", "session_end", "cnt") == [
        (at(0), at(6 * S), 2), (at(11 * S), at(21 * S), 2), (at(30 * S), at(35 * S), 1)
    ]


def test_sessions_stitch_across_chunks(spark, tmp_path):
    # A session spanning several one-minute chunks, clicks 4 s apart, then a new one.
    recv = [i * 4 for i in range(60)] + [400, 404]
    d = write_tables(spark, tmp_path, {"click_log": [click(i, None, received=r * S) for i, r in enumerate(recv)]})
    assert rows(clicks.session_count(spark, d), "session_start", "cnt") == [(at(0), 60), (at(400 * S), 2)]


def _ledgers(app, bank):
    return {
        "app_ledger": [(i, txn, "S1", 100, ts) for i, (txn, ts) in enumerate(app)],
        "bank_ledger": [(1000 + i, txn, 100, ts) for i, (txn, ts) in enumerate(bank)],
    }


def test_interval_and_window_joins(spark, tmp_path):
    d = write_tables(spark, tmp_path, _ledgers([("k", 10 * S)], [("k", 5 * S), ("k", 15 * S), ("k", 15 * S + 1)]))
    got = rows(ledgers.interval_join(spark, d), "bank_ts")
    assert got == [(at(5 * S),), (at(15 * S),)]
    d2 = write_tables(
        spark, tmp_path / "w", _ledgers([("k", 7 * S), ("k", 13 * S)], [("k", S), ("k", 6 * S), ("k", 11 * S), ("k", 16 * S)])
    )
    got = rows(ledgers.window_join(spark, d2), "app_ts", "bank_ts")
    assert got == [(at(7 * S), at(S)), (at(7 * S), at(6 * S)), (at(13 * S), at(11 * S)), (at(13 * S), at(16 * S))]


def test_reconcile_outcomes(spark, tmp_path):
    app = [("key-1", 1 * S), ("key-2", 2 * S)]
    bank = [("key-1", 4 * S), ("key-3", 8 * S), ("key-2", 20 * S)]
    d = write_tables(spark, tmp_path, _ledgers(app, bank))
    got = rows(ledgers.reconcile(spark, d), "txn_id", "status", "first_side")
    assert got == [("key-1", "matched", "app"), ("key-2", "app_only", None), ("key-2", "bank_only", None),
                   ("key-3", "bank_only", None)]


def test_reconcile_supersede_and_exact_bound(spark, tmp_path):
    app = [("t", 0), ("t", 3 * S)]
    bank = [("t", 8 * S)]
    d = write_tables(spark, tmp_path, _ledgers(app, bank))
    # The second app row replaces the first; the bank row 5 s after it still matches.
    assert rows(ledgers.reconcile(spark, d), "status", "app_entry_id") == [("matched", 1), ("superseded", 0)]


def _logins(results):
    return {"login_log": [(i, u, r, None, t * S) for i, (u, r, t) in enumerate(results)]}


def _orders(evts):
    return {"order_log": [(i, o, a, t) for i, (o, a, t) in enumerate(evts)]}


def test_control_filter(spark, tmp_path):
    controls = [(0, "Mary", 2 * S), (1, "Bob", 5 * S)]
    cl = [click(i, t * S, user=u) for i, (u, t) in enumerate([("Mary", 1), ("Mary", 3), ("Bob", 4), ("Mary", 6), ("Bob", 7)])]
    d = write_tables(spark, tmp_path, {"click_log": cl, "control_feed": controls})
    assert rows(clicks.control_filter(spark, d), "user", "ts") == [("Bob", 7 * S), ("Mary", 3 * S)]


def test_late_rows_have_tables_of_their_own(spark, tmp_path):
    d = write_tables(spark, tmp_path / "in", {"click_log": [click(0, 0), click(1, 30 * S), click(2, S), click(3, 31 * S)]})
    clicks.late_rows(spark, d, out=f"{tmp_path}/late")
    assert [r.offset for r in spark.read.parquet(f"{tmp_path}/late/route=late").collect()] == [2]
    for job, name in ((clicks.window_late_rows, "windows"), (clicks.allowed_lateness, "allowed")):
        both = job(spark, d, out=f"{tmp_path}/{name}")
        side = spark.read.parquet(f"{tmp_path}/{name}/kind=diverted")
        assert [r.offset for r in side.collect()] == [2] == [r.offset for r in both.where("kind = 'diverted'").collect()]


def test_window_count_per_event(spark, tmp_path):
    d = write_tables(spark, tmp_path, {"click_log": [click(i, t * S) for i, t in enumerate([1, 2, 3])]})
    got = rows(clicks.window_count_per_event(spark, d), "fire", "cnt")
    assert got == [("element", 1), ("element", 2), ("element", 3), ("final", 3)]


def test_replicate_rows(spark, tmp_path):
    d = write_tables(spark, tmp_path, {"click_log": [click(0, 0, user="white"), click(1, 0, user="Black"),
                                                     click(2, 0, user="red")]})
    got = rows(clicks.replicate_rows(spark, d, once_user="white", twice_user="Black"), "user")
    assert got == [("Black",), ("Black",), ("white",)]


def test_upsert_then_changelog(spark, tmp_path):
    d = write_tables(spark, tmp_path, {
        "url_snapshot": [("Alice", "./home"), ("Zed", None)],
        "click_log": [click(0, 1, "Mary", "./home"), click(1, 2, "Bob", "./cart"), click(2, 3, "Mary", "./buy"),
                      click(2, 3, "Mary", "./buy")],
    })
    assert rows(io.upsert_latest(spark, d), "username", "url") == [
        ("Alice", "./home"), ("Bob", "./cart"), ("Mary", "./buy"), ("Zed", None)
    ]
    assert rows(io.changelog(spark, d), "op", "username", "url") == [("+I", "Bob", "./cart"), ("+I", "Mary", "./buy")]


def test_upsert_keeps_an_existing_target(spark, tmp_path):
    first, second = (tmp_path / name for name in ("first", "second"))
    first.mkdir(), second.mkdir()
    snapshot, target = [("Alice", "./home")], f"kept_{uuid.uuid4().hex[:12]}"
    d = write_tables(spark, first, {"url_snapshot": snapshot, "click_log": [click(0, 1, "Mary", "./home")]})
    io.upsert_latest(spark, d, target=target)
    d = write_tables(spark, second, {"url_snapshot": snapshot, "click_log": [click(1, 2, "Bob", "./cart")]})
    assert rows(io.upsert_latest(spark, d, target=target), "username", "url") == [
        ("Alice", "./home"), ("Bob", "./cart"), ("Mary", "./home")
    ]


def test_changes_between_snapshots(spark):
    old = spark.createDataFrame([("a", "1"), ("b", "1"), ("n", None)], "k string, v string")
    new = spark.createDataFrame([("a", "2"), ("c", "1"), ("n", None)], "k string, v string")
    assert rows(changes(old, new, "k", "v"), "op", "k", "v") == [
        ("+I", "c", "1"), ("+U", "a", "2"), ("-D", "b", "1"), ("-U", "a", "1")
    ]


def test_queue_records_keep_lines_byte_for_byte(spark):
    from eventlens.sources.kafka import as_records

    # Made-up lines for the test: tabs, spaces, empty text and non-Latin words.
    lines = ["a\tb", "  two  spaces ", "", "Ωmega ☃", "a\tb"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    recs = as_records(df)
    assert [f.dataType.simpleString() for f in recs.schema.fields] == ["binary", "string"]
    assert sorted(r["value"] for r in recs.collect()) == sorted(lines)
    assert all(r["key"] is None for r in recs.collect())


def test_row_transforms(spark):
    from eventlens.operators.transforms import filter_equals, rebalance, route_rows

    df = spark.createDataFrame([(i, "Mary" if i % 3 else "mary ") for i in range(30)], "id long, user string")
    assert filter_equals(df, "user", "Mary").count() == 20
    spread = rebalance(df.coalesce(1), 4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(spread.collect()) == sorted(df.collect())
    routed = route_rows(df, F.col("id") < 5, "side")
    assert routed.where("route = 'side'").count() == 5 and routed.where("route = 'main'").count() == 25


def test_declared_csv_table_round_trip(spark, sf0001, tmp_path):
    from eventlens.sources.tablestore import declare_source

    clicks_df = spark.read.parquet(f"{sf0001}/click_log.parquet")
    clicks_df.write.options(header=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        str(tmp_path / "clicks_csv"))
    view = declare_source(spark, "click_csv", "offset BIGINT, user STRING, url STRING, ts BIGINT, received BIGINT",
                          str(tmp_path / "clicks_csv"), options={"header": "false"})
    counts = spark.sql(f"SELECT user, count(user) AS cnt FROM {view} GROUP BY user")
    want = clicks_df.groupBy("user").agg(F.count("user").alias("cnt"))
    # CSV writes a null user as an empty field, read back as null: the counts agree.
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_text_lines_give_the_same_words_as_the_table(spark, sf0001, tmp_path):
    from eventlens.operators.aggregates import word_count as count_words
    from eventlens.sources.text import read_lines

    lines = spark.read.parquet(f"{sf0001}/word_lines.parquet")
    # Lines holding a carriage return cannot round-trip through a text file; keep the others.
    kept = lines.where(~F.col("line").contains("\\r") & ~F.col("line").contains("\\n"))
    kept.select("line").write.text(str(tmp_path / "lines"))
    from_files = count_words(read_lines(spark, str(tmp_path / "lines")).withColumnRenamed("value", "line"))
    from_table = count_words(kept)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))
