"""Lines with unusual numbers, tables stored as folders, windows that begin late."""

from collections import Counter

from eventlens.functions.columns import java_split
from eventlens.plans import clicks
from eventlens.sources.behavior import behavior_views, parse_behavior
from eventlens.sources.tables import SCHEMAS
from eventlens.sources.text import parse_key_time
from eventlens.streaming import jobs


def test_numbers_of_any_length_neither_stop_a_job_nor_lose_a_line(spark):
    times = {"1740960000": True, "0000000001740960000": True, "+5": True, "17409600000000": False, "9" * 18: False, "9" * 30: False, "12x": False}
    lines = spark.createDataFrame([(i, f"u,p,c,pv,{t}") for i, t in enumerate(times)], "pos long, line string")
    rows = parse_behavior(lines).orderBy("pos").collect()
    assert [r.valid for r in rows] == list(times.values()) and rows[1].ts == rows[0].ts
    assert behavior_views(lines).count() == 3
    pairs = spark.createDataFrame([(i, f"k {t}") for i, t in enumerate(times)], "line_no long, line string")
    assert [r.valid for r in parse_key_time(pairs).orderBy("line_no").collect()] == list(times.values())


def test_tokens_before_a_line_end_stay_apart(spark):
    lines = spark.createDataFrame([("abc \r",), ("abc \n",), ("a b  ",), ("  ",), ("",)], "line string")
    assert [r[0] for r in lines.select(java_split("line")).collect()] == [["abc", "\r"], ["abc", "\n"], ["a", "b"], [], [""]]


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/word_lines.parquet")
    source.repartition(3).write.parquet(f"{tmp_path}/data/word_lines.parquet")
    streamed = jobs.word_count_stream(spark, f"{tmp_path}/data", out=f"{tmp_path}/out")
    batch = jobs.word_count_stream(spark, sf0001, out=f"{tmp_path}/out-file")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_window_that_begins_with_a_correction(spark, tmp_path):
    times = [("a", 1), ("b", 16), ("c", 3)]
    rows = [(i, user, "./home", second * 1000, second * 1000) for i, (user, second) in enumerate(times)]
    spark.createDataFrame(rows, SCHEMAS["click_log"]).coalesce(1).write.parquet(f"{tmp_path}/data/click_log.parquet")
    found = [r.asDict() for r in jobs.window_revisions_stream(spark, f"{tmp_path}/data", out=f"{tmp_path}/out").collect() if r.user == "c"]
    assert [(r["revision"], r["cnt"]) for r in found] == [(0, 1)]


def test_rows_of_one_user_and_balanced_partitions(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/click_log.parquet")
    assert clicks.filter_equals(spark, sf0001).count() == table.where("user = 'quietlynx'").count() > 0
    spread = clicks.rebalance(spark, sf0001, n=4)
    assert spread.rdd.getNumPartitions() == 4
    rows = spread.collect()
    sizes = Counter(r.part for r in rows)
    assert max(abs(n - len(rows) / 4) for n in sizes.values()) <= max(30, 0.01 * len(rows)) and len(sizes) == 4
    assert Counter(tuple(r)[:5] for r in rows) == Counter(map(tuple, table.select(*clicks.CLICK_COLUMNS).collect()))
