"""Laws that relate jobs to each other, checked on random small inputs."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.plans import clicks, ledgers
from tests.tables import write_tables

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

results = st.sampled_from(["fail", "fail", "success", "FAIL", " fail", None])
logins = st.lists(st.tuples(st.sampled_from(["u1", "u2", "svc"]), results, st.integers(0, 40)), min_size=1, max_size=40)


amounts = st.one_of(st.none(), st.integers(-500, 500))
ledger = st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), amounts, st.integers(0, 30)), min_size=1, max_size=40)


@SETTINGS
@given(rows=ledger)
def test_running_stats_end_at_summary(spark, tmp_path_factory, rows):
    d = write_tables(spark, tmp_path_factory.mktemp("ledger"), {
        "app_ledger": [(i, f"T{i}", s, a, t * 1000) for i, (s, a, t) in enumerate(rows)],
    })
    run = ledgers.running_aggregate(spark, d, chunk_ms=5_000)
    last = run.groupBy("shop_id").agg(F.max_by(F.struct("min_cents", "max_cents", "sum_cents", "n", "mean_cents"),
                                                F.struct("ts", "entry_id")).alias("s")).select("shop_id", "s.*")
    assert Counter(map(tuple, last.collect())) == Counter(map(tuple, ledgers.summary_stats(spark, d).collect()))


click_rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 60))),
                      min_size=1, max_size=40)


@SETTINGS
@given(rows=click_rows)
def test_every_click_is_on_time_corrected_or_diverted(spark, tmp_path_factory, rows):
    d = write_tables(spark, tmp_path_factory.mktemp("clicks"), {
        "click_log": [(i, u, "./home", None if t is None else t * 1000, i) for i, (u, t) in enumerate(rows)],
    })
    with_ts = sum(1 for _, t in rows if t is not None)
    total = clicks.lateness_summary(spark, d).agg(F.sum(F.col("on_time") + F.col("corrections") + F.col("diverted")))
    assert (total.first()[0] or 0) == with_ts
    routed = clicks.late_rows(spark, d).count()
    assert routed == with_ts


views = st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3", "p4"]), st.integers(0, 4 * 3600)), min_size=1, max_size=30)
