"""Jobs whose results are many times their input write the extra rows out last."""

import pytest
from eventlens.streaming import jobs
from tests.tables import write_tables


def test_a_streamed_view_keeps_two_groups_per_view(spark, tmp_path):
    from eventlens.streaming.sqlview import stream_view

    d = write_tables(spark, tmp_path, {"behavior_log": [(1, "u,p,c,pv,1740960003")]})
    assert stream_view(spark, d, out=str(tmp_path / "job"), last_run=False).count() == 0
    state = spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint")
    assert state.count() <= 2
    assert stream_view(spark, d, out=str(tmp_path / "job"), result="views_of_p").count() == 12


@pytest.mark.parametrize("job", [ jobs.sliding_count_stream])
def test_hop_windows_are_not_grouped_again(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Generate explode")]


def test_streamed_slides_are_not_merged_into_few_tasks(spark, sf0001):
    plan = jobs.sliding_count_stream(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert "ENSURE_REQUIREMENTS" not in plan
