"""Tests for the physical plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest

from roadflow.folders import create_scratch_folder
from roadflow.operators.dedup import observations
from roadflow.plans.ingest.incremental import get_messages_delivered_on
from roadflow.plans.ingest.staging import malformed_lines
from roadflow.plans.ingest.traffic import traffic_batch
from roadflow.plans.quality.feed import account_for_lines
from roadflow.plans.quality.sensors import find_constant_runs
from roadflow.queries import named_queries
from roadflow.session import temporary_settings
from roadflow.sources.dataset import Dataset
from tests.rows import CLOCK


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        full_plan_conf = {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.debug.maxToStringFields": "99",
        }
        with temporary_settings(spark, full_plan_conf):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_ingest_has_one_shuffle_and_no_python_udfs(data, plan_of):
    plan = plan_of(traffic_batch(data.read("feed_messages"), CLOCK))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize("job", [traffic_batch, malformed_lines, account_for_lines])
def test_each_line_is_split_once(data, plan_of, job):
    plan = plan_of(job(data.read("feed_messages")))
    assert plan.count("FileScan") == 1
    assert plan.count("split(") == 2, "one split into lines and one into fields"


def test_observations_prune_columns_and_reduce_rows_before_shuffle(data, plan_of):
    post_shuffle, pre_shuffle = plan_of(observations(data.readings())).split("Exchange")
    assert re.search("WindowGroupLimit.*Final", post_shuffle)
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle)
    assert "GreaterThanOrEqual(speed,0)" in pre_shuffle
    assert "street" not in pre_shuffle


@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensors",
        "congestion_episodes",
        "time_in_class",
        "class_transitions",
        "sudden_slowdowns",
    ],
)
def test_no_shuffle_sends_entire_segment_to_one_partition(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(named_queries()[name](spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"hashpartitioning\(segment_id#\w+, \d+\)|SinglePartition", plan
    )


def test_constant_runs_scan_once_and_never_send_entire_segment_to_one_partition(
    data, plan_of
):
    plan = plan_of(find_constant_runs(observations(data.readings())))
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"hashpartitioning\(segment_id#\w+, \d+\)|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["traffic_map_as_of", "worst_segments_daily"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(named_queries()[name](spark, sample_dir))
    assert len(re.findall("WindowGroupLimit.*Partial", plan)) == plan.count(
        "+- Window ["
    )


def test_comment_impact_does_not_rescan_readings(spark, sample_dir, plan_of):
    assert "segment_readings" not in plan_of(
        named_queries()["comment_impact"](spark, sample_dir)
    )


def test_daily_run_filters_feed_messages_with_broadcast_join_in_scan_stage(
    spark, data, plan_of
):
    inputs = data.read("feed_messages"), data.deliveries(), date(2024, 3, 12)
    plan_lines = (
        plan_of(
            get_messages_delivered_on(*inputs, create_scratch_folder(spark, "test"))
        )
        .strip()
        .splitlines()
    )
    scan_index = max(
        index for index, line in enumerate(plan_lines) if "feed_messages" in line
    )
    assert "BroadcastHashJoin" in plan_lines[scan_index - 2]
