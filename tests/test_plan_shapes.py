"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.builders import make_scan_line, make_sku
from tests.compare import get_sample_data_dir
from tillroll.operators.joins import anti_join, prepare_lookup
from tillroll.plans import queries as plans
from tillroll.reports import queries as reports
from tillroll.session import BROADCAST_BYTES, BROADCAST_ROWS, session_settings
from tillroll.sources.folders import new_scratch_location


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_flags_scan_each_feed_once_and_partially_aggregate_before_shuffle(
    spark, plan_of
):
    plan = plan_of(plans.store_category_flags(spark, get_sample_data_dir("sf0.001")))
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning") == 2
    assert (
        plan.rindex("Exchange hashpartitioning")
        < plan.index("partial_max")
        < plan.index("BroadcastHashJoin")
    )


@pytest.mark.parametrize("query", [plans.new_retail_rows, plans.new_deliveries])
def test_load_shuffles_target_keys_once(spark, as_if_huge, plan_of, query):
    plan = plan_of(query(spark, get_sample_data_dir("sf0.001")))
    target_side = plan[plan.index("Sort [known_") :]
    assert "_reporting" in target_side and target_side.count("Exchange") == 1


def test_placeholder_window_and_target_join_share_a_shuffle(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(plans.new_retail_rows(spark, get_sample_data_dir("sf0.001")))
    assert "Exchange" not in plan[plan.index("SortMergeJoin") : plan.index("Window")]
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    "query",
    [
        plans.classify_status,
        reports.submitter_timeliness,
        reports.reporting_with_status,
    ],
)
def test_planner_broadcasts_static_tables_without_checkpoint(spark, plan_of, query):
    plan = plan_of(query(spark, get_sample_data_dir("sf0.001")))
    assert "ExistingRDD" not in plan
    assert all(
        "store_id" in join_keys
        for join_keys in re.findall(r"SortMergeJoin \[(.*?)\]", plan)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    plan = plan_of(
        reports.missing_weeks(spark, get_sample_data_dir("sf0.001")), "formatted"
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<submitter:bigint,week_end:timestamp_ntz,active:boolean>"
    }
    assert all(
        "EqualTo(active,true)" in pushed_filters
        for pushed_filters in re.findall("PushedFilters: (.*)", plan)
    )


def test_top_materials_applies_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        reports.top_materials_by_reach(spark, get_sample_data_dir("sf0.001"))
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("limit", "join"), [("100", "BroadcastHashJoin"), ("99", "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(
    spark, as_if_huge, plan_of, limit, join
):
    with session_settings(spark, {BROADCAST_ROWS: limit}):
        assert join in plan_of(
            spark.range(1000).join(prepare_lookup(spark.range(100)), "id")
        )


@pytest.mark.parametrize(
    "payload", ["{0}", "array({0})", "struct(id, {0} AS text)", "map(id, {0})"]
)
def test_lookup_is_broadcast_only_within_byte_limit(spark, plan_of, payload):
    def get_join_plan(width):
        lookup_df = spark.range(10).withColumn(
            "payload", expr(payload.format(f"repeat('x', {width})"))
        )
        return plan_of(spark.range(1000).join(prepare_lookup(lookup_df), "id"))

    with session_settings(spark, {BROADCAST_BYTES: "5000"}):
        assert "BroadcastHashJoin" in get_join_plan(width=400)
        assert "SortMergeJoin" in get_join_plan(width=500)


def test_prepare_lookup_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set(BROADCAST_ROWS, "0")
    original_conf = session.conf.getAll
    prepare_lookup(session.range(10))
    assert session.conf.getAll == original_conf


@pytest.fixture
def hot_lines(spark, as_if_huge):
    """Yield a DataFrame where a third of the rows share one key, with AQE skew join thresholds lowered."""
    skew_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        yield spark.range(60_000, numPartitions=8).withColumn(
            "key", expr("if(id % 3 = 0, 0, id)")
        )


def test_hot_key_is_split_when_lookup_is_too_large_to_broadcast(hot_lines, plan_of):
    totals_df = (
        hot_lines.join(prepare_lookup(hot_lines.groupBy("key").count()), "key")
        .groupBy("key")
        .sum("id")
    )
    assert totals_df.toArrow().num_rows == 40_001
    assert "skew=true" in plan_of(totals_df)


def test_hot_key_is_split_in_anti_join(hot_lines, plan_of):
    unmatched_df = anti_join(hot_lines, hot_lines.where("key > 0"), ["key"])
    assert unmatched_df.toArrow().num_rows == 20_000
    assert "skew=true" in plan_of(unmatched_df)


def test_scratch_location_is_under_checkpoint_dir(spark):
    assert new_scratch_location(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )
