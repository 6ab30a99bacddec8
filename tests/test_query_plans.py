"""The physical plans have the properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from houselights.operators.joins import skew_safe_join
from houselights.operators.ordering import latest_per_key
from houselights.plans import quality, reports
from houselights.plans.publishing import STANDARD_REPORTS


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize("report", STANDARD_REPORTS)
def test_reports_avoid_broadcast_cartesian_window_and_python_nodes(
    cluster, small_sample, report
):
    plan = get_final_plan(STANDARD_REPORTS[report](cluster, small_sample))
    assert not re.search("Broadcast|Cartesian|Window|Python", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(cluster, small_sample):
    email_plan = get_final_plan(quality.check_email(cluster, small_sample))
    assert "EqualTo(entity,person)" in email_plan and "stage_name" not in email_plan
    occupancy_plan = get_final_plan(reports.event_occupancy(cluster, small_sample))
    assert "ReadSchema: struct<event_id:bigint>" in occupancy_plan


def test_aqe_splits_skewed_partitions_in_chained_joins_and_aggregations(cluster):
    cluster.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = cluster.range(0, 100_000, 1, 8).withColumn(
        "key", F.expr("if(id % 5 = 0, id, 0)")
    )
    joined = skew_safe_join(
        df, df.groupBy("key").agg(F.min("id").alias("first")), "key"
    )
    joined = skew_safe_join(
        joined, df.groupBy("key").agg(F.max("id").alias("last")), "key"
    )
    plan = get_final_plan(joined.groupBy("key").agg(F.expr("max(id - first + last)")))
    assert plan.count("skew=true") == 2


def test_latest_per_key_applies_group_limit_before_shuffle(cluster):
    df = cluster.range(0, 100, 1, 4).selectExpr("id AS seq", "id % 3 AS key")
    assert re.search(
        "WindowGroupLimit.*Partial", get_final_plan(latest_per_key(df, ["key"]))
    )
