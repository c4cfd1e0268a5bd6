"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from orderlake.execution import session_settings, repartition_if_small
from orderlake.operators.dedupe import first_per_key
from orderlake.operators.joins import splittable_join
from orderlake.quality.checks import check_domain
from orderlake.reports.business import high_value_lines, small_payments_by_city
from orderlake.reports.suite import REPORTS
from orderlake.schema import CUSTOMERS, TABLES
from orderlake.shop import open_shop
from tests.helpers import NO_BROADCAST_CONF, get_executed_plan

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8_000
# Lower the AQE thresholds so that a few hundred thousand rows trigger skew join handling.
SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_deduplication_and_aggregation(spark, how):
    skewed_key = F.expr("IF(id % 3 = 0, 0, id)")
    child_df = spark.range(300_000, numPartitions=8).withColumn("key", skewed_key)
    parent_df = first_per_key(
        spark.range(50_000).selectExpr("id AS key", "id AS row_no"), ["key"]
    )
    totals_df = (
        splittable_join(child_df, parent_df, "key", how).groupBy("key").agg(F.sum("id"))
    )
    with session_settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(totals_df.where(F.col("sum(id)") < 0))


def test_first_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 3 AS key", "id AS row_no")
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(first_per_key(df, ["key"]))
    )


def test_large_inputs_are_not_repartitioned(spark):
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df, "id") is large_df


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_cleaning_codegen_stays_below_jit_method_limit(spark, sample, table, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        open_shop(spark, sample).judged(table).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_reports_require_no_broadcast_cross_join_or_python_udf(spark, warehouse):
    with session_settings(spark, NO_BROADCAST_CONF):
        for report in REPORTS:
            plan = get_executed_plan(report(spark, warehouse))
            assert not re.search("Broadcast|Cartesian|Python", plan), report.__name__


def test_reports_push_down_filters_and_prune_columns(spark, warehouse):
    plan = get_executed_plan(high_value_lines(spark, warehouse))
    assert "GreaterThan(line_total,1000.00)" in plan
    assert "ReadSchema: struct<order_id:bigint,line_total:decimal(10,2)>" in plan
    plan = get_executed_plan(small_payments_by_city(spark, warehouse))
    assert "EqualTo(city,Luque)" in plan
    assert "ReadSchema: struct<customer_id:bigint,city:string>" in plan


def test_domain_check_reads_only_required_columns(spark, sample):
    plan = get_executed_plan(check_domain(spark, sample, [CUSTOMERS]))
    assert "ReadSchema: struct<row_no:bigint,segment:string>" in plan
    assert "Exchange" not in plan
