"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shopmill.operators import fixed_point
from shopmill.operators.joins import lookup_join
from shopmill.operators.pieces import CHUNK_ROWS_CONFIG_KEY
from shopmill.plans.behaviour import navigation, sessions
from shopmill.plans.behaviour import queries as behaviour
from shopmill.plans.crawl import extraction, records
from shopmill.plans.crawl import queries as crawl
from shopmill.plans.crawl.steps import pending_pairs
from shopmill.plans.documents import load
from shopmill.plans.sales import queries as sales
from shopmill.plans.warehouse.queries import derive_fact
from shopmill.session import session_settings
from shopmill.sources.scratch import materialise
from shopmill.sources.tables import read_table

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_fact_pushes_down_checkout_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(derive_fact(spark, sample_dir), "formatted")
    assert "EqualTo(collection,checkout_success)" in plan
    assert not re.search("current_url|email_address|option_label|Python", plan)


@pytest.mark.parametrize("query", [crawl.resolve_attempts, crawl.crawl_run_summary])
def test_progress_reports_prune_html_column(spark, sample_dir, plan_of, query):
    assert "html" not in plan_of(query(spark, sample_dir), "formatted")


def test_html_is_parsed_once_on_the_jvm_and_never_shuffled(spark, sample_dir, plan_of):
    responses_df = read_table(spark, sample_dir, "page_responses")
    extraction_plan = plan_of(extraction.extract_product_fields(responses_df))
    assert extraction_plan.count("regexp_extract_all(coalesce(html") == 1
    assert not re.search("Exchange|Python", extraction_plan)
    outcomes_plan = plan_of(records.compute_page_outcomes(responses_df), "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\n(Input.*)", outcomes_plan)
    assert "html" not in shuffle_input


def test_load_uses_one_python_udf_and_no_shuffle(spark, sample_dir, plan_of):
    lines_df = read_table(spark, sample_dir, "event_documents")
    plan = plan_of(load.RawEventTable(load.classify_lines(lines_df)).events)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize(
    "query",
    [
        pending_pairs,
        sales.top_products_by_country,
        sales.corrected_sales_lines,
        behaviour.product_funnel,
        behaviour.abandoned_carts,
        behaviour.burst_ips,
    ],
)
def test_large_inputs_avoid_broadcast_cartesian_and_single_partition(
    spark, sample_dir, plan_of, query
):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = plan_of(query(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_lookup_join_splits_skewed_key_between_aggregations(spark, plan_of):
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(1_000).groupBy((F.col("id") % 500).alias("key")).count()
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        totals_df = (
            lookup_join(skewed_df, lookup_df, ["key"], "inner")
            .groupBy("key")
            .sum("count", "id")
        )
        assert len(totals_df.collect()) == 334
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize("pause", [10, 0], ids=["over ten days", "in one instant"])
def test_sessionisation_distributes_skewed_ip_across_partitions(spark, pause):
    events_df = spark.range(90_000).selectExpr(
        "string(id) AS _id",
        "string(if(id % 3 = 0, -1, id DIV 10)) AS ip",
        f"TIMESTAMP_NTZ '2024-01-01' + INTERVAL {pause} SECONDS * id AS time_stamp",
    )
    with session_settings(
        spark, NO_BROADCAST_OR_COALESCE_CONF | {CHUNK_ROWS_CONFIG_KEY: "100"}
    ):
        sessionised_df = sessions.with_session_measures(
            events_df, previous=sessions.last_non_null("_id")
        )
        partition_counts = (
            sessionised_df.groupBy(F.spark_partition_id())
            .agg(F.count("previous"))
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 90_000 - 9_001
    assert max(count for _, count in partition_counts) < 90_000 / 16


def test_transitions_read_only_ip_and_timestamp_of_non_view_events(
    spark, sample_dir, plan_of
):
    transitions_df = navigation.count_product_transitions(
        read_table(spark, sample_dir, "shop_events")
    )
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan_of(transitions_df, "formatted")
    )
    full_scan_schemas = [
        schema for filters, schema in scans if "view_product_detail" not in filters
    ]
    assert full_scan_schemas == ["struct<time_stamp:timestamp_ntz,ip:string>"]


def run_skewed_graph_iteration(spark):
    """Run one fixed-point pass over a graph where a third of the edges share a source node."""
    endpoint_exprs = (
        "if(id % 3 = 0, 0, id % 1000) AS source",
        "pmod(xxhash64(id), 1000) AS target",
    )
    edges_df = spark.range(60_000, numPartitions=4).selectExpr(
        *endpoint_exprs, "1e-3 AS weight", "1D AS base"
    )
    values_df = materialise(spark.range(1_000).selectExpr("id AS node", "1D AS value"))
    edges_df = materialise(edges_df)
    updated_df = fixed_point._one_pass(
        edges_df, fixed_point._source_join_condition(edges_df), values_df
    )
    assert len(updated_df.collect()) == 1_000
    return updated_df


def test_graph_step_uses_one_shuffle_and_no_sort_or_broadcast(spark, plan_of):
    plan, _ = plan_of(run_skewed_graph_iteration(spark)).split("Initial Plan")
    assert plan.count("- Exchange") == 2 + fixed_point._STEPS_PER_PASS
    assert not re.search("Sort|Broadcast", plan)


def test_graph_step_uses_skew_join_for_high_degree_node(spark, plan_of):
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    with session_settings(
        spark,
        NO_BROADCAST_OR_COALESCE_CONF | coalesce_conf | {CHUNK_ROWS_CONFIG_KEY: "1000"},
    ):
        assert "skew=true" in plan_of(run_skewed_graph_iteration(spark))
