"""Test the query plan properties that jobs need to scale to a large cluster."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_sample_dir, get_shuffle_stats
from tossup.jobs.catalog import get_all_jobs
from tossup.jobs.inputs import read_odds_lines
from tossup.operators.groups import drop_lone_rows, group_count
from tossup.operators.joins import (
    join_on_skewed_key,
    multi_source_join,
    aggregate_for_skew_join,
    semi_join,
)
from tossup.plans.disagreement import source_lead_lag
from tossup.plans.odds import latest_scrape
from tossup.sources.scratch import scratch_folder
from tossup.spec import DEFAULT_SPEC

# Jobs that do all their work in the query plan of the returned DataFrame.
SINGLE_PLAN_JOBS = [
    "joined_views",
    "report_join_audit",
    "time_weighted_prices",
    "cheapest_position",
    "power_fair_probabilities",
    "stale_quotes",
    "hedge_opportunities",
    "gap_quantiles",
    "latest_polls_with_averages",
    "poll_change",
    "poll_trend",
    "rolling_poll_average",
    "poll_market_reaction",
    "source_lead_lag",
    "calibration_table",
    "interval_coverage",
    "venue_accuracy",
    "edge_returns",
    "label_crosswalk",
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session that plans small tables as if they were large tables on a cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="module")
def plan(cluster, sample):
    return lambda name: get_physical_plan(get_all_jobs()[name](cluster, sample))


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_avoids_python_udfs_cross_joins_broadcasts_and_single_partitions(
    plan, name
):
    plan_text = plan(name)
    assert not re.findall("Python|InArrow|Cartesian|NestedLoop|Broadcast", plan_text)
    # Only a Bloom filter may use a single partition, for its key count and bounded bit array.
    exchange_inputs = re.findall(r"SinglePartition.*\n(.*)", plan_text)
    bloom_pattern = r"functions=\[partial_(count\(1\)\]|collect_list\(struct\(block,)"
    assert all(
        "Subquery" in plan_text and re.search(bloom_pattern, node)
        for node in exchange_inputs
    )


def test_poll_scans_use_predicate_pushdown_and_column_pruning(plan):
    scans = [line for line in plan("latest_polls").splitlines() if "FileScan" in line]
    assert scans
    assert all(
        "In(answer, [Belvane,Tarwick])" in scan and "notes" not in scan
        for scan in scans
    )


def test_unused_price_fields_are_pruned(plan):
    assert re.findall(r"best\w+(?=:double)", plan("time_weighted_prices")) == [
        "bestBuyYesCost"
    ]


def test_every_feed_applies_window_group_limit_before_shuffle(plan):
    limits = re.findall(r"WindowGroupLimit .* Partial", plan("joined_views"))
    assert len({re.sub(r"#\d+", "", limit) for limit in limits}) == 5


def test_latest_scrape_shuffles_few_superseded_quotes(cluster, sample):
    lines_df = read_odds_lines(cluster, sample, DEFAULT_SPEC)
    latest_df = latest_scrape(lines_df)
    latest_count = len(latest_df.collect())
    (shuffled_count,) = [
        count for columns, count in get_shuffle_stats(latest_df) if "quotes" in columns
    ]
    assert latest_count <= shuffled_count < latest_count + lines_df.count() / 100


@pytest.mark.parametrize("name", ["market_prices", "odds_consensus", "flatten_markets"])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_row_level_jobs_do_not_shuffle(cluster, scale, name):
    assert "Exchange" not in get_physical_plan(
        get_all_jobs()[name](cluster, get_sample_dir(scale))
    )


def test_source_lead_lag_buffers_rows_in_a_single_sort(table):
    probs = [0.5, 0.6, 0.4, 0.7]
    rows = [
        ("market", "Arlo", date(2020, 10, 1 + n), prob) for n, prob in enumerate(probs)
    ]
    rows += [
        ("odds", "Arlo", date(2020, 10, 3 + n), prob) for n, prob in enumerate(probs)
    ]
    rows += [("market", "Arlo", None, 0.1), ("odds", "Arlo", None, 0.2)]
    result_df = source_lead_lag(
        table("source string, contest string, day date, prob double", rows), 2
    )
    assert re.findall(
        r"\bSort\b|ObjectHashAggregate", get_physical_plan(result_df)
    ) == ["Sort"]
    market_leads = [
        ("market", "odds", *row) for row in [(0, 1, None), (1, 2, None), (2, 3, 1.0)]
    ]
    assert_same_rows(result_df, [*market_leads, ("odds", "market", 0, 1, None)])


def test_asof_join_adds_two_shuffles(plan):
    assert plan("odds_market_asof").count("Exchange") == 4


@pytest.mark.parametrize(
    "name",
    [
        "time_weighted_prices",
        "stale_quotes",
        "odds_market_asof",
        "poll_market_reaction",
    ],
)
def test_no_window_partition_spans_an_entire_series(plan, name):
    partitions = re.findall(
        r"windowspecdefinition\((.*?) specifiedwindowframe", plan(name)
    )
    assert partitions
    bucket_summary_marker = "_whole_slice#"
    assert all(
        re.search(r"(_slice|_apart|fetched_at)#\d+L?,", partition)
        or bucket_summary_marker in partition
        for partition in partitions
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: drop_lone_rows(df, "key"),
        lambda df: group_count(df, "key", "rows"),
        lambda df: semi_join(df, df.select("key").distinct()),
        lambda df: multi_source_join(
            df,
            [aggregate_for_skew_join(df, ["key"], f("value")) for f in (F.min, F.max)],
            ["key"],
        ),
        lambda df: join_on_skewed_key(
            df, aggregate_for_skew_join(df, ["key"], F.max("value")), ["key"]
        ).distinct(),
    ],
)
def test_hot_key_triggers_skew_join_optimization(cluster, operation):
    key_expr = "nullif(if(id % 3 = 0, 0, id DIV 2), -1) AS key"
    result_df = operation(
        cluster.range(60_000, numPartitions=8).selectExpr(
            key_expr, "xxhash64(id) AS value"
        )
    )
    result_df.toArrow()
    assert "skew=true" in get_physical_plan(result_df)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_stub_session(checkpoint_dir: str | None) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert scratch_folder(make_stub_session("hdfs:///shared/")).startswith(
        "hdfs:///shared/tossup-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session(None))
