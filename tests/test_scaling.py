"""Tests for the skew-handling operators and the physical plans of the main queries."""

import random
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    rank,
    spark_partition_id,
)

from tests.comparing import assert_same_rows
from tests.conditions import Stopped, setting
from tests.rows import get_physical_plan, values
from tillbook import workspace
from tillbook.operators import queries
from tillbook.operators.components import find_connected_components
from tillbook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    null_safe_join,
)
from tillbook.operators.ordering import with_rank, with_exclusive_prefix_sums
from tillbook.plans import queries as jobs
from tillbook.reports import queries as reports


@pytest.fixture
def many_slices(spark) -> Iterator[None]:
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: one hot key has most of the rows, and about half of those share the same value."""
    rng = random.Random(11)
    groups = ["hot"] * 8 + ["cold", None]
    sort_values = [7] * 30 + [None, *range(29)]
    rows = [
        (n, rng.choice(groups), rng.choice(sort_values), rng.choice(["x", "y", None]))
        for n in range(3000)
    ]
    return spark.createDataFrame(rows, "id int, grp string, a int, b string")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("by", [["a"], ["a", "b"]])
def test_rank_matches_window_rank(skewed, many_slices, by, descending):
    order = [desc_nulls_last(key) if descending else asc_nulls_last(key) for key in by]
    expected = skewed.withColumn(
        "place", rank().over(Window.partitionBy("grp").orderBy(*order)).cast("long")
    )
    assert_same_rows(with_rank(skewed, ["grp"], by, "place", descending), expected)


def test_rank_distributes_tied_rows_across_partitions(skewed, many_slices):
    ranked = with_rank(skewed, ["grp"], ["a"], "place").withColumn(
        "task", spark_partition_id()
    )
    assert (
        len({row.task for row in ranked.collect() if (row.grp, row.a) == ("hot", 7)})
        > 1
    )


def test_exclusive_prefix_sums_match_window_sums(skewed, many_slices):
    preceding_window = (
        Window.partitionBy("grp")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumn(
        "before", coalesce(F.sum("a").over(preceding_window), lit(0))
    )
    assert_same_rows(
        with_exclusive_prefix_sums(skewed, ["grp"], [asc("id")], {"before": col("a")}),
        expected,
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 900)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a int, b int")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([999, *range(200, 900)], 200),
        1: 1,
        2: 1,
    }


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")
    joined = null_safe_join(left, right, ["key"], "full")
    assert values(joined, "key", "x", "y") == [
        (None, 1, 3),
        ("a", 2, None),
        ("b", None, 4),
    ]


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, capsys):
    def get_join_plan() -> str:
        return get_physical_plan(
            skewed.join(prepare_lookup(skewed.groupBy("a").count()), "a"), capsys
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with setting(spark, BROADCAST_LIMIT_SETTING, "100"):
        assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize(
    "query", [queries.requested_compare, reports.compare_by_codes, jobs.resent_merge]
)
def test_results_are_unchanged_with_lookup_broadcast_disabled(
    spark, awkward_dir, query
):
    expected = query(spark, awkward_dir).toArrow()
    with setting(spark, BROADCAST_LIMIT_SETTING, "0"):
        assert_same_rows(query(spark, awkward_dir), expected)


def test_comparison_uses_one_pruned_scan_and_one_shuffle(spark, small_dir, capsys):
    with setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        plan = get_physical_plan(queries.ytd_compare(spark, small_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert (
        "GreaterThanOrEqual(tanggal,2020-01-01)" in plan.partition("PushedFilters")[2]
    )
    assert "article_desc" not in plan.partition("ReadSchema")[2]


@pytest.mark.parametrize(
    "query", [queries.requested_compare, reports.linked_subcategory_compare]
)
def test_date_filter_is_pushed_down_to_measure_scan(
    spark, small_dir, capsys, monkeypatch, query
):
    plans = []
    original_checkpoint = type(spark.range(1)).checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", capture_plan_and_checkpoint)
    with setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        plans.append(get_physical_plan(query(spark, small_dir), capsys))
    (scan,) = [
        line
        for line in "\n".join(plans).splitlines()
        if "FileScan" in line and "netsales" in line
    ]
    assert "GreaterThanOrEqual(tanggal," in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "query",
    [queries.ytd_sweep, reports.week_to_date_compare, reports.moving_annual_total],
)
def test_date_range_query_uses_one_scan_and_no_join(spark, small_dir, capsys, query):
    plan = get_physical_plan(query(spark, small_dir), capsys)
    assert (
        plan.count("FileScan"),
        plan.count("Join"),
        plan.count("SinglePartition"),
    ) == (1, 0, 0)


def test_intermediate_data_uses_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert workspace.new_folder(spark, "test").startswith(shared_folder)
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cleanup_on_failure_removes_only_scratch_folder(spark):
    sibling_folder = Path(workspace.new_folder(spark, "test"))
    sibling_folder.mkdir()
    with pytest.raises(Stopped), workspace.scratch_folder(spark, "test") as scratch:
        scratch.create_text("file", "text")
        raise Stopped
    assert list(sibling_folder.parent.glob("tillbook-test-*")) == [sibling_folder]


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.tillbook.notSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_folder(spark)
