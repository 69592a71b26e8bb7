"""Tests for data skew: a file, day or store-day holding a third of all rows is split across tasks."""

from collections.abc import Iterator
from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    lpad,
    md5,
    spark_partition_id,
    when,
)

from tests.comparing import assert_same_rows
from tests.conditions import setting
from tests.rows import get_physical_plan, make_sale
from tillbook.audits.files import audit_headers
from tillbook.functions.periods import Period
from tillbook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    aggregate_for_join,
    prepare_lookup,
    null_safe_join,
)
from tillbook.operators.resends import STORE_DAY_KEYS
from tillbook.operators.skew import gather
from tillbook.operators.typed import parse_sales
from tillbook.plans.corrections import CorrectedSalesTable
from tillbook.plans.daily import store_snapshots
from tillbook.schema import DATE_COLUMN, FIELDS
from tillbook.sources.csv_export import write_lines_as_files, write_sales_files
from tillbook.sources.sales_csv import read_sales_files
from tillbook.sources.stores import snapshot_store

ROW_COUNT = 24_000
HOT_FILE = "sales_article_2001.csv"


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    """Scale AQE partition sizes down to fit the test data, otherwise keeping Spark's default skew handling."""
    conf_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with ExitStack() as stack:
        for name, value in conf_overrides.items():
            stack.enter_context(setting(spark, name, value))
        yield


@pytest.fixture
def raw(spark) -> DataFrame:
    """Return skewed raw sales with every third row in one store on January 1 and the rest in later months."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    month = lpad(when(is_hot, 1).otherwise(row_id % 11 + 2).cast("string"), 2, "0")
    overrides = {
        "source_file": concat(lit("sales_article_20"), month, lit(".csv")),
        DATE_COLUMN: concat(lit("2020-"), month, lit("-01")),
        "store_code": when(is_hot, 0).otherwise(row_id % 500).cast("string"),
        "subcat": md5(row_id.cast("string")),
    }
    columns = {
        name: lit(value) for name, value in make_sale("2020-01-01").items()
    } | overrides
    return spark.range(ROW_COUNT, numPartitions=8).withColumns(columns).drop("id")


def test_gather_distributes_duplicate_hot_key_rows_and_colocates_other_keys(spark):
    df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id % 100) AS key"
    )
    with setting(
        spark, "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "false"
    ):
        repartitioned = (
            gather(df, ["key"], min_hot_rows=1)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    per_key = (
        repartitioned.group_by("key").aggregate([("task", "distinct")]).to_pylist()
    )
    partitions_by_key = {row["key"]: row["task_distinct"] for row in per_key}
    assert len(partitions_by_key.pop(None)) == 8
    assert {len(partition_ids) for partition_ids in partitions_by_key.values()} == {1}
    assert_same_rows(repartitioned.select(["key"]), df)


def test_key_with_ten_percent_of_rows_is_hot_with_many_partitions(spark):
    df = spark.range(ROW_COUNT, numPartitions=40).selectExpr(
        "if(id % 10 = 0, -1, id % 500) AS key"
    )
    repartitioned = (
        gather(df, ["key"], min_hot_rows=1)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert (
        max(
            repartitioned.group_by(["key", "task"])
            .aggregate([([], "count_all")])["count_all"]
            .to_pylist()
        )
        <= ROW_COUNT / 40
    )


def test_skew_join_is_used_when_other_side_is_aggregated(spark, raw, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = raw.join(
            aggregate_for_join(raw, ["store_code"], count("*")), "store_code"
        )
        assert joined_df.toArrow().num_rows == ROW_COUNT
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df, capsys)


def test_hot_sales_file_is_split_into_part_files(spark, raw, folder):
    write_sales_files(raw, folder)
    assert len(list(Path(folder, f"source_file={HOT_FILE}").glob("*.csv"))) >= 4
    assert read_sales_files(spark, folder, [2020]).count() == ROW_COUNT


def test_long_csv_is_split_into_part_files_with_headers(spark, folder):
    line_text = when(col("id") == 0, "qty").otherwise(col("id").cast("string"))
    lines_df = (
        spark.range(1000)
        .select(lit(HOT_FILE), "id", line_text)
        .toDF("file_name", "line_no", "line_text")
    )
    write_lines_as_files(lines_df, folder, lines_per_part=250)
    df = read_sales_files(spark, folder, [2020])
    assert len(df.inputFiles()) == 4
    assert sorted(int(row.qty) for row in df.collect()) == list(range(1, 1000))


def test_hot_day_is_split_into_part_files(spark, raw, folder):
    sales_table = CorrectedSalesTable(spark, folder)
    sales_table.load(raw)
    assert (
        sum("sale_day=2020-01-01" in file for file in sales_table.read().inputFiles())
        >= 4
    )
    assert sales_table.read().select(*FIELDS).distinct().count() == ROW_COUNT


def test_large_snapshot_is_split_into_part_files(spark, raw, folder):
    store = snapshot_store(spark, folder)
    day = date(2020, 1, 1)
    store_snapshots(parse_sales(raw), store, Period(day, day))
    snapshot_df = store.read([("ytd", day)])
    assert len(snapshot_df.inputFiles()) >= 4
    assert snapshot_df.count() == ROW_COUNT // 3


@pytest.mark.parametrize(
    "how, rows", [("left", ROW_COUNT), ("left_semi", ROW_COUNT), ("left_anti", 0)]
)
def test_skew_join_is_used_when_lookup_exceeds_broadcast_limit(
    spark, raw, capsys, how, rows
):
    with setting(spark, BROADCAST_LIMIT_SETTING, "0"):
        joined_df = null_safe_join(
            raw,
            prepare_lookup(raw.groupBy(*STORE_DAY_KEYS).count()),
            STORE_DAY_KEYS,
            how,
        )
    assert joined_df.toArrow().num_rows == rows
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df, capsys)


def test_header_audit_uses_skew_join_when_headers_exceed_broadcast_limit(
    spark, raw, capsys
):
    lines_df = raw.selectExpr(
        "source_file AS file_name", "xxhash64(subcat) AS line_no", "subcat AS line_text"
    )
    with setting(spark, BROADCAST_LIMIT_SETTING, "0"):
        audit_df = audit_headers(lines_df)
    assert sum(row.data_lines + 1 for row in audit_df.collect()) == ROW_COUNT
    assert "SortMergeJoin(skew=true)" in get_physical_plan(audit_df, capsys)
