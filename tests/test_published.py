"""Test that published tables commit atomically, apply each batch once and delete only the current run's files."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException

from tests.conditions import Stopped, fail_before_nth_commit
from tests.rows import values
from tillbook.sources.folder import escape_glob
from tillbook.sources.published import PublishedTable

SCHEMA = "part string, n int"


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: PublishedTable(
        spark, str(tmp_path / "odd [name] {x}"), SCHEMA, ["part"]
    )


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


def content(table: PublishedTable) -> list[tuple]:
    return values(table.read(), "part", "n")


def test_new_table_is_empty_with_declared_schema(reopen):
    assert (reopen().read().dtypes, content(reopen())) == (
        [("part", "string"), ("n", "int")],
        [],
    )


def test_replace_overwrites_or_truncates_only_target_partitions(reopen, rows):
    reopen().replace(rows(("a", 1), ("b", 2), ("c", 3)))
    files_before = reopen().read([("c",)]).inputFiles()
    reopen().replace(rows(("a", 4)), [("b",)])
    assert content(reopen()) == [("a", 4), ("c", 3)]
    assert reopen().partitions() == [("a",), ("b",), ("c",)]
    assert reopen().read([("c",)]).inputFiles() == files_before


def test_failed_write_leaves_table_unchanged(reopen, rows):
    reopen().replace(rows(("a", 1)))
    with pytest.raises(PySparkException, match="broken"):
        reopen().replace(
            rows(("a", 2), ("b", 3)).selectExpr(
                "part", "if(n = 3, raise_error('broken'), n) AS n"
            )
        )
    assert (content(reopen()), reopen().partitions()) == ([("a", 1)], [("a",)])


def test_append_is_idempotent_per_batch_id(reopen, rows):
    for batch_id in (0, 1, 1, 0):
        reopen().append(rows(("a", batch_id)), batch_id)
    assert content(reopen()) == [("a", 0), ("a", 1)]


def test_appending_yields_staged_rows_before_commit(reopen, rows):
    reopen().append(rows(("a", 1)), 0)
    with pytest.raises(Stopped), reopen().appending(rows(("a", 2)), 1):
        raise Stopped
    with reopen().appending(rows(("a", 3)), 1) as staged_df:
        assert (values(staged_df, "part", "n"), content(reopen())) == (
            [("a", 3)],
            [("a", 1)],
        )
    with reopen().appending(rows(("a", 4)), 1) as staged_df:
        assert staged_df.isEmpty()
    assert content(reopen()) == [("a", 1), ("a", 3)]


def test_concurrent_writer_fails_to_prevent_lost_update(reopen, rows):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("a", 2)))
    assert content(reopen()) == [("a", 1)]


def test_compaction_merges_only_partitions_exceeding_max_pieces(reopen, rows):
    table = reopen()
    for batch_id in range(3):
        table.append(rows(("a", 1), (f"b{batch_id}", 1), (f"b{batch_id}", 1)), batch_id)
    table.compact(
        lambda df: df.groupBy("part").sum("n").toDF("part", "n"), max_pieces=2
    )
    assert content(reopen())[:3] == [("a", 3), ("b0", 1), ("b0", 1)]
    assert reopen().last_batch == 2


def test_cleanup_deletes_only_folders_written_by_current_run(reopen, rows):
    reopen().replace(rows(("a", 1)))
    table = reopen()
    table.replace(rows(("a", 2)))
    (previous_run_folder,) = table.unused_folders()
    table.replace(rows(("a", 3)))
    table.remove_own_unused()
    assert table.unused_folders() == [previous_run_folder]
    assert Path(previous_run_folder.removeprefix("file:")).is_dir()
    assert content(table) == [("a", 3)]


def test_cleanup_removes_old_versions_and_stale_writer_still_fails(
    reopen, rows, tmp_path
):
    stale_writer, table = reopen(), reopen()
    for n in range(3):
        table.replace(rows(("a", n)))
    table.remove_own_unused()
    assert [
        len(list(tmp_path.glob(pattern)))
        for pattern in ("*/data/*", "*/published/*.json")
    ] == [1, 1]
    with pytest.raises(FileExistsError):
        stale_writer.append(rows(("a", 9)))
    assert content(reopen()) == [("a", 2)]


def test_replacing_partition_clears_its_note(reopen, rows):
    reopen().replace(
        rows(("a", 1), ("b", 2)),
        [("c",)],
        notes={(part,): f"of {part}" for part in "abc"},
    )
    reopen().replace(rows(("a", 3)), [("c",)])
    assert [reopen().note((part,)) for part in "abc"] == [None, "of b", None]


def test_retired_folders_span_all_runs_and_exclude_uncommitted_writes(
    reopen, rows, monkeypatch
):
    reopen().replace(rows(("a", 1), ("b", 2), ("c", 3)))
    reopen().replace(rows(("a", 4)))
    reopen().drop([("b",)])
    fail_before_nth_commit(monkeypatch, 1)
    with pytest.raises(Stopped):
        reopen().replace(rows(("c", 5)))
    assert [Path(folder).name for folder in reopen().retired_folders()] == [
        "part=a",
        "part=b",
    ]
    assert len(reopen().unused_folders()) == 3


def test_compaction_skips_large_files(spark, reopen, rows):
    table = reopen()
    table.append(spark.range(50_000).selectExpr("'a' AS part", "hash(id) AS n"))
    large_files = set(table.read().inputFiles())
    for n in range(3):
        table.append(rows(("a", n)))
    table.compact(max_pieces=3)
    assert len(set(table.read().inputFiles()) - large_files) == 1 and large_files < set(
        table.read().inputFiles()
    )
    assert table.read().count() == 50_003


def test_small_files_are_merged_to_approximate_target_size(spark, reopen):
    table = reopen()
    table.append(
        spark.range(100_000, numPartitions=20).selectExpr(
            "'a' AS part", "hash(id) AS n"
        ),
        shuffle=False,
    )
    table.merge_small_files(target_bytes=110_000)
    files_df = table.spark.read.format("binaryFile").load(
        list(map(escape_glob, map(unquote, table.read().inputFiles())))
    )
    assert [80_000 < size < 110_000 for (size,) in values(files_df, "length")] == [
        True
    ] * 4
    assert table.read().count() == 100_000


def test_mismatched_partition_columns_are_rejected(spark, folder, rows):
    PublishedTable(spark, folder, SCHEMA, ["part"]).append(rows(("a", 1)))
    with pytest.raises(ValueError, match="not divided by"):
        PublishedTable(spark, folder, SCHEMA, ["n"])
