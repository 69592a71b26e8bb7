"""Tests that the published directory contains only current rows, at stable paths."""

from datetime import date
from pathlib import Path

import pytest

from tests.conditions import Stopped
from tests.rows import make_sale, sales, values
from tillbook.functions.periods import Period
from tillbook.plans import daily, monthly
from tillbook.plans.mirror import publish_store
from tillbook.sources.folder import Folder, escape_glob
from tillbook.sources.stores import snapshot_store

FIRST, SECOND = date(2020, 3, 1), date(2020, 3, 2)


@pytest.fixture
def published(spark, folder, tmp_path) -> Path:
    daily.store_snapshots(
        sales(spark, [make_sale(FIRST, 1)]),
        snapshot_store(spark, folder),
        Period(FIRST, SECOND),
    )
    monthly.run_month_close(spark, folder, FIRST, SECOND)
    assert len(publish_store(spark, folder, str(tmp_path / "for [all]"))) == 5
    return tmp_path / "for [all]"


def found(spark, publish_dir: Path) -> list[tuple]:
    return values(
        spark.read.parquet(escape_glob(f"{publish_dir}/snapshots")),
        "kind",
        "as_of",
        "qty_cur",
    )


def test_publish_syncs_only_changed_emptied_and_dropped_partitions(
    spark, folder, published
):
    unchanged_files = set(published.glob("snapshots/kind=ytd/as_of=2020-03-01/*"))
    store = snapshot_store(spark, folder)
    daily.store_snapshots(
        sales(spark, [make_sale("2020-02-01", 2)]), store, Period(SECOND, SECOND)
    )
    store.drop([("mtd", FIRST)])
    assert [len(publish_store(spark, folder, str(published))) for _ in range(2)] == [
        3,
        0,
    ]
    assert found(spark, published) == [("ytd", FIRST, 1), ("ytd", SECOND, 2)]
    emptied_df = spark.read.parquet(
        escape_glob(f"{published}/snapshots/kind=mtd/as_of=2020-03-02")
    )
    assert values(emptied_df, "qty_cur") == []
    assert (
        set(published.glob("snapshots/kind=ytd/as_of=2020-03-01/*")) == unchanged_files
    )
    assert len(list(published.parent.glob("*.aside/*/snapshots/replaced/*/*"))) == 3


def test_publish_interrupted_between_renames_completes_on_rerun(
    spark, folder, published, monkeypatch
):
    daily.store_snapshots(
        sales(spark, [make_sale(FIRST, 2)]),
        snapshot_store(spark, folder),
        Period(SECOND, SECOND),
    )
    original_rename = Folder.rename

    def fail_on_staged_rename(self, name: str, new_name: str) -> None:
        if "/new/kind=ytd" in name:
            raise Stopped
        original_rename(self, name, new_name)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Folder, "rename", fail_on_staged_rename)
        publish_store(spark, folder, str(published))
    assert publish_store(spark, folder, str(published)) == [
        "snapshots/kind=ytd/as_of=2020-03-02"
    ]
    assert found(spark, published) == [
        ("mtd", FIRST, 1),
        ("mtd", SECOND, 2),
        ("ytd", FIRST, 1),
        ("ytd", SECOND, 2),
    ]
