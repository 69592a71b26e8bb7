"""Helpers for temporarily overriding Spark configuration and injecting job failures."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillbook.sources.published import PublishedTable


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_nth_commit(monkeypatch, n: int) -> None:
    """Raise ``Stopped`` just before the job commits its ``n``-th write."""
    original_publish = PublishedTable._publish
    call_counter = iter(range(1, 1000))

    def publish_or_fail(self, *args):
        if next(call_counter) == n:
            raise Stopped
        original_publish(self, *args)

    monkeypatch.setattr(PublishedTable, "_publish", publish_or_fail)
