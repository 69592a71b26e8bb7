"""Helpers for building and inspecting test sales data. All stores, articles and amounts are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import SCHEMAS
from tillbook.operators.typed import parse_sales
from tillbook.schema import FIELDS, KEYS, MEASURES


def make_sale(day: str | date | None, amount: object = 1, **others) -> dict:
    """Build a raw sales row for store ``1`` with all six measures set to ``amount`` and a source file for its year."""
    return {
        "source_file": f"sales_article_{str(day)[2:4]}.csv",
        "landed_at": datetime.combine(date(2022, 1, 1), time()),
        "tanggal": day and str(day),
        **dict.fromkeys((*KEYS, "article_code", "article_desc"), "1"),
        **dict.fromkeys(MEASURES, None if amount is None else str(amount)),
        **others,
    }


def make_yoy_sales(
    current_amount: object, previous_amount: object, **others
) -> list[dict]:
    """Build sales rows for May 1 of 2020 and 2019, skipping any year whose amount is ``None``."""
    amounts = {"2020-05-01": current_amount, "2019-05-01": previous_amount}
    return [
        make_sale(day, amount, **others)
        for day, amount in amounts.items()
        if amount is not None
    ]


def archived(snapshot: str, amount: float | None = 1, **others) -> dict:
    """An archive row of store ``1`` in a snapshot such as ``mtd-2020-01-31``, with every measure ``amount``."""
    measures = {f"{name}{year}": amount for name in MEASURES for year in (20, 19)}
    return {
        "file_name": f"sales-{snapshot}.RDS",
        **dict.fromkeys(KEYS, "1"),
        **measures,
        **others,
    }


def raw_sales(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, "article_sales", rows)


def sales(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_sales(raw_sales(spark, rows))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    schema = SCHEMAS[name]
    spark_types = {
        pa.string(): "string",
        pa.int64(): "bigint",
        pa.float64(): "double",
        pa.date32(): "date",
    }
    ddl_schema = ", ".join(
        f"`{field.name}` {spark_types.get(field.type, 'timestamp_ntz')}"
        for field in schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema), ddl_schema)


def write_csv(
    path: Path, rows: Iterable[dict], columns: Sequence[str] = FIELDS
) -> None:
    """Write a sales CSV file with the given columns. Values must not require quoting."""
    lines = [columns, *([row.get(name) or "" for name in columns] for row in rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(",".join(line) + "\n" for line in lines), encoding="utf-8")


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``explain``."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
