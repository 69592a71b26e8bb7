"""Detect merchandise codes with multiple parents, whose totals would be split across the hierarchy."""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lead, lit, struct

from tillbook.schema import DATE_COLUMN, MERCHANDISE_PATH

_LEVELS = (*MERCHANDISE_PATH, "article_code")


def find_parent_conflicts(sales: DataFrame) -> DataFrame:
    """Return the row count and date range for each parent of a code with multiple parents.

    ``overlapping`` distinguishes concurrent parent assignments from a clean reassignment.
    """
    span_aggregates = [
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    df = sales.withColumns(
        {
            "row_count": lit(1),
            "first_date": col(DATE_COLUMN),
            "last_date": col(DATE_COLUMN),
        }
    )
    edge_structs = [
        struct(
            lit(child).alias("child_level"),
            col(child).alias("child_code"),
            col(parent).alias("parent_code"),
        )
        for parent, child in pairwise(_LEVELS)
    ]
    edges = (
        df.groupBy(*_LEVELS)
        .agg(*span_aggregates)
        .select("*", inline(array(*edge_structs)))
        .dropna(subset=["child_code", "parent_code"])
        .groupBy("child_level", "child_code", "parent_code")
        .agg(*span_aggregates)
    )
    # With spans sorted by start date, a span overlaps another if an earlier one has not ended or the
    # next one starts within it. This avoids comparing all pairs.
    child_window = Window.partitionBy("child_level", "child_code").orderBy(
        "first_date", "parent_code"
    )
    neighbour_bounds = {
        "earlier_end": F.max("last_date").over(
            child_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next_start": lead("first_date").over(child_window),
    }
    is_overlapping = expr(
        "(earlier_end >= first_date OR next_start <= last_date) IS TRUE"
    )
    return (
        edges.withColumns(neighbour_bounds)
        .dropna(how="all", subset=list(neighbour_bounds))
        .select(*edges.columns, is_overlapping.alias("overlapping"))
    )
