"""Operations on spans: rows that are valid from ``from_day`` through ``to_day``, inclusive.

A total that is constant for a month takes one span instead of thirty daily rows. Totals are therefore cast,
shuffled and filtered as spans, and exploded into daily rows last.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    make_date,
    pmod,
    sequence,
    struct,
    year,
)

from tillbook.functions.dates import explode_days
from tillbook.functions.periods import date_literal


def compute_running_balances(
    deltas: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Accumulate each group's overlapping deltas into non-overlapping spans of running totals.

    Overlapping deltas within a group must have the same ``to_day``.
    """
    ordered_window = Window.partitionBy(*keys, "to_day").orderBy("from_day")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # When deltas share a start date, only the last gets a non-empty span, and its running total includes them all.
    span_end = coalesce(date_sub(lead("from_day").over(ordered_window), 1), "to_day")
    balances = {name: F.sum(name).over(cumulative_window) for name in measures}
    return deltas.withColumns({"to_day": span_end, **balances}).filter(
        "from_day <= to_day"
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day, replacing its bounds with an ``as_of`` column."""
    as_of = explode_days(col("from_day"), col("to_day")).alias("as_of")
    return spans.select(
        [
            as_of if name == "from_day" else name
            for name in spans.columns
            if name != "to_day"
        ]
    )


def cut_into_blocks(spans: DataFrame, origin: date, length: int) -> DataFrame:
    """Split spans into blocks of ``length`` days aligned to ``origin``, adding each block's start date as ``block``."""
    first_block = date_sub(
        "from_day", pmod(datediff("from_day", date_literal(origin)), length)
    )
    blocks = sequence(first_block, "to_day", expr(f"INTERVAL {length} DAYS"))
    return clip_spans(
        spans.withColumn("block", explode(blocks)),
        col("block"),
        date_add("block", length - 1),
    )


def cut_around_leap_day(spans: DataFrame) -> DataFrame:
    """Split each span so that February 29 of its start year becomes a separate span."""
    february_28, march_1 = (
        make_date(year("from_day"), lit(m), lit(d)) for m, d in ((2, 28), (3, 1))
    )
    intervals = [
        (col("from_day"), february_28),
        (february_28 + 1, march_1 - 1),
        (march_1, col("to_day")),
    ]
    bounds = array(
        *[struct(start.alias("first"), end.alias("last")) for start, end in intervals]
    )
    return clip_spans(
        spans.select("*", inline(bounds)), col("first"), col("last")
    ).drop("first", "last")


def clip_spans(spans: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip spans to the inclusive range from ``start`` to ``end``, dropping any that fall outside it."""
    clipped_bounds = {
        "from_day": greatest("from_day", start),
        "to_day": least("to_day", end),
    }
    return spans.withColumns(clipped_bounds).filter("from_day <= to_day")
