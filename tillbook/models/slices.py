"""Attribute the chain's year-over-year change to the few slices that deviate most from the rest.

A slice filters on any combination of store, code at one merchandise level and system. Its *relative change* is
its change divided by its size (the absolute net sales of both years), so it also covers new and discontinued goods.
Each greedy step selects the slice that explains the most size-weighted variance in relative change and excludes
its sales from later steps. The slices are therefore disjoint and, with the remainder, sum to the chain total.
"""

from decimal import Decimal
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    element_at,
    grouping,
    lit,
    try_divide,
    when,
)

from tillbook.functions.amounts import zero_if_null, ratio, sum_columns
from tillbook.functions.periods import Comparison
from tillbook.operators.compare import compare
from tillbook.schema import CODES, MERCHANDISE_PATH, paired_column_names
from tillbook.workspace import materialize

Slice = dict[str, str | None]

# Group merchandise codes without their parents, so a reparented category is not treated as new or discontinued.
_GROUPING_SETS = [
    [code for code in codes if code]
    for codes in product(
        (None, "store_code"), (None, *MERCHANDISE_PATH), (None, "system")
    )
    if any(codes)
]


def explaining_slices(
    sales: DataFrame, windows: Comparison, count: int = 5
) -> DataFrame:
    """Up to ``count`` slices in the order in which they were found, and then the rest of the chain.

    ``excess_change`` is what a slice gained or lost beyond growing like the chain.
    """
    sales_cols = paired_column_names(["netsales"])
    totals = materialize(
        compare(sales, windows, CODES, ["netsales"])
        .withColumns({name: zero_if_null(name) for name in sales_cols})
        .selectExpr(
            "*",
            "netsales_cur - netsales_prev AS change",
            "abs(netsales_cur) + abs(netsales_prev) AS size",
        )
    )
    chain_totals = totals.agg(*sum_columns(["netsales_prev", "change", "size"])).first()
    selected: list[Slice] = []
    remaining = totals
    change = chain_totals["change"]
    size = chain_totals["size"]
    while (
        size
        and len(selected) < count
        and (best := _find_best_slice(remaining, change, size))
    ):
        selected.append({code: best[code] for code in CODES if best[f"fixes_{code}"]})
        remaining = remaining.filter(~_matches(selected[-1]))
        change = change - best["change"]
        size = size - best["size"]

    slice_rank = coalesce(
        *[
            when(_matches(chosen), n)
            for n, chosen in enumerate([*selected, {}], start=1)
        ]
    )
    labels = lit([*map(_label, selected), "rest of the chain"])
    chain_growth = ratio(
        lit(chain_totals["change"]), lit(chain_totals["netsales_prev"])
    )
    return (
        totals.groupBy(slice_rank.alias("place"))
        .agg(*sum_columns([*sales_cols, "change"]))
        .select(
            "place",
            element_at(labels, col("place")).alias("slice"),
            *sales_cols,
            col("change").alias("netsales_change"),
            ratio(col("change"), col("netsales_prev")).alias("growth"),
            try_divide(col("change").cast("double"), lit(chain_totals["change"])).alias(
                "share_of_change"
            ),
            (col("change") - col("netsales_prev") * chain_growth).alias(
                "excess_change"
            ),
        )
    )


def _find_best_slice(
    totals: DataFrame, total_change: Decimal, total_size: Decimal
) -> Row | None:
    """Score every slice against the remainder in one aggregation and return the best; ties go to the broader slice."""
    change, size = col("change"), col("size")
    other_size = lit(total_size) - size
    relative_change_diff = ratio(change, size) - ratio(
        lit(total_change) - change, other_size
    )
    variance_score = (
        relative_change_diff**2 * size.cast("double") * other_size.cast("double")
    )
    grouping_flags = {f"fixes_{code}": 1 - grouping(code) for code in CODES}
    return (
        totals.groupingSets(_GROUPING_SETS, *CODES)
        .agg(
            *sum_columns(["change", "size"]),
            *[flag.alias(name) for name, flag in grouping_flags.items()],
        )
        .withColumn("explained", variance_score)
        .filter("explained > 0")
        .orderBy(
            desc("explained"),
            sum(map(col, grouping_flags)),
            *map(desc, grouping_flags),
            *CODES,
        )
        .first()
    )


def _matches(chosen: Slice) -> Column:
    return reduce(
        and_, (col(code).eqNullSafe(value) for code, value in chosen.items()), lit(True)
    )


def _label(chosen: Slice) -> str:
    return " and ".join(
        f"{code} is null" if value is None else f"{code} = {value!r}"
        for code, value in chosen.items()
    )
