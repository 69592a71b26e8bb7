"""Year-over-year performance reports at store and chain level."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    expr,
    greatest,
    grouping,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.amounts import zero_if_null, ratio, sum_where, sum_columns
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.periods import Comparison, in_any_period, to_date
from tillbook.operators.compare import align_months, compare, side_sums
from tillbook.operators.joins import prepare_lookup, null_safe_join
from tillbook.operators.ordering import with_rank
from tillbook.schema import (
    DATE_COLUMN,
    MEASURES,
    MERCHANDISE_PATH,
    SIDES,
    paired_column_names,
)
from tillbook.workspace import materialize


def build_scorecard(
    sales: DataFrame, as_of: date, kinds: Sequence[str] = ("day", "mtd", "ytd")
) -> DataFrame:
    """Compute net sales, growth, both years' margins and growth rank per window kind and store."""
    sale_date = col(DATE_COLUMN)
    windows_by_kind = {kind: to_date(kind, as_of) for kind in kinds}
    kind_aggregates = [
        struct(
            lit(kind).alias("kind"),
            F.max(in_any_period(sale_date, windows)).alias("traded"),
            *side_sums(windows, ("netsales", "profit")),
        )
        for kind, windows in windows_by_kind.items()
    ]
    current = col("netsales_cur")
    previous = col("netsales_prev")
    metrics = (
        sales.filter(
            in_any_period(
                sale_date,
                [period for windows in windows_by_kind.values() for period in windows],
            )
        )
        .groupBy("store_code")
        .agg(array(*kind_aggregates).alias("kinds"))
        .select("store_code", inline("kinds"))
        .filter("traded")
        .select(
            "kind",
            "store_code",
            current,
            previous,
            ratio(current - previous, previous).alias("growth"),
            *[
                ratio(col(f"profit_{side}"), col(f"netsales_{side}")).alias(
                    f"margin_{side}"
                )
                for side in SIDES
            ],
        )
    )
    ranked = with_rank(metrics, ["kind"], ["growth"], "growth_rank", descending=True)
    return ranked.withColumn(
        "growth_rank", when(col("growth").isNotNull(), col("growth_rank").cast("int"))
    )


def compute_like_for_like_growth(
    sales: DataFrame, months: Comparison, min_day_ratio: Decimal = Decimal("0.8")
) -> DataFrame:
    """Compute monthly growth per directorate over stores with a similar number of trading days in both years."""
    day_bit = expr(f"shiftleft(1L, day({DATE_COLUMN}))")
    monthly_totals = materialize(
        sales.filter(in_any_period(col(DATE_COLUMN), months))
        .groupBy(
            "store_code", "directorate_code", month_start(DATE_COLUMN).alias("month")
        )
        .agg(*sum_columns(["netsales"]), bit_or(day_bit).alias("days"))
    )
    aligned = align_months(
        monthly_totals,
        months.cur,
        ("store_code", "directorate_code"),
        ("netsales", "days"),
    )
    trading_days = [zero_if_null(bit_count(bit_or(f"days_{side}"))) for side in SIDES]
    store_flags = aligned.groupBy("store_code", "month").agg(
        (least(*trading_days) >= greatest(*trading_days) * min_day_ratio).alias(
            "comparable"
        )
    )
    current = col("comparable_cur")
    previous = col("comparable_prev")
    return (
        aligned.join(store_flags, ["store_code", "month"], "left")
        .groupBy("month", "directorate_code")
        .agg(
            *[
                zero_if_null(F.sum(f"netsales_{side}")).alias(f"all_{side}")
                for side in SIDES
            ],
            *[
                zero_if_null(sum_where(col("comparable"), f"netsales_{side}")).alias(
                    f"comparable_{side}"
                )
                for side in SIDES
            ],
        )
        .withColumns(
            {
                "month": month_label("month"),
                "growth": ratio(current - previous, previous),
            }
        )
    )


def subtotals(sales: DataFrame, windows: Comparison) -> DataFrame:
    """Roll up the comparison to every ``depth`` of the merchandise hierarchy, per store and for the chain.

    Sales are pre-aggregated, so only the leaf totals are expanded into the ten grouping sets.
    """
    keys = ("store_code", *MERCHANDISE_PATH)
    path_prefixes = [
        list(MERCHANDISE_PATH[:depth]) for depth in range(len(MERCHANDISE_PATH) + 1)
    ]
    scope = when(grouping("store_code") == 1, "chain").otherwise("store")
    depth = sum(1 - grouping(level) for level in MERCHANDISE_PATH)
    return (
        compare(sales, windows, keys)
        .groupingSets(
            [*path_prefixes, *(["store_code", *prefix] for prefix in path_prefixes)],
            *keys,
        )
        .agg(
            scope.alias("scope"),
            depth.alias("depth"),
            *sum_columns(paired_column_names(MEASURES)),
        )
        .select("scope", "depth", *keys, *paired_column_names(MEASURES))
    )


def division_shares(sales: DataFrame, windows: Comparison) -> DataFrame:
    """Compute each division's share of store and chain net sales in both years."""
    netsales_columns = paired_column_names(["netsales"])
    comparison = compare(sales, windows, ("store_code", "div"), ["netsales"])
    totals = materialize(
        comparison.withColumns({name: zero_if_null(name) for name in netsales_columns})
    )
    store_totals = totals.groupBy("store_code").agg(
        *[F.sum(f"netsales_{side}").alias(f"store_{side}") for side in SIDES]
    )
    chain_shares = (
        totals.groupBy("div")
        .agg(*sum_columns(netsales_columns))
        .select(
            "div",
            *[
                ratio(col(name), totals.agg(F.sum(name)).scalar())
                for name in netsales_columns
            ],
        )
        .toDF("div", *paired_column_names(["chain_share"]))
    )
    return null_safe_join(
        null_safe_join(totals, store_totals, ["store_code"]),
        prepare_lookup(chain_shares),
        ["div"],
    ).select(
        *totals.columns,
        *[
            ratio(col(f"netsales_{side}"), col(f"store_{side}")).alias(f"share_{side}")
            for side in SIDES
        ],
        *paired_column_names(["chain_share"]),
    )
