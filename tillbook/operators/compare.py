"""Year-over-year comparison for one pair of date windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, array, col, expr, inline, lit, struct

from tillbook.functions.amounts import sum_columns
from tillbook.functions.periods import Comparison, Period, in_any_period
from tillbook.operators.joins import null_safe_join
from tillbook.schema import DATE_COLUMN, KEYS, MEASURES, SIDES, paired_column_names


def select_period_sales(
    sales: DataFrame, period: Period, columns: Sequence[str] = (*KEYS, *MEASURES)
) -> DataFrame:
    """Filter sales to a period and select the given columns."""
    return sales.filter(period.holds(col(DATE_COLUMN))).select(*columns)


def aggregate_period(
    sales: DataFrame,
    period: Period,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum the measures per group for one period."""
    return (
        select_period_sales(sales, period, (*keys, *measures))
        .groupBy(*keys)
        .agg(*sum_columns(measures))
    )


def with_side_suffix(
    totals: DataFrame, side: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Suffix the measure columns with their comparison side, ``cur`` or ``prev``."""
    return totals.withColumnsRenamed(
        {measure: f"{measure}_{side}" for measure in measures}
    )


def side_sums(windows: Comparison, measures: Sequence[str]) -> list[Column]:
    """Build the ``<measure>_cur`` and ``<measure>_prev`` sum expressions."""
    return [
        total
        for name in measures
        for total in _build_side_aggregates(windows, f"sum(`{name}`)", name)
    ]


def side_row_counts(windows: Comparison) -> list[Column]:
    """Build the ``rows_cur`` and ``rows_prev`` counts, which distinguish a missing group from an all-null one."""
    return _build_side_aggregates(windows, "count(*)", "rows")


def _build_side_aggregates(
    windows: Comparison, agg_sql: str, name: str
) -> list[Column]:
    # FILTER skips the other side's aggregation buffers; adding a null would still rewrite them.
    return [
        expr(
            f"{agg_sql} FILTER (WHERE {DATE_COLUMN} BETWEEN '{period.first}' AND '{period.last}') AS `{name}_{side}`"
        )
        for side, period in windows.sides().items()
    ]


def compare(
    sales: DataFrame,
    windows: Comparison,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return current and previous totals, then ``extra`` aggregates, for each group with sales in either window.

    A group missing from one window gets nulls for that side, not zeros. Requires one scan and one
    shuffle of partial sums, with no join.
    """
    return (
        sales.filter(in_any_period(col(DATE_COLUMN), windows))
        .groupBy(*keys)
        .agg(*side_sums(windows, measures), *extra)
    )


def compare_totals(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Build the ``compare`` result by joining two years aggregated separately, e.g. by different systems."""
    joined = null_safe_join(
        with_side_suffix(current, "cur", measures),
        with_side_suffix(previous, "prev", measures),
        keys,
        "full",
    )
    return joined.select(*keys, *paired_column_names(measures))


def split_by_side(columns: Sequence[str]) -> list[Column]:
    """Split each column into ``_cur`` and ``_prev`` columns based on the row's ``side``."""
    return [
        expr(f"if(side = '{side}', `{name}`, NULL) AS `{name}_{side}`")
        for name in columns
        for side in SIDES
    ]


def align_months(
    monthly_df: DataFrame,
    period: Period,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Emit each monthly row as ``_cur`` for its own ``month`` and as ``_prev`` for the same month a year later."""
    side_months = array(
        struct(lit("cur").alias("side"), col("month")),
        struct(lit("prev").alias("side"), add_months("month", 12).alias("month")),
    )
    aligned = monthly_df.select(*keys, *value_cols, inline(side_months)).filter(
        period.holds(col("month"))
    )
    return aligned.select(*keys, "month", *split_by_side(value_cols))
