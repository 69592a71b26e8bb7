"""Period-to-date requests with the columns ``request_id, store_code, kind, from_date, to_date``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, coalesce, col, explode, when

from tillbook.functions import dates
from tillbook.functions.amounts import sum_columns
from tillbook.functions.file_names import snapshot_name
from tillbook.functions.periods import SNAPSHOT_KINDS, Period
from tillbook.operators.joins import prepare_lookup, null_safe_join
from tillbook.operators.spans import explode_spans, clip_spans
from tillbook.operators.sweep import compute_comparison_spans
from tillbook.schema import DATE_COLUMN, HEADLINE_MEASURES, paired_column_names

# Earliest as-of date for which the day before the prior-year window is still a valid Python date.
_EARLIEST_AS_OF = date(3, 1, 1)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a supported kind and a non-empty date range."""
    return requests.filter(
        col("kind").isin(*SNAPSHOT_KINDS) & (col("from_date") <= col("to_date"))
    )


def explode_request_days(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per ``as_of`` date."""
    return filter_valid_requests(requests).withColumn(
        "as_of", dates.explode_days(col("from_date"), col("to_date"))
    )


def get_requested_period(requests: DataFrame) -> Period:
    """Return the shortest period that covers every requested date."""
    bounds = (
        filter_valid_requests(requests)
        .agg(F.min("from_date"), F.max("to_date"))
        .first()
    )
    return Period(*(max(day or _EARLIEST_AS_OF, _EARLIEST_AS_OF) for day in bounds))


def explode_request_months(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per calendar month it overlaps."""
    months = dates.explode_months(col("from_date"), col("to_date"))
    labels = {
        "month": dates.month_label("month_start"),
        "month_name": dates.month_name("month_start"),
    }
    return (
        filter_valid_requests(requests)
        .select("request_id", months.alias("month_start"))
        .withColumns(labels)
    )


def build_request_windows(requests: DataFrame, leap_rule: str = "empty") -> DataFrame:
    """Return the current and prior-year window bounds, labels and snapshot name for each requested date."""
    as_of, kind = col("as_of"), col("kind")
    start = _window_start(as_of)
    return explode_request_days(requests).select(
        "request_id",
        "as_of",
        start.alias("cur_from"),
        dates.same_day_last_year(start, "clamp").alias("prev_from"),
        dates.same_day_last_year(as_of, leap_rule).alias("prev_to"),
        dates.two_digit_year(as_of).alias("cur_yy"),
        dates.two_digit_year(as_of, years_back=1).alias("prev_yy"),
        dates.month_label(as_of).alias("month"),
        dates.month_name(as_of).alias("month_name"),
        snapshot_name(kind, as_of).alias("snapshot_name"),
    )


def compute_request_totals(
    requests: DataFrame,
    sales: DataFrame,
    measures: Sequence[str] = HEADLINE_MEASURES,
    leap_rule: str = "empty",
) -> DataFrame:
    """Compute the store's period-to-date totals for each requested date, with nulls where it has no sales.

    Each total is computed once and shared across requests, and requests are never joined to sales rows.
    Running totals are computed only over the months each store needs, and only for the requested dates.
    """
    join_keys = ("store_code", "kind", "as_of")
    daily_totals = (
        sales.groupBy("store_code", DATE_COLUMN)
        .agg(*sum_columns(measures))
        .withColumn("month", dates.month_start(DATE_COLUMN))
    )
    required_totals = null_safe_join(
        daily_totals,
        prepare_lookup(_get_required_months(requests)),
        ("store_code", "month"),
        "left_semi",
    )
    spans = compute_comparison_spans(
        required_totals,
        get_requested_period(requests),
        SNAPSHOT_KINDS,
        ("store_code",),
        measures,
        leap_rule,
    )

    grouped_requests = filter_valid_requests(requests).groupBy("store_code", "kind")
    date_bounds = prepare_lookup(
        grouped_requests.agg(
            F.min("from_date").alias("first"), F.max("to_date").alias("last")
        )
    )
    to_date_totals = explode_spans(
        clip_spans(
            null_safe_join(spans, date_bounds, ("store_code", "kind")),
            col("first"),
            col("last"),
        )
    )
    request_days = explode_request_days(requests)
    totals_lookup = prepare_lookup(
        null_safe_join(
            to_date_totals,
            request_days.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    )
    return null_safe_join(request_days, totals_lookup, join_keys, "left").select(
        "request_id", "as_of", *paired_column_names(measures)
    )


def _window_start(as_of: Column) -> Column:
    return coalesce(
        *[
            when(col("kind") == kind, dates.period_start(as_of, kind))
            for kind in SNAPSHOT_KINDS
        ]
    )


def _get_required_months(requests: DataFrame) -> DataFrame:
    """Return one row per store and current or prior-year ``month`` that its request windows overlap."""
    window_start = _window_start(col("from_date"))
    months = filter_valid_requests(requests).select(
        "store_code", dates.explode_months(window_start, col("to_date")).alias("month")
    )
    return months.withColumn(
        "month", explode(array("month", add_months("month", -12)))
    ).distinct()
