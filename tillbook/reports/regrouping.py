"""Comparisons that account for changed descriptions and reclassified articles."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    struct,
    unix_date,
    when,
)

from tillbook.functions.amounts import zero_if_null, sum_where, sum_columns
from tillbook.functions.periods import Comparison, date_literal, in_any_period
from tillbook.functions.text import deterministic_max_by
from tillbook.operators.compare import compare, side_row_counts, side_sums
from tillbook.operators.components import find_connected_components
from tillbook.operators.joins import aggregate_for_join, prepare_lookup, null_safe_join
from tillbook.operators.labels import with_latest_descriptions
from tillbook.schema import (
    CODES,
    DATE_COLUMN,
    HEADLINE_MEASURES,
    KEYS,
    MEASURES,
    MERCHANDISE_PATH,
    paired_column_names,
)
from tillbook.workspace import materialize


def explain_one_sided(sales: DataFrame, windows: Comparison) -> DataFrame:
    """Return the groups with sales in only one window, classified by ``cause``.

    ``relabelled``: the same codes appear in the other window with different descriptions. ``store``: the
    store has no sales in the other window. ``assortment``: the store has sales there, but not for these codes.
    """
    groups = materialize(
        compare(sales, windows, KEYS, ["netsales"], side_row_counts(windows))
    )
    in_both_windows = expr("sum(rows_cur) > 0 AND sum(rows_prev) > 0")
    code_flags = aggregate_for_join(
        groups, CODES, in_both_windows.alias("codes_in_both")
    )
    store_flags = aggregate_for_join(
        groups, ["store_code"], in_both_windows.alias("store_in_both")
    )
    one_sided = groups.filter("rows_cur = 0 OR rows_prev = 0")
    year = when(col("rows_cur") > 0, windows.cur.first.year).otherwise(
        windows.prev.first.year
    )
    cause = when(col("codes_in_both"), "relabelled").when(
        ~col("store_in_both"), "store"
    )
    return null_safe_join(
        null_safe_join(one_sided, code_flags, CODES), store_flags, ["store_code"]
    ).select(
        *KEYS,
        year.alias("sale_year"),
        expr("rows_cur + rows_prev").alias("row_count"),
        coalesce("netsales_cur", "netsales_prev").alias("netsales"),
        cause.otherwise("assortment").alias("cause"),
    )


def compare_codes(sales: DataFrame, windows: Comparison) -> DataFrame:
    """Compare by code only and attach the latest descriptions, so that a renamed group stays on one row."""
    groups = materialize(
        compare(sales, windows, extra=[F.max(DATE_COLUMN).alias("last_sold")])
    )
    totals = groups.groupBy(*CODES).agg(*sum_columns(paired_column_names(MEASURES)))
    return with_latest_descriptions(totals, groups, "last_sold").select(
        *KEYS, *paired_column_names(MEASURES)
    )


def compare_current_paths(sales: DataFrame, windows: Comparison) -> DataFrame:
    """Restate both years' sales under each article's latest complete merchandise path.

    ``moved_rows`` counts the rows originally recorded under a different path.
    """
    path = struct(*MERCHANDISE_PATH)
    # Sales outside the windows are only used to resolve an article's path, so they need no grouping by store.
    in_windows = in_any_period(col(DATE_COLUMN), windows)
    article_totals = materialize(
        sales.filter(col(DATE_COLUMN) <= date_literal(windows.cur.last))
        .groupBy(
            when(in_windows, col("store_code")).alias("store_code"),
            "article_code",
            *MERCHANDISE_PATH,
        )
        .agg(
            *side_sums(windows, HEADLINE_MEASURES),
            count_if(in_windows).alias("compared_rows"),
            F.max(DATE_COLUMN).alias("last_sold"),
        )
    )
    current_paths = (
        article_totals.filter(
            reduce(
                and_,
                (col(name).isNotNull() for name in ("article_code", *MERCHANDISE_PATH)),
            )
        )
        .groupBy("article_code")
        .agg(deterministic_max_by(path, unix_date("last_sold")).alias("current_path"))
    )
    restated = (
        article_totals.filter("compared_rows > 0")
        .join(prepare_lookup(current_paths), "article_code", "left")
        .withColumn("current_path", coalesce("current_path", path))
        .withColumn("moved", col("current_path") != path)
        .withColumns({name: col("current_path")[name] for name in MERCHANDISE_PATH})
    )
    return restated.groupBy("store_code", *MERCHANDISE_PATH).agg(
        *sum_columns(paired_column_names(HEADLINE_MEASURES)),
        zero_if_null(sum_where(col("moved"), "compared_rows")).alias("moved_rows"),
    )


def build_subcategory_families(sales: DataFrame) -> DataFrame:
    """Return the subcategories that share an article, with their ``family`` (connected component) and its size.

    Each of an article's subcategories gets an edge to the article's minimum subcategory code. This yields
    the same components as linking all pairs.
    """
    article_subcats = materialize(
        sales.select("article_code", "subcat").dropna().distinct()
    )
    hubs = aggregate_for_join(
        article_subcats,
        ["article_code"],
        F.min("subcat").alias("hub"),
        count("*").alias("subcats"),
    )
    edges = article_subcats.join(hubs.filter("subcats > 1"), "article_code").select(
        "subcat", "hub"
    )
    components = find_connected_components(edges).toDF("subcat", "family")
    family_sizes = aggregate_for_join(
        components, ["family"], count("*").cast("int").alias("family_size")
    )
    return components.join(family_sizes, "family")


def compare_families(
    sales: DataFrame, families: DataFrame, windows: Comparison
) -> DataFrame:
    """Compare per store and family from ``build_subcategory_families``, so moves within a family cancel out."""
    subcat_totals = compare(sales, windows, ("store_code", "subcat"), HEADLINE_MEASURES)
    family = coalesce("family", "subcat").alias("family")
    family_size = coalesce("family_size", col("subcat").isNotNull().cast("int")).alias(
        "family_size"
    )
    return (
        subcat_totals.join(prepare_lookup(families), "subcat", "left")
        .groupBy("store_code", family, family_size)
        .agg(*sum_columns(paired_column_names(HEADLINE_MEASURES)))
    )
