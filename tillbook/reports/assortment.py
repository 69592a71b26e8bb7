"""Reports on the articles and subcategories that drive year-over-year changes in sales."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    when,
)

from tillbook.functions.amounts import zero_if_null
from tillbook.functions.periods import Comparison
from tillbook.operators.compare import compare, side_row_counts
from tillbook.operators.ordering import with_exclusive_prefix_sums
from tillbook.schema import DATE_COLUMN, SIDES, paired_column_names
from tillbook.workspace import materialize


def compare_articles(sales: DataFrame, windows: Comparison) -> DataFrame:
    """Compare sales year over year by store and article, labelling each ``new``, ``lost`` or sold in ``both`` years."""
    keys = ("store_code", "article_code")
    articles = compare(
        sales,
        windows,
        keys,
        extra=[*side_row_counts(windows), F.max(DATE_COLUMN).alias("last_sold")],
    )
    status = (
        when(col("rows_prev") == 0, "new")
        .when(col("rows_cur") == 0, "lost")
        .otherwise("both")
    )
    measure_cols = [
        name
        for name in articles.columns
        if name not in (*keys, "last_sold", *paired_column_names(["rows"]))
    ]
    return articles.select(*keys, status.alias("status"), "last_sold", *measure_cols)


def largest_changes(
    sales: DataFrame, windows: Comparison, places: int = 5
) -> DataFrame:
    """Return each store's top ``places`` subcategories by net sales ``gain`` and by net sales ``loss``."""
    netsales_cols = paired_column_names(["netsales"])
    change = col("netsales_change")
    rank_window = Window.partitionBy("store_code", "direction").orderBy(
        F.abs(change).desc(), asc_nulls_last("subcat")
    )
    return (
        compare(sales, windows, ("store_code", "subcat"), ["netsales"])
        .withColumns({name: zero_if_null(name) for name in netsales_cols})
        .withColumn("netsales_change", F.expr("netsales_cur - netsales_prev"))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "gain").otherwise("loss"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("store_code", "direction", "place", "subcat", *netsales_cols, change)
    )


def bridge(sales: DataFrame, windows: Comparison) -> DataFrame:
    """Split the year-over-year net sales change into volume, price and assortment effects per store and directorate.

    For articles sold in both years, the volume effect is the quantity change at the prior-year price, and the
    remainder is the price effect. For all other articles, the entire change is the assortment effect.
    """
    keys = ("store_code", "directorate_code")
    measures = ("netsales", "qty")
    articles = compare(
        sales.dropna(subset=list(measures)), windows, (*keys, "article_code"), measures
    )
    articles = articles.withColumns(
        {name: zero_if_null(name) for name in paired_column_names(measures)}
    )
    sold_in_both_years = F.expr("qty_cur > 0 AND qty_prev > 0")
    change = F.expr("netsales_cur - netsales_prev")
    volume_effect = F.expr(
        "double(qty_cur - qty_prev) * double(netsales_prev) / double(qty_prev)"
    )
    effects = {
        "volume_effect": when(sold_in_both_years, volume_effect),
        "price_effect": when(sold_in_both_years, change.cast("double") - volume_effect),
        "assortment_effect": when(~sold_in_both_years, change),
    }
    return articles.groupBy(*keys).agg(
        F.sum("netsales_prev").alias("netsales_prev"),
        *[
            F.round(zero_if_null(F.sum(effect)), 6).alias(name)
            for name, effect in effects.items()
        ],
        F.sum("netsales_cur").alias("netsales_cur"),
    )


def abc_classes(
    sales: DataFrame,
    windows: Comparison,
    a_share: Decimal = Decimal("0.8"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank articles by net sales in each year and assign ABC classes by the cumulative share of higher-ranked articles."""
    articles = materialize(
        compare(
            sales.dropna(subset="article_code"), windows, ["article_code"], ["netsales"]
        )
    )
    positive_sales = articles.selectExpr(
        "article_code",
        "stack(2, 'cur', netsales_cur, 'prev', netsales_prev) AS (side, netsales)",
    ).filter("netsales > 0")
    ranked = with_exclusive_prefix_sums(
        positive_sales,
        ["side"],
        [desc("netsales"), asc("article_code")],
        {"articles_above": lit(1), "netsales_above": col("netsales")},
    )
    totals_by_year = positive_sales.groupBy("side").agg(
        F.sum("netsales").cast("decimal(32,4)").alias("total")
    )
    netsales_above = col("netsales_above").cast("decimal(32,4)")
    total = col("total")
    abc_class = (
        when(netsales_above < total * a_share, "A")
        .when(netsales_above < total * b_share, "B")
        .otherwise("C")
    )
    output_exprs = {"place": col("articles_above") + 1, "class": abc_class}
    pivot_aggs = [
        F.max(when(col("side") == side, expr)).alias(f"{name}_{side}")
        for name, expr in output_exprs.items()
        for side in SIDES
    ]
    classes = (
        ranked.join(broadcast(totals_by_year), "side")
        .groupBy("article_code")
        .agg(*pivot_aggs)
    )
    return articles.join(classes, "article_code", "left")
