"""Product revenue rankings and ABC analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.labels import first_label
from ordermill.functions.money import to_amount, to_cents
from ordermill.functions.times import month_of
from ordermill.operators.lines import sold_items, with_prices
from ordermill.operators.ordering import ExclusivePrefixSum, with_window_columns
from ordermill.sources.shop import Shop

# A product gets the first class whose cutoff exceeds the revenue share of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def rank_monthly_best_sellers(shop: Shop, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and category, with their revenue share."""
    units = (
        sold_items(shop)
        .groupBy(month_of("order_date").alias("order_month"), "product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    sales = with_prices(units, shop.products)
    group_keys = ["order_month", "category"]
    # Spark applies the rank limit in every task before the shuffle, so no task gets a full group.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("cents"), "product_id")
    )
    top_products = sales.withColumn("product_rank", rank).filter(
        F.col("product_rank") <= top_n
    )
    return top_products.join(
        sales.groupBy(*group_keys).agg(F.sum("cents").alias("all_cents")), group_keys
    ).select(
        *group_keys,
        "product_rank",
        "product_id",
        "product_name",
        F.col("quantity").alias("total_quantity"),
        to_amount("cents").alias("total_revenue"),
        F.try_divide("cents", "all_cents").alias("revenue_share"),
    )


def assign_abc_classes(shop: Shop) -> DataFrame:
    """Rank all catalogue products by revenue and classify them as A, B, C or ``unsold``."""
    units = (
        sold_items(shop).groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    )
    revenue = shop.products.join(units, "product_id", "left").select(
        "product_id",
        F.col("quantity").isNull().alias("unsold"),
        (F.zeroifnull("quantity") * to_cents(F.col("unit_price"))).alias("cents"),
    )
    ranked = with_window_columns(
        revenue,
        [-F.col("cents"), "product_id"],
        better_products=ExclusivePrefixSum(F.lit(1)),
        better_cents=ExclusivePrefixSum(F.col("cents")),
    )
    ranked = ranked.withColumn("all_cents", ranked.agg(F.sum("cents")).scalar())
    preceding_cents, total_cents = (
        F.col(name).cast("decimal(19)") for name in ("better_cents", "all_cents")
    )
    class_conditions = {
        name: preceding_cents * 100 < total_cents * pct
        for name, pct in ABC_PERCENTAGES.items()
    }
    return ranked.select(
        "product_id",
        to_amount("cents").alias("total_revenue"),
        (F.col("better_products") + 1).alias("revenue_rank"),
        F.try_divide(F.col("better_cents") + F.col("cents"), "all_cents").alias(
            "cumulative_share"
        ),
        first_label(
            {"unsold": F.col("unsold"), **class_conditions}, otherwise="C"
        ).alias("abc_class"),
    )
