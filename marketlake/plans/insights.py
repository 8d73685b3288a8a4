"""Further analyses of sales, delivery, buyers, sellers and payments.

These answer the dashboard's questions beyond the eight charts: headline figures, seller
performance, geographic concentration, buyer retention, basket composition and reconciliation.
Where a figure is computed per product, seller or order before it meets a larger table, the
pre-aggregation is deliberate: it keeps hot products and sellers from skewing the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import expressions as X
from marketlake.operators.aggregates import share_of_total
from marketlake.operators.rows import label_domain, nonnull, top_k, with_one_row
from marketlake.plans.charts import (
    MONEY_SUM,
    city_revenue,
    items_with_category,
    late_count,
    revenue_sum,
    rows_count,
    with_customer,
)

RATING_BANDS = ["low", "middle", "high", "unrated"]


def revenue_kpis(delivered: DataFrame) -> DataFrame:
    """Total item revenue, delivered orders and revenue per order."""
    return delivered.agg(revenue_sum().alias("revenue"), rows_count().alias("orders")).withColumn(
        "revenue_per_order", X.ratio("revenue", "orders")
    )


def average_rating(fact: DataFrame) -> DataFrame:
    """Mean latest score over every reviewed order row of the fact, whatever its status."""
    return fact.where(F.col("review_score").isNotNull()).agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_rating"),
        rows_count().alias("rated_orders"),
    )


def late_stats(count_name: str = "orders") -> list:
    """Aggregates of a group of delivered orders: rows, late rows and mean days late of late rows."""
    late_delay = F.when(
        F.col("is_late") & F.col("delivery_delay_days").isNotNull(), F.col("delivery_delay_days")
    )
    return [
        rows_count().alias(count_name),
        late_count().alias("late"),
        F.avg(late_delay.cast("double")).alias("avg_days_late"),
    ]


def delay_by_state(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Late deliveries, late rate and mean days late for every customer state."""
    return (
        with_customer(delivered, customers)
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(*late_stats())
        .select(
            "customer_state", "orders", "late",
            X.percentage("late", "orders").alias("late_pct"), "avg_days_late",
        )
    )


def late_rate_trend(delivered: DataFrame) -> DataFrame:
    """Late-delivery rate of delivered orders per purchase month."""
    return (
        delivered.where(nonnull("purchase_year", "purchase_month"))
        .groupBy(X.month_start("purchase_year", "purchase_month").alias("period"))
        .agg(rows_count().alias("orders"), late_count().alias("late"))
        .withColumn("late_pct", X.percentage("late", "orders"))
        .orderBy("period")
    )


def delivered_periods(delivered: DataFrame) -> DataFrame:
    """(order_id, period) of each delivered order row with a known purchase month."""
    return delivered.where(nonnull("purchase_year", "purchase_month")).select(
        "order_id", X.month_start("purchase_year", "purchase_month").alias("period")
    )


def payment_trend(delivered: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments, value and share of the month's value per purchase month and payment type."""
    per_type = (
        payments.where(F.col("payment_type").isNotNull())
        .join(delivered_periods(delivered), "order_id", "inner")
        .groupBy("period", "payment_type")
        .agg(rows_count().alias("payments"), F.sum("payment_value").cast(MONEY_SUM).alias("total_value"))
    )
    return share_of_total(per_type, "total_value", "share_pct", within=["period"]).orderBy(
        "period", "payment_type"
    )


def revenue_concentration(delivered: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` customer cities: share of all delivered revenue, running share, lead over next.

    Only the top ``k`` + 1 pairs are ranked with a window; the total over all pairs is a one-row
    aggregate attached as a scalar.
    """
    cities = city_revenue(delivered, customers)
    total = cities.agg(F.sum("revenue").alias("__total"))
    ranked_top = top_k(cities, "revenue", k + 1, ["customer_city", "customer_state"])
    order = Window.orderBy(
        F.col("revenue").desc(), F.col("customer_city").asc(), F.col("customer_state").asc()
    )
    share = X.percentage("revenue", "__total")
    nxt = F.lead("revenue").over(order)
    return (
        with_one_row(ranked_top, total)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .withColumn("share_pct", share)
        .withColumn(
            "cumulative_share_pct",
            F.sum("share_pct").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
        .withColumn("ratio_to_next", F.try_divide(F.col("revenue").cast("double"), nxt.cast("double")))
        .where(F.col("rank") <= k)
        .select(
            "rank", "customer_city", "customer_state", "revenue",
            "share_pct", "cumulative_share_pct", "ratio_to_next",
        )
        .orderBy("rank")
    )


def delivered_items(items: DataFrame, delivered: DataFrame) -> DataFrame:
    """Clean items whose order appears among delivered orders, each item once (a semi join)."""
    return items.join(delivered.select("order_id"), "order_id", "left_semi")


def seller_sales(items: DataFrame) -> DataFrame:
    """Per non-null seller: revenue, item rows and distinct orders of the given items."""
    return (
        items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("price").cast(MONEY_SUM).alias("revenue"),
            rows_count().alias("items"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def top_sellers(delivered: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most delivered item revenue, with items and distinct orders."""
    return top_k(seller_sales(delivered_items(items, delivered)), "revenue", k, ["seller_id"])


def seller_ratings(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Mean latest review score per seller, each (seller, order) pair counted once per fact row."""
    pairs = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    rated = fact.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    return (
        pairs.join(rated, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.avg(F.col("review_score").cast("double")).alias("avg_score"),
            rows_count().alias("rated_orders"),
        )
    )


def seller_rating_segments(fact: DataFrame, items: DataFrame, delivered: DataFrame) -> DataFrame:
    """Sellers and their delivered revenue per rating band; always the four bands."""
    spark = fact.sparkSession
    sellers = items.where(F.col("seller_id").isNotNull()).select("seller_id").distinct()
    revenue = (
        delivered_items(items, delivered)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
    )
    score = F.col("avg_score")
    band = (
        F.when(score.isNull(), "unrated")
        .when(score < 3, "low")
        .when(score < 4, "middle")
        .otherwise("high")
    )
    banded = (
        sellers.join(seller_ratings(fact, items), "seller_id", "left")
        .join(revenue, "seller_id", "left")
        .groupBy(band.alias("band"))
        .agg(rows_count().alias("sellers"), F.sum("revenue").alias("revenue"))
    )
    return (
        label_domain(spark, RATING_BANDS, "pos", "band")
        .join(F.broadcast(banded), "band", "left")
        .orderBy("pos")
        .select(
            "band",
            F.coalesce("sellers", F.lit(0)).cast("long").alias("sellers"),
            F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
    )


def seller_state_revenue(delivered: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered item revenue and active sellers per seller state."""
    per_seller = (
        delivered_items(items, delivered)
        .groupBy("seller_id")
        .agg(F.sum("price").alias("revenue"))
    )
    return (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .where(F.col("seller_state").isNotNull())
        .groupBy("seller_state")
        .agg(
            F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.count_distinct("seller_id").alias("active_sellers"),
        )
    )


def seller_scorecard(fact: DataFrame, items: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per seller: delivered revenue, items, orders, late orders and rating."""
    sellers = items.where(F.col("seller_id").isNotNull()).select("seller_id").distinct()
    sold = delivered_items(items, delivered)
    late_orders = delivered.groupBy("order_id").agg(F.max("is_late").alias("order_late"))
    late = (
        sold.where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
        .join(late_orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.count_if(F.col("order_late")).alias("late_orders"))
    )
    return (
        sellers.join(seller_sales(sold), "seller_id", "left")
        .join(late, "seller_id", "left")
        .join(seller_ratings(fact, items), "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
            F.coalesce("items", F.lit(0)).cast("long").alias("items"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
            F.coalesce("late_orders", F.lit(0)).cast("long").alias("late_orders"),
            X.percentage(F.coalesce("late_orders", F.lit(0)), "orders").alias("late_pct"),
            "avg_score",
            F.coalesce("rated_orders", F.lit(0)).cast("long").alias("rated_orders"),
        )
    )


def seller_handoff_breaches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier after their shipping limit."""
    handed = orders.where(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    return (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", "shipping_limit_date")
        .join(handed, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            rows_count().alias("items"),
            F.count_if(
                F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
            ).alias("breached"),
        )
        .withColumn("breach_pct", X.percentage("breached", "items"))
    )


def seller_delivery_promise(
    orders: DataFrame, items: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Per seller: share of items handed over in time and of orders delivered in time.

    Late orders are split by cause: the seller's, if any of its items in the order reached the
    carrier after its shipping limit, and otherwise the carrier's.
    """
    sold = items.where(F.col("seller_id").isNotNull())
    # Any item late means that the earliest limit was missed, so one row per order is enough.
    per_order = sold.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("limit"))
    arrived = per_order.join(
        delivered.select("order_id", "is_late", "order_delivered_carrier_date"), "order_id"
    ).withColumn("missed", F.coalesce(F.col("limit") < F.col("order_delivered_carrier_date"), F.lit(False)))
    by_order = arrived.groupBy("seller_id").agg(
        rows_count().alias("orders"), F.count_if(~F.col("is_late")).alias("on_time"),
        F.count_if(F.col("is_late") & F.col("missed")).alias("late_by_seller"),
        F.count_if(F.col("is_late") & ~F.col("missed")).alias("late_by_carrier"),
    )
    handed = seller_handoff_breaches(orders, items).drop("breach_pct")
    joined = (
        per_order.select("seller_id").distinct()
        .join(handed, "seller_id", "left").join(by_order, "seller_id", "left")
    )
    counts = ["items", "breached", "orders", "on_time", "late_by_seller", "late_by_carrier"]
    return joined.withColumns(
        {name: F.coalesce(name, F.lit(0)).cast("long") for name in counts}
    ).select(
        "seller_id", "items",
        X.percentage(F.col("items") - F.col("breached"), "items").alias("handed_on_time_pct"),
        "orders", X.percentage("on_time", "orders").alias("delivered_on_time_pct"),
        "late_by_seller", "late_by_carrier",
    )


def route_late_rate(
    delivered: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Late-delivery rate for each seller state to customer state route."""
    shipments = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    return (
        shipments.join(delivered.select("order_id", "customer_id", "is_late"), "order_id", "inner")
        .join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .where(nonnull("seller_state", "customer_state"))
        .groupBy("seller_state", "customer_state")
        .agg(rows_count().alias("shipments"), late_count().alias("late"))
        .withColumn("late_pct", X.percentage("late", "shipments"))
    )


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (order_id, English category) pairs of the clean items with a known product."""
    per_order_product = items.select("order_id", "product_id").distinct()
    return (
        items_with_category(per_order_product, products)
        .select("order_id", "product_category_name_english")
        .distinct()
    )


def category_delivery_performance(
    delivered: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Late rate and mean days late of delivered orders per English category."""
    return (
        order_categories(items, products)
        .join(delivered.select("order_id", "is_late", "delivery_delay_days"), "order_id", "inner")
        .groupBy("product_category_name_english")
        .agg(*late_stats())
        .select(
            "product_category_name_english", "orders", "late",
            X.percentage("late", "orders").alias("late_pct"), "avg_days_late",
        )
    )


def review_score_by_delay(fact: DataFrame) -> DataFrame:
    """Mean latest score and share of negative sentiment for late versus on-time orders."""
    return (
        fact.where((F.col("order_status") == "delivered") & F.col("review_score").isNotNull())
        .groupBy("is_late")
        .agg(
            rows_count().alias("rated_orders"),
            F.avg(F.col("review_score").cast("double")).alias("avg_score"),
            F.count_if(F.col("sentiment") == "negative").alias("__negative"),
        )
        .withColumn("negative_pct", X.percentage("__negative", "rated_orders"))
        .drop("__negative")
    )


def state_revenue(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered item revenue, orders and share of revenue per customer state."""
    per_state = (
        with_customer(delivered, customers)
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(revenue_sum().alias("revenue"), rows_count().alias("orders"))
    )
    return share_of_total(per_state, "revenue", "share_pct")


def buyer_orders(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_unique_id, order_id) pairs of delivered orders."""
    return (
        with_customer(delivered, customers)
        .select("customer_unique_id", "order_id")
        .distinct()
    )


def repeat_buyers(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, buyers with two or more delivered orders, their share and orders per buyer."""
    per_buyer = buyer_orders(delivered, customers).groupBy("customer_unique_id").agg(
        rows_count().alias("n")
    )
    return per_buyer.agg(
        rows_count().alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("__pairs"),
    ).select(
        "buyers",
        "repeat_buyers",
        X.percentage("repeat_buyers", "buyers").alias("repeat_pct"),
        X.ratio("__pairs", "buyers").alias("orders_per_buyer"),
    )


def cohort_retention(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month who buy again in each later month."""
    active = (
        with_customer(delivered.where(F.col("order_purchase_timestamp").isNotNull()), customers)
        .select(
            "customer_unique_id",
            F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"),
        )
        .distinct()
    )
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(rows_count().alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    ).cast("int")
    return (
        active.join(cohorts, "customer_unique_id", "inner")
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(rows_count().alias("buyers"))
        .join(sizes, "cohort", "inner")
        .withColumn("retention_pct", X.percentage("buyers", "cohort_size"))
        .orderBy("cohort", "months_since")
    )


def freight_ratio_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight relative to item price per English category, over all clean items with freight."""
    per_product = (
        items.where(F.col("freight_value").isNotNull())
        .groupBy("product_id")
        .agg(
            rows_count().alias("items"),
            F.sum("price").alias("price_total"),
            F.sum("freight_value").alias("freight_total"),
        )
    )
    return (
        items_with_category(per_product, products)
        .groupBy("product_category_name_english")
        .agg(
            F.sum("items").alias("items"),
            F.sum("price_total").cast(MONEY_SUM).alias("price_total"),
            F.sum("freight_total").cast(MONEY_SUM).alias("freight_total"),
        )
        .withColumn("freight_ratio", X.ratio("freight_total", "price_total"))
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    """Payments, value and mean value per payment type and number of installments."""
    per_plan = (
        payments.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type", "payment_installments")
        .agg(rows_count().alias("payments"), F.sum("payment_value").cast(MONEY_SUM).alias("total_value"))
        .withColumn("avg_value", X.ratio("total_value", "payments"))
    )
    return share_of_total(per_plan, "payments", "type_share_pct", within=["payment_type"]).orderBy(
        "payment_type", "payment_installments"
    )


def delivery_lead_time_by_state(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean and longest purchase-to-delivery time in days per customer state."""
    timed = delivered.where(
        nonnull("order_purchase_timestamp", "order_delivered_customer_date")
    ).withColumn(
        "lead_days", X.elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    )
    return (
        with_customer(timed, customers)
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            rows_count().alias("orders"),
            F.avg("lead_days").alias("avg_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
        )
    )


def monthly_category_revenue(
    delivered: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Item revenue of delivered orders per purchase month and English category.

    Items are reduced to (order, category) sums before they meet the delivered orders.
    """
    per_order = (
        items_with_category(items, products)
        .groupBy("order_id", "product_category_name_english")
        .agg(F.sum("price").alias("revenue"), rows_count().alias("items"))
    )
    return (
        per_order.join(delivered_periods(delivered), "order_id", "inner")
        .groupBy("period", "product_category_name_english")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("items").alias("items"))
    )


# Lower bound, included, and name of each price band.
PRICE_BANDS = ((0, "0-25"), (25, "25-50"), (50, "50-100"), (100, "100-200"), (200, "200-500"),
               (500, "500+"))


def category_price_bands(delivered: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered items and revenue per English category and price band."""
    band = F.lit(None).cast("string")
    for lower, name in PRICE_BANDS:
        band = F.when(F.col("price") >= lower, name).otherwise(band)
    # Items are summed per product and band first, so a popular product is one row in the join.
    per_product = delivered_items(items, delivered).groupBy(
        "product_id", band.alias("price_band")
    ).agg(rows_count().alias("items"), F.sum("price").alias("revenue"))
    named = per_product.join(
        products.select("product_id", "product_category_name_english"), "product_id")
    bands = named.groupBy("product_category_name_english", "price_band").agg(
        F.sum("items").alias("items"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    return share_of_total(bands, "revenue", "revenue_share_pct", ["product_category_name_english"])


def category_revenue_growth(monthly_categories: DataFrame) -> DataFrame:
    """Year-over-year change of each category's delivered item revenue."""
    yearly = monthly_categories.groupBy(
        "product_category_name_english", F.year("period").alias("purchase_year")
    ).agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    prior = yearly.select(
        "product_category_name_english",
        (F.col("purchase_year") + 1).alias("purchase_year"),
        F.col("revenue").alias("prior_revenue"),
    )
    return (
        yearly.join(prior, ["product_category_name_english", "purchase_year"], "left")
        .withColumn(
            "growth_pct",
            X.percentage(F.col("revenue") - F.col("prior_revenue"), "prior_revenue"),
        )
        .select(
            "product_category_name_english", "purchase_year", "revenue",
            "prior_revenue", "growth_pct",
        )
    )


def basket_size_distribution(delivered: DataFrame) -> DataFrame:
    """Delivered orders, revenue and share per number of items in the order."""
    sized = delivered.withColumn(
        "items_in_order", F.coalesce("total_items", F.lit(0).cast("long"))
    )
    per_size = sized.groupBy("items_in_order").agg(
        rows_count().alias("orders"), revenue_sum().alias("revenue")
    )
    return share_of_total(per_size, "orders", "share_pct").orderBy("items_in_order")


def category_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders containing items of each unordered pair of different English categories.

    Each order is reduced to its sorted set of distinct categories (bounded by the category
    list), identical sets are counted together, and pairs are generated once per distinct set
    with that set's order count, so the work does not grow with the items of a large order.
    """
    baskets = (
        order_categories(items, products)
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name_english")).alias("cats"))
        .where(F.size("cats") >= 2)
        .groupBy("cats")
        .agg(rows_count().alias("orders"))
    )
    pairs = F.flatten(
        F.transform(
            "cats",
            lambda a, i: F.transform(
                F.slice("cats", i + 2, F.size("cats")),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    return (
        baskets.select(F.explode(pairs).alias("p"), "orders")
        .groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b"))
        .agg(F.sum("orders").alias("orders"))
    )


def daily_orders_calendar(dates: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered orders and revenue for every day of the date dimension, zero when none."""
    per_day = (
        delivered.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("date_id"))
        .agg(rows_count().alias("orders"), revenue_sum().alias("revenue"))
    )
    return (
        dates.select("date_id", "day_of_week", "is_weekend")
        .join(per_day, "date_id", "left")
        .select(
            "date_id", "day_of_week", "is_weekend",
            F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
            F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
        .orderBy("date_id")
    )


def weekday_hour_orders(delivered: DataFrame) -> DataFrame:
    """Delivered orders for each weekday and purchase hour: all 168 cells, 0 when none."""
    spark = delivered.sparkSession
    bought = F.col("order_purchase_timestamp")
    counts = (
        delivered.where(bought.isNotNull())
        .groupBy(
            X.weekday_number(F.to_date(bought)).cast("int").alias("day_number"),
            F.hour(bought).alias("purchase_hour"),
        )
        .agg(rows_count().alias("orders"))
    )
    grid = (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_number"))
        .select("day_number", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("purchase_hour"))
    )
    return (
        grid.join(F.broadcast(counts), ["day_number", "purchase_hour"], "left")
        .select(
            "day_number", "purchase_hour",
            F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        )
        .orderBy("day_number", "purchase_hour")
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Hours from review request to answer, per review score."""
    return (
        reviews.where(nonnull("review_score", "review_answer_timestamp"))
        .withColumn("hours", X.elapsed_hours("review_creation_date", "review_answer_timestamp"))
        .groupBy("review_score")
        .agg(
            rows_count().alias("reviews"),
            F.avg("hours").alias("avg_hours"),
            F.max("hours").alias("max_hours"),
        )
        .orderBy("review_score")
    )


def customer_value_summary(delivered: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer: delivered orders, item revenue, first and last purchase."""
    rows = (
        with_customer(delivered, customers)
        .select("customer_unique_id", "order_id", "order_purchase_timestamp", "total_order_value")
        .distinct()
    )
    return rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        revenue_sum().alias("revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )


def customer_rfm_segments(
    delivered: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Recency, frequency and money of each buyer, scored 1 to 5, with a segment for campaigns."""
    newest = orders.agg(F.max("order_purchase_timestamp").alias("newest"))
    buyers = with_one_row(customer_value_summary(delivered, customers), newest).select(
        "customer_unique_id", X.floor_day_diff("last_purchase", "newest").alias("recency_days"),
        F.col("orders").alias("frequency"), F.col("revenue").alias("monetary"),
    )
    scored = _scored(buyers, "recency_days", F.desc_nulls_first("recency_days"), "recency_score")
    scored = _scored(scored, "frequency", F.asc("frequency"), "frequency_score")
    scored = _scored(scored, "monetary", F.asc("monetary"), "monetary_score")
    recent, frequent = F.col("recency_score") >= 4, F.col("frequency_score") >= 4
    return scored.withColumn(
        "segment",
        F.when(recent & frequent, "champion").when(frequent, "at_risk").when(recent, "recent")
        .when(F.col("monetary_score") >= 4, "win_back").otherwise("lost"),
    )


def _scored(buyers: DataFrame, column: str, worst_first, score: str) -> DataFrame:
    """Add ``score``: 1 plus the number of fifths of all buyers that have a worse ``column``.

    Buyers are counted per value first. Days, order counts and cents have few distinct values, so
    the running total is over a small table.
    """
    worse = Window.orderBy(worst_first).rowsBetween(Window.unboundedPreceding, -1)
    fifths = 5 * F.coalesce(F.sum("count").over(worse), F.lit(0)) / F.sum("count").over(
        Window.partitionBy())
    values = buyers.groupBy(column).count().select(
        F.col(column).alias("value"), (1 + F.floor(fifths)).cast("int").alias(score))
    return buyers.join(values, F.col(column).eqNullSafe(F.col("value"))).drop("value")


def payment_reconciliation(items: DataFrame, payments: DataFrame, tolerance: float = 0.01):
    """Orders whose clean payments differ from their clean items plus freight by more than
    ``tolerance``. Both sides are reduced to one row per order before the full outer join."""
    zero = F.lit(0).cast(MONEY_SUM)
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast(MONEY_SUM).alias("paid"))
    billed = items.groupBy("order_id").agg(
        (F.sum("price") + F.coalesce(F.sum("freight_value"), F.lit(0))).cast(MONEY_SUM).alias("billed")
    )
    both = paid.join(billed, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("paid", zero).alias("paid"),
        F.coalesce("billed", zero).alias("billed"),
    )
    diff = (F.col("paid") - F.col("billed")).cast("decimal(29,2)")
    return both.withColumn("difference", diff).where(
        F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(29,2)")
    )


def cancelled_revenue_by_category(
    cancelled: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Item value of cancelled and unavailable orders per English category."""
    lost_items = items.join(cancelled.select("order_id").distinct(), "order_id", "left_semi")
    per_category = (
        items_with_category(lost_items, products)
        .groupBy("product_category_name_english")
        .agg(
            F.sum("price").cast(MONEY_SUM).alias("lost_revenue"),
            rows_count().alias("items"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    return share_of_total(per_category, "lost_revenue", "share_pct")


def top_products(delivered: DataFrame, items: DataFrame, products: DataFrame, k: int = 10):
    """The ``k`` products with the most delivered item revenue, with their category.

    The category is looked up for the ``k`` winners only.
    """
    per_product = (
        delivered_items(items, delivered)
        .groupBy("product_id")
        .agg(
            F.sum("price").cast(MONEY_SUM).alias("revenue"),
            rows_count().alias("items"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    best = top_k(per_product, "revenue", k, ["product_id"])
    names = products.select("product_id", "product_category_name_english").distinct()
    return (
        best.join(names, "product_id", "left")
        .select("product_id", "product_category_name_english", "revenue", "items", "orders")
        .orderBy(F.col("revenue").desc(), "product_id")
    )


def overdue_open_orders(orders: DataFrame) -> DataFrame:
    """Shipped, undelivered orders whose estimate is before the latest purchase in the data."""
    as_of = orders.agg(F.max("order_purchase_timestamp").alias("__as_of"))
    open_shipped = orders.where(
        (F.col("order_status") == "shipped") & F.col("order_delivered_customer_date").isNull()
    )
    return (
        with_one_row(open_shipped, as_of)
        .where(F.col("order_estimated_delivery_date") < F.col("__as_of"))
        .select(
            "order_id",
            "customer_id",
            "order_estimated_delivery_date",
            X.floor_day_diff("order_estimated_delivery_date", "__as_of").alias("days_overdue"),
        )
    )


def customer_city_variants(customers: DataFrame) -> DataFrame:
    """Customer ids with two or more distinct clean rows, and their distinct city spellings."""
    return (
        customers.groupBy("customer_id")
        .agg(
            rows_count().alias("variants"),
            F.array_sort(F.collect_set("customer_city")).alias("cities"),
        )
        .where(F.col("variants") >= 2)
    )
