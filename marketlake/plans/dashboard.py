"""The tables behind the four pages of the dashboard, replaced all at once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import charts, insights, jobs, warehouse
from marketlake.plans.cleaning import CleanTables
from marketlake.sources.published import publish

PAGES = {
    "Revenue Overview": ["revenue_kpis", "monthly_revenue", "top_categories"],
    "Delivery Analysis": ["on_time_rate", "delay_by_state", "late_rate_trend"],
    "Customer & Payments": ["top_cities", "payment_mix", "payment_trend"],
    "Seller Performance": ["top_sellers", "seller_ratings", "seller_state_revenue"],
}


def page_tables(clean: CleanTables, delivered: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """The twelve tables over the clean tables, the delivered orders and the order fact."""
    return {
        "revenue_kpis": insights.revenue_kpis(delivered),
        "monthly_revenue": charts.monthly_revenue(delivered),
        "top_categories": charts.top_categories(clean.order_items, clean.products),
        "on_time_rate": charts.on_time_rate(delivered),
        "delay_by_state": insights.delay_by_state(delivered, clean.customers),
        "late_rate_trend": insights.late_rate_trend(delivered),
        "top_cities": charts.top_cities(delivered, clean.customers),
        "payment_mix": charts.payment_mix(clean.payments),
        "payment_trend": insights.payment_trend(delivered, clean.payments),
        "top_sellers": insights.top_sellers(delivered, clean.order_items),
        "seller_ratings": insights.seller_ratings(fact, clean.order_items),
        "seller_state_revenue": insights.seller_state_revenue(
            delivered, clean.order_items, clean.sellers),
    }


def table_folder(version: str, page: str, table: str) -> str:
    """Where a version keeps a page's table, such as ``seller-performance/top_sellers``."""
    return os.path.join(version, page.lower().replace(" & ", "-").replace(" ", "-"), table)


def dashboard_refresh(spark: SparkSession, clean: CleanTables, out_dir: str) -> DataFrame:
    """Write all page tables as a new version under ``out_dir`` and make it the current one.

    Returns ``page, table_name, rows``. Read the tables from ``published.current_version``: it changes only
    when all twelve are written.
    """
    def write(version: str) -> list[tuple[str, str, int]]:
        # Read by most tables, so worked out once.
        totals = warehouse.order_totals(clean.order_items)
        latest = warehouse.latest_review_per_order(clean.reviews)
        bases = {"delivered_orders": warehouse.delivered_orders(clean.orders, totals),
                 "fact_orders": warehouse.fact_orders(clean.orders, totals, latest)}
        paths = {name: os.path.join(version, "_bases", name) for name in bases}
        jobs.run_concurrently([
            lambda name=name: jobs.write_counted(bases[name], paths[name], name) for name in bases])
        tables = page_tables(clean, *[spark.read.parquet(paths[name]) for name in bases])
        places = [(page, table) for page, names in PAGES.items() for table in names]
        counts = jobs.run_concurrently([
            lambda page=page, table=table: jobs.write_counted(
                tables[table], table_folder(version, page, table), table)
            for page, table in places])
        return [(*place, count) for place, count in zip(places, counts)]

    rows = publish(spark, out_dir, write)
    return spark.createDataFrame(rows, "page string, table_name string, rows long")
