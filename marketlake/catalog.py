"""Entry points of every job and query, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw extract, one Parquet file per raw table. Each function
reads the raw tables, builds the clean layer lazily and returns the query's DataFrame, so one call
is one self-contained Spark plan. The batch jobs (cleaning, warehouse load, report) write their
tables under the session's work folder and return their reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import (
    approximate,
    charts,
    cleaning,
    complaints,
    dashboard,
    distance,
    insights,
    jobs,
    labels,
    late_risk,
    quality,
    revenue_change,
    sales_cube as cube,
    schema_audit,
    text_sentiment,
    warehouse,
)
from marketlake.plans.cleaning import CLEAN_TABLE_NAMES
from marketlake.session import fresh_dir
from marketlake.sources.tables import raw_table_path, read_geolocation, read_raw_tables
from marketlake.sources.warehouse import ParquetTarget
from marketlake.streaming import live_tables as live
from marketlake.streaming.sources import read_raw_stream


class _Layers:
    """Lazily built layers of one extract folder: raw, clean, order totals and shared bases."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = read_raw_tables(spark, data_dir)
        self.clean = cleaning.clean_all(self.raw)

    @property
    def totals(self) -> DataFrame:
        return warehouse.order_totals(self.clean.order_items)

    @property
    def delivered(self) -> DataFrame:
        return warehouse.delivered_orders(self.clean.orders, self.totals)

    @property
    def latest_reviews(self) -> DataFrame:
        return warehouse.latest_review_per_order(self.clean.reviews)

    @property
    def fact(self) -> DataFrame:
        # The fact removes repeated rows itself, and its joins match at most one row per order,
        # so it starts from the cleaned order rows before deduplication: one shuffle less.
        orders = cleaning.clean_order_rows(self.raw.orders)
        return warehouse.fact_orders(orders, self.totals, self.latest_reviews)


def layers(spark: SparkSession, data_dir: str) -> _Layers:
    return _Layers(spark, data_dir)


# Cleaning layer. Each clean table is written under its table name and read back.
def _written_clean(spark, data_dir, key):
    name = CLEAN_TABLE_NAMES[key]
    path = os.path.join(fresh_dir(spark, "clean"), name)
    jobs.write_counted(getattr(layers(spark, data_dir).clean, key), path, name)
    return spark.read.parquet(path)


def clean_orders(spark, data_dir):
    return _written_clean(spark, data_dir, "orders")


def cancelled_orders(spark, data_dir):
    return _written_clean(spark, data_dir, "cancelled_orders")


def clean_products(spark, data_dir):
    return _written_clean(spark, data_dir, "products")


def clean_reviews(spark, data_dir):
    return _written_clean(spark, data_dir, "reviews")


def clean_order_items(spark, data_dir):
    return _written_clean(spark, data_dir, "order_items")


def clean_payments(spark, data_dir):
    return _written_clean(spark, data_dir, "payments")


def clean_customers(spark, data_dir):
    return _written_clean(spark, data_dir, "customers")


def clean_sellers(spark, data_dir):
    return _written_clean(spark, data_dir, "sellers")


# Star schema.
def order_totals(spark, data_dir):
    return layers(spark, data_dir).totals


def latest_review_per_order(spark, data_dir):
    return layers(spark, data_dir).latest_reviews


def fact_orders(spark, data_dir):
    return layers(spark, data_dir).fact


def dim_customers(spark, data_dir):
    return warehouse.dim_customers(layers(spark, data_dir).clean.customers)


def dim_products(spark, data_dir):
    return warehouse.dim_products(layers(spark, data_dir).clean.products)


def dim_sellers(spark, data_dir):
    return warehouse.dim_sellers(layers(spark, data_dir).clean.sellers)


def dim_dates(spark, data_dir):
    return warehouse.dim_dates(layers(spark, data_dir).clean.orders)


def dim_payments(spark, data_dir):
    return warehouse.dim_payments(layers(spark, data_dir).clean.payments)


def dim_order_items(spark, data_dir):
    return warehouse.dim_order_items(layers(spark, data_dir).clean.order_items)


# Chart tables.
def delivered_orders(spark, data_dir):
    return layers(spark, data_dir).delivered


def monthly_revenue(spark, data_dir):
    return charts.monthly_revenue(layers(spark, data_dir).delivered)


def top_categories(spark, data_dir):
    c = layers(spark, data_dir).clean
    return charts.top_categories(c.order_items, c.products)


def weakest_categories(spark, data_dir):
    c = layers(spark, data_dir).clean
    return charts.weakest_categories(c.order_items, c.products)


def on_time_rate(spark, data_dir):
    return charts.on_time_rate(layers(spark, data_dir).delivered)


def delay_histogram(spark, data_dir):
    return charts.delay_histogram(layers(spark, data_dir).delivered)


def mean_days_late(spark, data_dir):
    return charts.mean_days_late(layers(spark, data_dir).delivered)


def late_rate_by_state(spark, data_dir):
    lay = layers(spark, data_dir)
    return charts.late_rate_by_state(lay.delivered, lay.clean.customers)


def payment_mix(spark, data_dir):
    return charts.payment_mix(layers(spark, data_dir).clean.payments)


def top_cities(spark, data_dir):
    lay = layers(spark, data_dir)
    return charts.top_cities(lay.delivered, lay.clean.customers)


def review_score_counts(spark, data_dir):
    return charts.review_score_counts(layers(spark, data_dir).clean.reviews)


def sentiment_mix(spark, data_dir):
    return charts.sentiment_mix(layers(spark, data_dir).clean.reviews)


def orders_by_weekday(spark, data_dir):
    return charts.orders_by_weekday(layers(spark, data_dir).delivered)


def orders_by_hour(spark, data_dir):
    return charts.orders_by_hour(layers(spark, data_dir).delivered)


def key_findings(spark, data_dir):
    lay = layers(spark, data_dir)
    delivered = lay.delivered
    return charts.key_findings(
        charts.monthly_revenue(delivered),
        charts.on_time_rate(delivered),
        charts.category_revenue(lay.clean.order_items, lay.clean.products),
        charts.city_revenue(delivered, lay.clean.customers),
    )


# Further analyses.
def revenue_kpis(spark, data_dir):
    return insights.revenue_kpis(layers(spark, data_dir).delivered)


def average_rating(spark, data_dir):
    return insights.average_rating(layers(spark, data_dir).fact)


def delay_by_state(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.delay_by_state(lay.delivered, lay.clean.customers)


def late_rate_trend(spark, data_dir):
    return insights.late_rate_trend(layers(spark, data_dir).delivered)


def payment_trend(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.payment_trend(lay.delivered, lay.clean.payments)


def revenue_concentration(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.revenue_concentration(lay.delivered, lay.clean.customers)


def top_sellers(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.top_sellers(lay.delivered, lay.clean.order_items)


def seller_ratings(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.seller_ratings(lay.fact, lay.clean.order_items)


def seller_rating_segments(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.seller_rating_segments(lay.fact, lay.clean.order_items, lay.delivered)


def seller_state_revenue(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.seller_state_revenue(lay.delivered, lay.clean.order_items, lay.clean.sellers)


def seller_scorecard(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.seller_scorecard(lay.fact, lay.clean.order_items, lay.delivered)


def seller_handoff_breaches(spark, data_dir):
    c = layers(spark, data_dir).clean
    return insights.seller_handoff_breaches(c.orders, c.order_items)


def seller_delivery_promise(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.seller_delivery_promise(lay.clean.orders, lay.clean.order_items, lay.delivered)


def customer_rfm_segments(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.customer_rfm_segments(lay.delivered, lay.clean.customers, lay.clean.orders)


def category_price_bands(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.category_price_bands(lay.delivered, lay.clean.order_items, lay.clean.products)


def route_late_rate(spark, data_dir):
    lay = layers(spark, data_dir)
    c = lay.clean
    return insights.route_late_rate(lay.delivered, c.order_items, c.customers, c.sellers)


def category_delivery_performance(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.category_delivery_performance(
        lay.delivered, lay.clean.order_items, lay.clean.products
    )


def review_score_by_delay(spark, data_dir):
    return insights.review_score_by_delay(layers(spark, data_dir).fact)


def state_revenue(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.state_revenue(lay.delivered, lay.clean.customers)


def repeat_buyers(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.repeat_buyers(lay.delivered, lay.clean.customers)


def cohort_retention(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.cohort_retention(lay.delivered, lay.clean.customers)


def freight_ratio_by_category(spark, data_dir):
    c = layers(spark, data_dir).clean
    return insights.freight_ratio_by_category(c.order_items, c.products)


def installment_profile(spark, data_dir):
    return insights.installment_profile(layers(spark, data_dir).clean.payments)


def delivery_lead_time_by_state(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.delivery_lead_time_by_state(lay.delivered, lay.clean.customers)


def monthly_category_revenue(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.monthly_category_revenue(lay.delivered, lay.clean.order_items, lay.clean.products)


def category_revenue_growth(spark, data_dir):
    return insights.category_revenue_growth(monthly_category_revenue(spark, data_dir))


def basket_size_distribution(spark, data_dir):
    return insights.basket_size_distribution(layers(spark, data_dir).delivered)


def category_pairs(spark, data_dir):
    c = layers(spark, data_dir).clean
    return insights.category_pairs(c.order_items, c.products)


def daily_orders_calendar(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.daily_orders_calendar(warehouse.dim_dates(lay.clean.orders), lay.delivered)


def weekday_hour_orders(spark, data_dir):
    return insights.weekday_hour_orders(layers(spark, data_dir).delivered)


def review_response_time(spark, data_dir):
    return insights.review_response_time(layers(spark, data_dir).clean.reviews)


def customer_value_summary(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.customer_value_summary(lay.delivered, lay.clean.customers)


def payment_reconciliation(spark, data_dir):
    c = layers(spark, data_dir).clean
    return insights.payment_reconciliation(c.order_items, c.payments)


def cancelled_revenue_by_category(spark, data_dir):
    c = layers(spark, data_dir).clean
    return insights.cancelled_revenue_by_category(c.cancelled_orders, c.order_items, c.products)


def top_products(spark, data_dir):
    lay = layers(spark, data_dir)
    return insights.top_products(lay.delivered, lay.clean.order_items, lay.clean.products)


def overdue_open_orders(spark, data_dir):
    return insights.overdue_open_orders(layers(spark, data_dir).clean.orders)


def customer_city_variants(spark, data_dir):
    return insights.customer_city_variants(layers(spark, data_dir).clean.customers)


def delivery_time_by_distance(spark, data_dir):
    lay = layers(spark, data_dir)
    return distance.delivery_time_by_distance(
        lay.delivered, lay.clean.order_items, lay.clean.customers, lay.clean.sellers,
        read_geolocation(spark, data_dir))


def revenue_change_drivers(spark, data_dir):
    lay = layers(spark, data_dir)
    return revenue_change.revenue_change_drivers(revenue_change.monthly_sales(
        lay.delivered, lay.clean.order_items, lay.clean.customers, lay.clean.products))


def sales_cube(spark, data_dir):
    lay = layers(spark, data_dir)
    return cube.sales_cube(cube.sold_items(
        lay.delivered, lay.clean.order_items, lay.clean.customers, lay.clean.products))


def complaint_terms(spark, data_dir):
    return complaints.complaint_terms(layers(spark, data_dir).clean.reviews)


def late_delivery_risk(spark, data_dir):
    clean = layers(spark, data_dir).clean
    return late_risk.late_delivery_risk(clean.orders, clean.order_items, clean.customers, clean.sellers)


# Validation.
def star_schema_audit(spark, data_dir):
    lay = layers(spark, data_dir)
    tables = jobs.star_schema(lay.clean)
    # Three checks read the fact, so it is worked out once.
    path = os.path.join(fresh_dir(spark, "audit"), "fact_orders")
    lay.fact.write.parquet(path)
    return schema_audit.star_schema_audit(tables | {"fact_orders": spark.read.parquet(path)})


def product_attribute_medians(spark, data_dir):
    return quality.product_attribute_medians(layers(spark, data_dir).raw.products)


def raw_quality_audit(spark, data_dir):
    return quality.raw_quality_audit(layers(spark, data_dir).raw)


# Texts for people.
def chart_labels(spark, data_dir):
    lay = layers(spark, data_dir)
    delivered, customers = lay.delivered, lay.clean.customers
    on_time = charts.on_time_rate(delivered)
    categories = charts.top_categories(lay.clean.order_items, lay.clean.products)
    cities = charts.top_cities(delivered, customers)
    findings = charts.key_findings(charts.monthly_revenue(delivered), on_time, categories, cities)
    return labels.chart_labels(
        categories, charts.late_rate_by_state(delivered, customers),
        charts.payment_mix(lay.clean.payments), cities, charts.review_score_counts(lay.clean.reviews),
        on_time, findings)


# Approximate answers.
def approx_buyers_by_state(spark, data_dir):
    return approximate.approx_buyers_by_state(layers(spark, data_dir).raw.customers)


def approx_delay_quantiles(spark, data_dir):
    return approximate.approx_delay_quantiles(layers(spark, data_dir).delivered)


def approx_top_products(spark, data_dir):
    return approximate.approx_top_products(layers(spark, data_dir).clean.order_items)


# Batch jobs. A run writes under ``work_dir``, where it replaces the output of earlier runs and completes
# what a stopped one left; without it, under a new folder of the session's work root.
def _cleaned(spark, data_dir, work):
    clean_dir = os.path.join(work, "clean")
    jobs.clean_raw_tables(spark, data_dir, clean_dir)
    return jobs.read_clean_tables(spark, clean_dir)


def clean_raw_tables(spark, data_dir, work_dir=None):
    work = work_dir or fresh_dir(spark, "clean")
    return jobs.clean_raw_tables(spark, data_dir, os.path.join(work, "clean"))


def load_star_schema(spark, data_dir, work_dir=None):
    work = work_dir or fresh_dir(spark, "load")
    clean = _cleaned(spark, data_dir, work)
    return jobs.load_star_schema(spark, clean, ParquetTarget(os.path.join(work, "warehouse")))


def analysis_report(spark, data_dir, work_dir=None):
    work = work_dir or fresh_dir(spark, "report")
    clean = _cleaned(spark, data_dir, work)
    return jobs.analysis_report(spark, clean, os.path.join(work, "charts"))


def dashboard_refresh(spark, data_dir, work_dir=None):
    work = work_dir or fresh_dir(spark, "dashboard")
    return dashboard.dashboard_refresh(
        spark, _cleaned(spark, data_dir, work), os.path.join(work, "pages"))


def full_refresh(spark, data_dir, work_dir=None):
    return jobs.full_refresh(spark, data_dir, work_dir or fresh_dir(spark, "refresh"))


def export_clean_csv(spark, data_dir, work_dir=None):
    work = work_dir or fresh_dir(spark, "export")
    clean = _cleaned(spark, data_dir, work)
    return jobs.export_clean_csv(spark, clean, os.path.join(work, "csv"))


# Streams. Each run reads the raw table as a stream, processes what has arrived, then returns
# the live table as it stands.
def _stream(spark, data_dir, name):
    return read_raw_stream(spark, raw_table_path(data_dir, name), name)


def stream_clean_orders(spark, data_dir):
    work = fresh_dir(spark, "stream_clean_orders")
    out = os.path.join(work, "orders_clean")
    live.run_to_end(
        live.start_clean_orders(_stream(spark, data_dir, "orders"), out, os.path.join(work, "_ck"))
    )
    return live.read_clean_table(spark, out)


def stream_order_state(spark, data_dir):
    work = fresh_dir(spark, "stream_order_state")
    log = os.path.join(work, "order_state")
    live.run_to_end(
        live.start_order_state(_stream(spark, data_dir, "orders"), log, os.path.join(work, "_ck"))
    )
    return live.read_order_state(spark, log)


def stream_latest_reviews(spark, data_dir):
    work = fresh_dir(spark, "stream_latest_reviews")
    log = os.path.join(work, "latest_reviews")
    live.run_to_end(
        live.start_latest_reviews(_stream(spark, data_dir, "reviews"), log, os.path.join(work, "_ck"))
    )
    return live.read_latest_reviews(spark, log)


def stream_monthly_revenue(spark, data_dir):
    work = fresh_dir(spark, "stream_monthly_revenue")
    live.run_to_end(
        live.start_monthly_revenue(
            _stream(spark, data_dir, "orders"), _stream(spark, data_dir, "order_items"), work
        )
    )
    return live.read_monthly_revenue(spark, work)


def stream_status_counts(spark, data_dir):
    work = fresh_dir(spark, "stream_status_counts")
    board = os.path.join(work, "status_counts")
    live.run_to_end(
        live.start_status_counts(_stream(spark, data_dir, "orders"), board, os.path.join(work, "_ck"))
    )
    return live.read_board(spark, board)


def stream_payment_mix(spark, data_dir):
    work = fresh_dir(spark, "stream_payment_mix")
    board = os.path.join(work, "payment_mix")
    live.run_to_end(
        live.start_payment_mix(_stream(spark, data_dir, "payments"), board, os.path.join(work, "_ck"))
    )
    return live.read_board(spark, board)


# Learning sentiment from review text.
def review_text_sentiment(spark, data_dir):
    return text_sentiment.label_missing_scores(layers(spark, data_dir).clean.reviews)


def review_text_sentiment_accuracy(spark, data_dir):
    return text_sentiment.held_out_accuracy(layers(spark, data_dir).clean.reviews)
