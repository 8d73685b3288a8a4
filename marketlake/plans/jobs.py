"""The batch jobs: cleaning, the warehouse load, the chart report and the full refresh.

Each job writes its tables as Parquet folders under an output folder and returns a small report
DataFrame. The counts in the reports are taken while the tables are written (Spark
observations), so a report does not read its tables a second time. Later stages read the tables
that earlier stages wrote, so each stage's plan starts from a written table rather than from the
raw lineage, and a lost executor only repeats work of the current stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.plans import charts, cleaning, warehouse
from marketlake.plans.cleaning import CLEAN_TABLE_NAMES, CleanTables
from marketlake.schemas import WAREHOUSE_KEYS
from marketlake.sources import csv
from marketlake.sources.tables import read_raw_tables
from marketlake.sources.warehouse import ParquetTarget, Target, insert_if_absent


def _report(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    schema = StructType(
        [StructField(names[0], StringType(), False)]
        + [StructField(n, LongType(), False) for n in names[1:]]
    )
    return spark.createDataFrame(rows, schema)


def write_counted(df: DataFrame, path: str, name: str) -> int:
    """Overwrite ``path`` with ``df`` as Parquet and return the number of rows written."""
    obs = Observation(f"rows_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
    return int(obs.get.get("n", 0))


# Independent tables of one job are written as concurrent Spark jobs, so small tables do not
# leave the cluster idle while each waits its turn; a large table takes the cores it needs.
CONCURRENT_WRITES = 4


def run_concurrently(tasks: Sequence[Callable[[], object]], workers: int = CONCURRENT_WRITES) -> list:
    """Run independent Spark actions from a few driver threads; results in task order.

    The first failure is raised after the running actions finish.
    """
    if workers <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


# Cleaning.


def clean_table_path(clean_dir: str, key: str) -> str:
    return os.path.join(clean_dir, CLEAN_TABLE_NAMES[key])


def write_clean_tables(spark: SparkSession, clean: CleanTables, clean_dir: str) -> DataFrame:
    """Write the eight clean tables under ``clean_dir`` and report each one's row count."""
    tasks = [
        (lambda key=key, name=name: write_counted(
            getattr(clean, key), clean_table_path(clean_dir, key), name))
        for key, name in CLEAN_TABLE_NAMES.items()
    ]
    counts = run_concurrently(tasks)
    return _report(spark, list(zip(CLEAN_TABLE_NAMES.values(), counts)), ["table_name", "row_count"])


def clean_raw_tables(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """The cleaning job: raw tables of ``raw_dir`` in, eight clean tables under ``clean_dir`` out.

    Earlier output is replaced. Returns ``(table_name, row_count)`` for the eight tables.
    """
    return write_clean_tables(spark, cleaning.clean_all(read_raw_tables(spark, raw_dir)), clean_dir)


def read_clean_tables(spark: SparkSession, clean_dir: str) -> CleanTables:
    """The clean tables that the cleaning job wrote under ``clean_dir``."""
    return CleanTables(
        **{key: spark.read.parquet(clean_table_path(clean_dir, key)) for key in CLEAN_TABLE_NAMES}
    )


# Warehouse load.

WAREHOUSE_ORDER = [
    "dim_customers", "dim_products", "dim_sellers", "dim_dates",
    "dim_payments", "dim_order_items", "fact_orders",
]


def star_schema(clean: CleanTables) -> dict[str, DataFrame]:
    """The six dimensions and the order fact built from the clean tables, in load order."""
    totals = warehouse.order_totals(clean.order_items)
    latest = warehouse.latest_review_per_order(clean.reviews)
    return {
        "dim_customers": warehouse.dim_customers(clean.customers),
        "dim_products": warehouse.dim_products(clean.products),
        "dim_sellers": warehouse.dim_sellers(clean.sellers),
        "dim_dates": warehouse.dim_dates(clean.orders),
        "dim_payments": warehouse.dim_payments(clean.payments),
        "dim_order_items": warehouse.dim_order_items(clean.order_items),
        "fact_orders": warehouse.fact_orders(clean.orders, totals, latest),
    }


def load_star_schema(spark: SparkSession, clean: CleanTables, target: Target) -> DataFrame:
    """Load the star schema into ``target``: the six dimensions in order, then the fact.

    Each table inserts only rows whose key is absent, so existing rows win and a second run
    inserts nothing. Returns ``(table_name, rows_offered, rows_inserted)``.
    """
    tables = star_schema(clean)

    rows = [
        (name, *insert_if_absent(spark, tables[name], target, name, WAREHOUSE_KEYS[name]))
        for name in WAREHOUSE_ORDER
    ]
    return _report(spark, rows, ["table_name", "rows_offered", "rows_inserted"])


# Chart report.

CHART_NAMES = [
    "monthly_revenue", "top_categories", "on_time_rate", "delay_histogram", "mean_days_late",
    "late_rate_by_state", "payment_mix", "top_cities", "review_score_counts", "sentiment_mix",
    "orders_by_weekday", "orders_by_hour", "key_findings",
]


def chart_tables(clean: CleanTables, delivered: DataFrame) -> dict[str, DataFrame]:
    """Every chart table and the key findings over the clean tables and the delivered base."""
    monthly = charts.monthly_revenue(delivered)
    on_time = charts.on_time_rate(delivered)
    return {
        "monthly_revenue": monthly,
        "top_categories": charts.top_categories(clean.order_items, clean.products),
        "on_time_rate": on_time,
        "delay_histogram": charts.delay_histogram(delivered),
        "mean_days_late": charts.mean_days_late(delivered),
        "late_rate_by_state": charts.late_rate_by_state(delivered, clean.customers),
        "payment_mix": charts.payment_mix(clean.payments),
        "top_cities": charts.top_cities(delivered, clean.customers),
        "review_score_counts": charts.review_score_counts(clean.reviews),
        "sentiment_mix": charts.sentiment_mix(clean.reviews),
        "orders_by_weekday": charts.orders_by_weekday(delivered),
        "orders_by_hour": charts.orders_by_hour(delivered),
        "key_findings": charts.key_findings(
            monthly,
            on_time,
            charts.category_revenue(clean.order_items, clean.products),
            charts.city_revenue(delivered, clean.customers),
        ),
    }


def analysis_report(spark: SparkSession, clean: CleanTables, out_dir: str) -> DataFrame:
    """Write every chart table and the key findings under ``out_dir``.

    The delivered-orders base is computed once and written as a table, which every chart then
    reads. Returns ``(chart_name, rows)`` for the 13 tables.
    """
    base_path = os.path.join(out_dir, "_delivered_orders")
    totals = warehouse.order_totals(clean.order_items)
    write_counted(warehouse.delivered_orders(clean.orders, totals), base_path, "delivered_orders")
    delivered = spark.read.parquet(base_path)
    tables = chart_tables(clean, delivered)
    counts = run_concurrently([
        (lambda name=name: write_counted(tables[name], os.path.join(out_dir, name), name))
        for name in CHART_NAMES
    ])
    return _report(spark, list(zip(CHART_NAMES, counts)), ["chart_name", "rows"])


# Full refresh.


def full_refresh(
    spark: SparkSession, raw_dir: str, work_dir: str, target: Target | None = None
) -> DataFrame:
    """Clean the raw tables, load the warehouse, then refresh the charts, in that order.

    ``work_dir`` holds ``clean/``, ``charts/`` and (unless another target is given) the Parquet
    warehouse ``warehouse/``. Cleaning and charts replace their output and the load inserts
    absent keys only, so running again with the same ``work_dir`` after a stop leaves the
    warehouse as one uninterrupted run would. Returns ``(stage, name, count)``.
    """
    clean_dir = os.path.join(work_dir, "clean")
    target = target or ParquetTarget(os.path.join(work_dir, "warehouse"))
    cleaned = clean_raw_tables(spark, raw_dir, clean_dir).collect()
    clean = read_clean_tables(spark, clean_dir)
    loaded = load_star_schema(spark, clean, target).collect()
    charted = analysis_report(spark, clean, os.path.join(work_dir, "charts")).collect()
    rows = (
        [("clean", r.table_name, r.row_count) for r in cleaned]
        + [("load", r.table_name, r.rows_inserted) for r in loaded]
        + [("charts", r.chart_name, r.rows) for r in charted]
    )
    schema = StructType([
        StructField("stage", StringType(), False),
        StructField("name", StringType(), False),
        StructField("count", LongType(), False),
    ])
    return spark.createDataFrame(rows, schema)


# CSV export.


def export_clean_csv(spark: SparkSession, clean: CleanTables, out_dir: str) -> DataFrame:
    """Write each clean table as a headed CSV folder under ``out_dir`` and read it back.

    Returns ``(table_name, rows_written, rows_read_back)``; rows are read back with the clean
    table's schema, bound by header name.
    """
    def export(key: str, name: str) -> tuple:
        df: DataFrame = getattr(clean, key)
        path = os.path.join(out_dir, name)
        obs = Observation(f"csv_{name}")
        csv.write_csv(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
        back = csv.read_csv(spark, path, df.schema, multiline=True).count()
        return (name, int(obs.get.get("n", 0)), back)

    rows = run_concurrently(
        [lambda key=key, name=name: export(key, name) for key, name in CLEAN_TABLE_NAMES.items()]
    )
    return _report(spark, rows, ["table_name", "rows_written", "rows_read_back"])

