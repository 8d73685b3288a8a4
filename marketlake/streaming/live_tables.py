"""Streaming jobs: clean tables appended as rows arrive, and live tables kept per key.

Every job checkpoints its progress, so a restarted query resumes where it stopped:

* Clean tables (``start_clean_orders``, ``start_clean_items``) apply the row rules of the batch
  cleaning and drop exact copies across batches with streaming deduplication, whose state holds
  the rows already seen. The Parquet file sink commits each batch once, so a restart neither
  loses nor repeats rows. There is no watermark: a row that arrives weeks late is still kept.
* Keyed live tables (``start_order_state``, ``start_latest_reviews``) hold one row per key. Each batch
  is merged into the stored table (``sources.keyed``). The row kept is the greatest by ranking rules, so
  neither the arrival order nor a replayed batch changes the result.
* Boards (``start_status_counts``, ``start_payment_mix``) are small aggregates in complete mode,
  rewritten whole after each batch.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``, for example
``{"availableNow": True}`` to process what has arrived and stop, or
``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.plans import charts, warehouse
from marketlake.plans.cleaning import (
    clean_item_rows,
    clean_order_rows,
    clean_payment_rows,
    clean_review_rows,
)
from marketlake.sources.keyed import merge, read_keyed

DEFAULT_TRIGGER = {"availableNow": True}

# Columns of the clean orders, in output order.
CLEAN_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "is_delivered", "is_late", "delivery_delay_days",
    "purchase_year", "purchase_month", "purchase_month_name", "purchase_dayofweek",
    "purchase_hour", "purchase_quarter",
]


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )


def _append_deduplicated(rows: DataFrame, out_path: str, checkpoint: str, trigger) -> StreamingQuery:
    return _writer(rows.dropDuplicates(), checkpoint, trigger, "append").format("parquet").start(
        out_path
    )


def start_clean_orders(raw_orders: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Clean arriving raw order rows and append each distinct clean row once to ``out_path``."""
    return _append_deduplicated(clean_order_rows(raw_orders), out_path, checkpoint, trigger)


def start_clean_items(raw_items: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Clean arriving raw item rows and append each distinct clean row once to ``out_path``."""
    return _append_deduplicated(clean_item_rows(raw_items), out_path, checkpoint, trigger)


def read_clean_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows a clean-table stream has committed so far."""
    return spark.read.parquet(out_path)


def _merge_into(table_path: str, reduce):
    """Merge each batch into a table by order; ``reduce`` brings the rows of an order down to one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        merge(batch, table_path, "order_id", lambda stored, new: reduce(stored.unionByName(new)))

    return write


# Live order table.


def order_rank(row_columns=CLEAN_ORDER_COLUMNS):
    """Struct ordering the versions of an order: most advanced first when taking the maximum.

    A customer delivery time beats none; then the later delivery, carrier and approval times
    (null lowest); then the remaining columns in output order. The full row rides along last.
    """
    ranked = [
        F.col("order_delivered_customer_date").isNotNull().alias("r_delivered"),
        F.col("order_delivered_customer_date").alias("r_delivered_at"),
        F.col("order_delivered_carrier_date").alias("r_carrier_at"),
        F.col("order_approved_at").alias("r_approved_at"),
    ]
    used = {"order_id", "order_delivered_customer_date", "order_delivered_carrier_date",
            "order_approved_at"}
    rest = [F.col(c).alias(f"r_{c}") for c in row_columns if c not in used]
    return F.struct(*ranked, *rest, F.struct(*row_columns).alias("row"))


def latest_versions(orders: DataFrame) -> DataFrame:
    """One row per order id: the most advanced of its clean rows."""
    return orders.groupBy("order_id").agg(F.max(order_rank()).alias("v")).select("v.row.*")


def start_order_state(raw_orders: DataFrame, table_path: str, checkpoint: str, trigger=None):
    """Keep one row per order id, the most advanced clean version, as order rows arrive."""
    versions = clean_order_rows(raw_orders).where(F.col("order_id").isNotNull())
    return _writer(versions, checkpoint, trigger, "append").foreachBatch(
        _merge_into(table_path, latest_versions)).start()


def read_order_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The live order table: one row per order id, columns as in the clean orders."""
    return read_keyed(spark, table_path)


# Live latest review per order.


def _review_rank(value: str):
    answered = F.col("review_answer_timestamp")
    score = F.col("review_score")
    return F.when(
        F.col(value).isNotNull(),
        F.struct(answered.isNull(), answered, score.isNotNull(), score, F.col(value).alias("value")),
    )


def _latest_reviews(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("order_id").agg(
        F.max("score_v").alias("score_v"), F.max("sentiment_v").alias("sentiment_v"))


def start_latest_reviews(raw_reviews: DataFrame, table_path: str, checkpoint: str, trigger=None):
    """Keep each order's latest score and latest sentiment current as reviews arrive.

    Same rules as the batch ``latest_review_per_order``: answer time ascending with a missing
    time latest, ties by score with a missing score first; each column takes the last
    non-null value on its own.
    """
    ranked = clean_review_rows(raw_reviews).select(
        "order_id", _review_rank("review_score").alias("score_v"),
        _review_rank("sentiment").alias("sentiment_v"))
    return _writer(ranked, checkpoint, trigger, "append").foreachBatch(
        _merge_into(table_path, _latest_reviews)).start()


def read_latest_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The live latest-review table: ``(order_id, review_score, sentiment)``."""
    return read_keyed(spark, table_path).select(
        "order_id",
        F.col("score_v.value").alias("review_score"),
        F.col("sentiment_v.value").alias("sentiment"),
    )


# Monthly revenue from two streams.


def start_monthly_revenue(
    raw_orders: DataFrame, raw_items: DataFrame, work_dir: str, trigger=None
) -> list[StreamingQuery]:
    """Start the two clean-table streams that the running monthly revenue reads.

    Orders and items arrive independently; an item may come long before or after its order.
    Each stream appends its clean rows, and ``read_monthly_revenue`` joins the two tables as
    they stand, so nothing is dropped for arriving late and nothing is counted twice.
    """
    return [
        start_clean_orders(
            raw_orders, os.path.join(work_dir, "orders"), os.path.join(work_dir, "_ck_orders"), trigger
        ),
        start_clean_items(
            raw_items, os.path.join(work_dir, "items"), os.path.join(work_dir, "_ck_items"), trigger
        ),
    ]


def read_monthly_revenue(spark: SparkSession, work_dir: str) -> DataFrame:
    """Monthly revenue of delivered orders over the rows both streams have committed."""
    orders = spark.read.parquet(os.path.join(work_dir, "orders"))
    items = spark.read.parquet(os.path.join(work_dir, "items"))
    delivered = warehouse.delivered_orders(orders, warehouse.order_totals(items))
    return charts.monthly_revenue(delivered)


# Boards.


def _overwrite(board_path: str, finish=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(board_path)

    return write


def start_status_counts(raw_orders: DataFrame, board_path: str, checkpoint: str, trigger=None):
    """Distinct raw order rows per status exactly as written (null its own row)."""
    counts = raw_orders.dropDuplicates().groupBy("order_status").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _writer(counts, checkpoint, trigger, "complete").foreachBatch(_overwrite(board_path)).start()


def _payment_mix_columns(by_type: DataFrame) -> DataFrame:
    """Mean value and share of value on the few rows of a per-type board."""
    return charts.payment_mix_from_totals(by_type)


def start_payment_mix(raw_payments: DataFrame, board_path: str, checkpoint: str, trigger=None):
    """Running payment mix over the distinct clean payments that have arrived."""
    by_type = (
        clean_payment_rows(raw_payments)
        .dropDuplicates()
        .where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("payment_value").cast(charts.MONEY_SUM).alias("total_value"),
        )
    )
    return _writer(by_type, checkpoint, trigger, "complete").foreachBatch(
        _overwrite(board_path, _payment_mix_columns)
    ).start()


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The current content of a board."""
    return spark.read.parquet(board_path)


def run_to_end(queries) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

