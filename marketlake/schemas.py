"""Declared schemas of the raw marketplace tables and the keys the warehouse loads by.

Raw tables are always read with these schemas, bound by column name, so types never depend on
inference and a reordered export still lands in the right columns.
"""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("order_status", StringType()),
    ("order_purchase_timestamp", TimestampNTZType()),
    ("order_approved_at", TimestampNTZType()),
    ("order_delivered_carrier_date", TimestampNTZType()),
    ("order_delivered_customer_date", TimestampNTZType()),
    ("order_estimated_delivery_date", TimestampNTZType()),
)

RAW_CUSTOMERS = _struct(
    ("customer_id", StringType()),
    ("customer_unique_id", StringType()),
    ("customer_zip_code_prefix", StringType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
)

RAW_ORDER_ITEMS = _struct(
    ("order_id", StringType()),
    ("order_item_id", IntegerType()),
    ("product_id", StringType()),
    ("seller_id", StringType()),
    ("shipping_limit_date", TimestampNTZType()),
    ("price", MONEY),
    ("freight_value", MONEY),
)

RAW_PAYMENTS = _struct(
    ("order_id", StringType()),
    ("payment_sequential", IntegerType()),
    ("payment_type", StringType()),
    ("payment_installments", IntegerType()),
    ("payment_value", MONEY),
)

RAW_REVIEWS = _struct(
    ("review_id", StringType()),
    ("order_id", StringType()),
    ("review_score", IntegerType()),
    ("review_comment_title", StringType()),
    ("review_comment_message", StringType()),
    ("review_creation_date", TimestampNTZType()),
    ("review_answer_timestamp", TimestampNTZType()),
)

# The seven numeric product measures; "lenght" is the source system's spelling.
PRODUCT_MEASURES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]

RAW_PRODUCTS = _struct(
    ("product_id", StringType()),
    ("product_category_name", StringType()),
    *[(m, DoubleType()) for m in PRODUCT_MEASURES],
)

RAW_SELLERS = _struct(
    ("seller_id", StringType()),
    ("seller_zip_code_prefix", StringType()),
    ("seller_city", StringType()),
    ("seller_state", StringType()),
)

RAW_CATEGORY_NAMES = _struct(
    ("product_category_name", StringType()),
    ("product_category_name_english", StringType()),
)

RAW_GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", StringType()),
    ("geolocation_lat", DoubleType()),
    ("geolocation_lng", DoubleType()),
)

# Logical raw table name -> (file stem, schema).
RAW_TABLES = {
    "orders": ("shop_orders", RAW_ORDERS),
    "customers": ("shop_customers", RAW_CUSTOMERS),
    "order_items": ("shop_order_items", RAW_ORDER_ITEMS),
    "payments": ("shop_payments", RAW_PAYMENTS),
    "reviews": ("shop_reviews", RAW_REVIEWS),
    "products": ("shop_products", RAW_PRODUCTS),
    "sellers": ("shop_sellers", RAW_SELLERS),
    "category_names": ("shop_category_names", RAW_CATEGORY_NAMES),
}

# Natural keys of the warehouse tables, used by the insert-if-absent load.
WAREHOUSE_KEYS = {
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "dim_sellers": ["seller_id"],
    "dim_dates": ["date_id"],
    "dim_payments": ["order_id", "payment_sequential"],
    "dim_order_items": ["order_id", "order_item_id"],
    "fact_orders": ["order_id"],
}

# Status values the order system emits, all lower case.
ORDER_STATUSES = [
    "delivered", "shipped", "canceled", "unavailable",
    "invoiced", "processing", "created", "approved",
]
