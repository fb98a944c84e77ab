"""Declared schemas of the five source tables and of the feature table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(18, 2)
INTERVAL = T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.SECOND)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SHOP_ORDERS = _struct(
    ("order_id", T.StringType()),
    ("buyer_id", T.StringType()),
    ("order_status", T.StringType()),
    ("order_purchase_ts", T.TimestampNTZType()),
    ("order_approved_at", T.TimestampNTZType()),
    ("order_delivered_carrier_ts", T.TimestampNTZType()),
    ("order_delivered_ts", T.TimestampNTZType()),
    ("order_estimated_delivery_dt", T.DateType()),
)

BUYERS = _struct(
    ("buyer_id", T.StringType()),
    ("user_id", T.StringType()),
    ("region", T.StringType()),
    ("zip_code_prefix", T.StringType()),
)

ORDER_ITEMS = _struct(
    ("order_id", T.StringType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.StringType()),
    ("seller_id", T.StringType()),
    ("shipping_limit_date", T.DateType()),
    ("price", MONEY),
    ("delivery_cost", MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", T.StringType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
)

ORDER_REVIEWS = _struct(
    ("review_id", T.StringType()),
    ("order_id", T.StringType()),
    ("review_score", T.IntegerType()),
    ("review_creation_date", T.DateType()),
    ("review_answer_timestamp", T.TimestampNTZType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "buyers": BUYERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
}

#: Descriptions of what is sold and by whom, which only some reports read.
CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "products": _struct(("product_id", T.StringType()), ("category", T.StringType())),
    "sellers": _struct(("seller_id", T.StringType()), ("region", T.StringType())),
}

# Key columns that must never be null, per table.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id", "buyer_id"),
    "buyers": ("buyer_id", "user_id"),
    "order_items": ("order_id",),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
}

MART = _struct(
    ("user_id", T.StringType()),
    ("region", T.StringType()),
    ("first_order_ts", T.TimestampNTZType()),
    ("last_order_ts", T.TimestampNTZType()),
    ("lifetime", INTERVAL),
    ("total_orders", T.LongType()),
    ("avg_order_rating", T.DoubleType()),
    ("num_orders_with_rating", T.LongType()),
    ("num_canceled_orders", T.LongType()),
    ("canceled_orders_ratio", T.DoubleType()),
    ("total_order_costs", MONEY_TOTAL),
    ("avg_order_cost", MONEY_TOTAL),
    ("num_installment_orders", T.LongType()),
    ("num_orders_with_promo", T.LongType()),
    ("used_money_transfer", T.IntegerType()),
    ("used_installments", T.IntegerType()),
    ("used_cancel", T.IntegerType()),
)

MART_COLUMNS: tuple[str, ...] = tuple(MART.fieldNames())
MART_KEY = ("user_id", "region")
