"""Order-level payment facts: first payment type, promo flag, installment flag.

All three come from one aggregation of the payments table by ``order_id``.
A per-order window would send every payment of an order to one task; the
aggregation combines map-side first, so an order with a huge number of
payment rows costs no more than one with a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.config import Labels
from martlet.functions.columns import is_label


def payment_rows(payments: DataFrame) -> DataFrame:
    """The four payment columns the feature table uses."""
    return payments.select("order_id", "payment_sequential", "payment_type", "payment_installments")


def _first_payment_key() -> F.Column:
    # Lowest payment number first, null numbers after all numbers; ties by
    # payment type in code-point order with a null type last. The struct
    # compares field by field, so its minimum is the first payment.
    return F.struct(
        F.col("payment_sequential").isNull().alias("seq_missing"),
        F.col("payment_sequential").alias("seq"),
        F.col("payment_type").isNull().alias("type_missing"),
        F.col("payment_type").alias("payment_type"),
    )


def order_payment_profile(payments: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """One row per distinct ``order_id`` of the payments table.

    Columns: order_id, first_payment_type, used_promo_in_order (1 if any
    payment is exactly the promo-code label), used_installments_in_order
    (1 if the largest non-null installment count exceeds 1).
    Repeated payment rows change nothing.
    """
    rows = payment_rows(payments)
    return rows.groupBy("order_id").agg(
        F.min(_first_payment_key()).getField("payment_type").alias("first_payment_type"),
        F.max(F.when(is_label("payment_type", labels.promo), 1).otherwise(0)).alias("used_promo_in_order"),
        F.when(F.max("payment_installments") > 1, 1).otherwise(0).alias("used_installments_in_order"),
    )


def first_payment(payments: DataFrame) -> DataFrame:
    """Payment type of each order's lowest-numbered payment."""
    return order_payment_profile(payments).select("order_id", "first_payment_type")


def order_promo_flag(payments: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """1 for a paid order with a promo-code payment, else 0."""
    return order_payment_profile(payments, labels).select("order_id", "used_promo_in_order")


def order_installment_flag(payments: DataFrame) -> DataFrame:
    """1 for a paid order with a payment in more than one installment, else 0."""
    return order_payment_profile(payments).select("order_id", "used_installments_in_order")


# Reference SQL over the source tables, for tests.
PAYMENT_ROWS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments FROM order_payments
"""
