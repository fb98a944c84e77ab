"""Per-order payment, cost and rating facts as a streaming aggregation.

Orders, items, payments and reviews arrive on one stream. Every fact of an
order is a combination of per-order partial aggregates (sums, counts, a
minimum over the payment ordering, maxima), so Spark keeps them in its state
store keyed by ``order_id`` and updates only the orders a micro-batch
touches; a late item, payment or review just updates its order. Changed
orders are merged into a stored table keyed by ``order_id``. There is no
watermark: no row is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.config import MartConfig
from martlet.operators.orders import child_fact_aggregates, fact_columns
from martlet.streaming.counts import KeyedCountSink
from martlet.streaming.sources import TABLE_COLUMN, envelope_stream

ORDER_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def order_fact_partials(rows: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """Per-order aggregates over envelope rows of the four tables: the
    order's status and the child-table aggregates shared with the batch
    order facts."""
    table = F.col(TABLE_COLUMN)
    return rows.where(table.isin(*ORDER_TABLES)).groupBy("order_id").agg(
        F.max(F.when(table == F.lit("shop_orders"), F.col("order_status"))).alias("order_status"),
        *child_fact_aggregates(config),
    )


def finish_order_facts(partials: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """The order facts of paid orders from their aggregates."""
    facts = partials.where(F.col("payment_rows") > 0).select("order_id", *fact_columns(config))
    return facts.select(
        "order_id",
        "first_payment_type",
        "used_promo_in_order",
        "used_installments_in_order",
        "total_price",
        "avg_review_score",
    )


def start_order_facts(
    spark: SparkSession,
    inputs: dict[str, str],
    root: str,
    config: MartConfig = MartConfig(),
    max_files_per_trigger: int = 1,
) -> tuple[StreamingQuery, KeyedCountSink]:
    """Stream the four order tables (table -> folder) into order facts
    stored under ``root``."""
    stream = envelope_stream(spark, {t: p for t, p in inputs.items() if t in ORDER_TABLES}, max_files_per_trigger)
    facts = finish_order_facts(order_fact_partials(stream, config), config)
    sink = KeyedCountSink(spark, f"{root}/order_facts", ["order_id"])
    query = (
        facts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .queryName("martlet_order_facts")
        .start()
    )
    return query, sink
