"""Running counts from the orders stream, kept in stored tables.

Daily status counts and cancellation counts are streaming aggregations:
Spark keeps the running count per key in its state store and emits the keys
a micro-batch changed, which are merged into a stored table keyed the same
way. Region order counts need orders and buyer records to meet in either
order, so they are kept by :func:`add_region_matches` over landed rows.
There is no watermark anywhere: late rows update their key like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.config import Labels
from martlet.functions.columns import global_row_number
from martlet.operators.customers import orders_with_buyers
from martlet.plans.incremental import Landing, add_region_matches
from martlet.sources.versioned import VersionedTable
from martlet.streaming.sources import envelope_stream, split_envelope, table_stream


class KeyedCountSink:
    """A stored table of counts per key, merged from update-mode batches."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.table = VersionedTable(spark, root)
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        latest = self.table.latest_version()
        if latest is not None and latest >= batch_id:
            return
        self.table.upsert(batch, self.keys, batch_id, latest)

    def read(self) -> DataFrame | None:
        return self.table.read()


def _start(counts: DataFrame, sink: KeyedCountSink, checkpoint: str, name: str) -> StreamingQuery:
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .start()
    )


def daily_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per purchase date and exact status text, null included."""
    return orders.groupBy(
        F.to_date("order_purchase_ts").alias("purchase_date"), F.col("order_status")
    ).agg(F.count(F.lit(1)).alias("orders"))


def start_daily_status_counts(
    spark: SparkSession, orders_path: str, root: str, max_files_per_trigger: int = 1
) -> tuple[StreamingQuery, KeyedCountSink]:
    """Stream the orders folder into daily status counts stored under ``root``."""
    sink = KeyedCountSink(spark, f"{root}/daily_status_counts", ["purchase_date", "order_status"])
    counts = daily_status_counts(table_stream(spark, orders_path, "shop_orders", max_files_per_trigger))
    return _start(counts, sink, f"{root}/_checkpoint", "martlet_daily_status_counts"), sink


def user_cancellation_counts(orders: DataFrame, buyers: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Cancelled orders per (region, user_id); orders without a buyer record
    are left out."""
    return (
        orders_with_buyers(orders.where(F.col("order_status") == F.lit(labels.cancelled)), buyers)
        .groupBy("region", "user_id")
        .agg(F.count(F.lit(1)).alias("num_canceled_orders"))
    )


def start_user_cancellations(
    spark: SparkSession,
    orders_path: str,
    buyers: DataFrame,
    root: str,
    labels: Labels = Labels(),
    max_files_per_trigger: int = 1,
) -> tuple[StreamingQuery, KeyedCountSink]:
    """Stream the orders folder against the buyers table into cancellation
    counts stored under ``root``."""
    sink = KeyedCountSink(spark, f"{root}/user_cancellations", ["region", "user_id"])
    orders = table_stream(spark, orders_path, "shop_orders", max_files_per_trigger)
    counts = user_cancellation_counts(orders, buyers, labels)
    return _start(counts, sink, f"{root}/_checkpoint", "martlet_user_cancellations"), sink


class RegionOrderCounts:
    """Running order counts per region from the orders and buyers streams."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.counts = VersionedTable(spark, f"{self.root}/region_counts")
        self.landing = Landing(spark, f"{self.root}/landing")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        latest = self.counts.latest_version()
        if latest is not None and latest >= batch_id:
            return
        tables = split_envelope(batch)
        self.landing.land(batch_id, tables)
        landed_rows = self.landing.envelope()
        landed = self.landing.sources(batch_id, landed_rows)
        before = self.landing.sources(latest, landed_rows) if latest is not None else None
        previous = self.counts.read(latest) if latest is not None else None
        self.counts.commit(add_region_matches(previous, tables, landed, before), batch_id)

    def start(self, orders_path: str, buyers_path: str, max_files_per_trigger: int = 1) -> StreamingQuery:
        inputs = {"shop_orders": orders_path, "buyers": buyers_path}
        stream = envelope_stream(self.spark, inputs, max_files_per_trigger)
        return (
            stream.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .queryName("martlet_region_order_counts")
            .start()
        )

    def ranked(self) -> DataFrame:
        """Current counts with their rank: count descending, then region in
        code-point order with null last."""
        counts = self.counts.read()
        if counts is None:
            counts = self.spark.createDataFrame([], "region string, cnt long")
        return global_row_number(counts.select("region", "cnt"), F.desc("cnt"), F.asc_nulls_last("region"))


# Reference SQL over the source tables for the final state of each count.
DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(order_purchase_ts AS DATE) AS purchase_date, order_status, CAST(count(*) AS BIGINT) AS orders
FROM shop_orders
GROUP BY 1, 2
"""

REGION_ORDER_COUNTS_SQL = """
SELECT region, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, region ASC NULLS LAST) AS INTEGER) AS rank
FROM (
  SELECT b.region, CAST(count(*) AS BIGINT) AS cnt
  FROM shop_orders o JOIN buyers b USING (buyer_id)
  GROUP BY b.region
) counts
"""
