"""Reports on the marketplace itself: deliveries, sellers and product pairs.

Tables are reduced to one row per order, or per order and seller, before they
are joined, so no join multiplies rows and a busy seller or region only sends
partial aggregates through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import MartConfig
from martlet.functions.columns import is_label
from martlet.operators.orders import order_cost, order_rating
from martlet.sources.tables import SourceTables


def _days(start: str, end: str) -> Column:
    """Time from one timestamp to another in days of 86,400 seconds."""
    micros = F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))
    return micros / F.lit(86_400_000_000)


def _share(flag: Column) -> Column:
    """Share of true among the non-null values of ``flag``; null if there are none."""
    return F.avg(flag.cast("int"))


def delivery_performance(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """Per region and purchase month: delivered orders, mean days of each leg of
    the delivery, share of late orders, and the mean ratings of late and of
    punctual orders.

    Covers delivered orders with a delivery time and a buyer record. A null
    region is a region too. Legs with a missing time are left out of their mean,
    and orders without an estimate are neither late nor punctual.
    """
    delivered = sources.orders.where(
        is_label("order_status", config.labels.delivered) & F.col("order_delivered_ts").isNotNull()
    )
    late = F.to_date("order_delivered_ts") > F.col("order_estimated_delivery_dt")
    legs = delivered.select(
        "order_id",
        "buyer_id",
        F.trunc("order_purchase_ts", "month").alias("month"),
        _days("order_purchase_ts", "order_approved_at").alias("approval_days"),
        _days("order_approved_at", "order_delivered_carrier_ts").alias("handover_days"),
        _days("order_delivered_carrier_ts", "order_delivered_ts").alias("transit_days"),
        _days("order_purchase_ts", "order_delivered_ts").alias("delivery_days"),
        late.alias("late"),
    )
    rated = legs.join(order_rating(sources.orders, sources.reviews, config), "order_id", "left")
    rating = F.col("avg_review_score")
    return (
        rated.join(sources.buyers.select("buyer_id", "region"), "buyer_id")
        .groupBy("region", "month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            *[F.avg(leg).alias(leg) for leg in ("approval_days", "handover_days", "transit_days", "delivery_days")],
            _share(F.col("late")).alias("late_ratio"),
            F.avg(F.when(F.col("late"), rating)).alias("rating_late"),
            F.avg(F.when(~F.col("late"), rating)).alias("rating_punctual"),
        )
    )


def seller_scorecard(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """Per seller: orders by outcome, distinct customers, revenue from delivered
    orders, share of orders shipped late, and mean rating.

    An order with items of several sellers counts once for each of them. It
    ships late if the carrier got it after the seller's earliest shipping limit.
    Items of unknown orders are ignored.
    """
    labels = config.labels
    sold = sources.items.groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("price"), F.min("shipping_limit_date").alias("ship_by")
    )
    facts = (
        sources.orders.select("order_id", "buyer_id", "order_status", F.to_date("order_delivered_carrier_ts").alias("shipped"))
        .join(order_rating(sources.orders, sources.reviews, config), "order_id", "left")
        .join(sources.buyers.select("buyer_id", "user_id"), "buyer_id", "left")
    )
    delivered = is_label("order_status", labels.delivered)
    # First per seller and person, which makes the distinct count a plain count
    # and spreads a busy seller over many tasks.
    per_person = (
        sold.join(facts, "order_id")
        .groupBy("seller_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(delivered).alias("delivered_orders"),
            F.count_if(is_label("order_status", labels.cancelled)).alias("canceled_orders"),
            F.sum(F.when(delivered, F.col("price"))).alias("revenue"),
            F.count("shipped").alias("shipped"),
            F.count_if(F.col("shipped") > F.col("ship_by")).alias("late"),
            F.sum("avg_review_score").alias("ratings"),
            F.count("avg_review_score").alias("rated"),
        )
    )
    return per_person.groupBy("seller_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("delivered_orders").alias("delivered_orders"),
        F.sum("canceled_orders").alias("canceled_orders"),
        F.count("user_id").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.try_divide(F.sum("late"), F.sum("shipped")).alias("late_ratio"),
        F.try_divide(F.sum("ratings"), F.sum("rated")).alias("avg_rating"),
    )


def _spend_by_order(items: DataFrame, described: DataFrame, key: str, label: str) -> DataFrame:
    """Items per order and ``label``, a column of ``described`` found by ``key``:
    order_id, the label (null if unknown), price and delivery totals."""
    labels = described.groupBy(key).agg(F.min(label).alias("label"))
    return items.join(labels, key, "left").groupBy("order_id", "label").agg(
        F.sum("price").alias("price"), F.sum("delivery_cost").alias("delivery")
    )


def _costed_orders(sources: SourceTables, config: MartConfig) -> DataFrame:
    """Delivered orders whose cost is known, with their buyer's person and region."""
    costed = order_cost(sources.orders, sources.items, config.labels).where("total_price IS NOT NULL").select("order_id")
    orders = sources.orders.select(
        "order_id", "buyer_id", "order_delivered_carrier_ts", "order_delivered_ts", "order_estimated_delivery_dt"
    )
    buyers = sources.buyers.select("buyer_id", "user_id", "region")
    return orders.join(costed, "order_id", "left_semi").join(buyers, "buyer_id", "left")


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(18,2)")


def category_spend(sources: SourceTables, products: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """Per product category and buyer region: orders, distinct customers, spend,
    its share of the region's spend, and mean rating of the orders.

    Covers delivered orders whose cost is known. An order counts once for each
    category in it. A missing category or region is a group of its own.
    """
    sold = _spend_by_order(sources.items, products, "product_id", "category")
    orders = _costed_orders(sources, config).join(order_rating(sources.orders, sources.reviews, config), "order_id", "left")
    # First per person, which makes the distinct count a plain count and spreads
    # a large category over many tasks.
    per_person = (
        sold.join(orders, "order_id")
        .groupBy("label", "region", "user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price").alias("price"),
            F.sum("delivery").alias("delivery"),
            F.sum("avg_review_score").alias("ratings"),
            F.count("avg_review_score").alias("rated"),
        )
    )
    spend = per_person.groupBy(F.col("label").alias("category"), "region").agg(
        F.sum("orders").alias("orders"),
        F.count("user_id").alias("customers"),
        _total("price").alias("price_total"),
        _total("delivery").alias("delivery_total"),
        F.try_divide(F.sum("ratings"), F.sum("rated")).alias("avg_rating"),
    )
    own = F.col("price_total") + F.col("delivery_total")
    # One row per category remains in each region.
    share = F.try_divide(own.cast("double"), F.sum(own).over(Window.partitionBy("region")).cast("double"))
    return spend.select("category", "region", "orders", "customers", "price_total", "delivery_total", share.alias("region_share"), "avg_rating")


def shipping_lanes(sources: SourceTables, sellers: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """Per seller region and buyer region: orders, spend, mean days in transit and
    share of late orders.

    Covers delivered orders whose cost is known. An order counts once for each
    region that it ships from. A missing region is a group of its own.
    """
    sold = _spend_by_order(sources.items, sellers, "seller_id", "region")
    orders = _costed_orders(sources, config).select(
        "order_id",
        F.col("region").alias("buyer_region"),
        _days("order_delivered_carrier_ts", "order_delivered_ts").alias("transit_days"),
        (F.to_date("order_delivered_ts") > F.col("order_estimated_delivery_dt")).alias("late"),
    )
    return (
        sold.join(orders, "order_id")
        .groupBy(F.col("label").alias("seller_region"), "buyer_region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _total("price").alias("price_total"),
            _total("delivery").alias("delivery_total"),
            F.avg("transit_days").alias("transit_days"),
            _share(F.col("late")).alias("late_ratio"),
        )
    )


def product_bundles(sources: SourceTables, config: MartConfig = MartConfig(), k: int = 5) -> DataFrame:
    """For each product, the ``k`` products most often bought in the same
    delivered order, with confidence and lift.

    Ties go to the lower companion id. Pairs are formed within an order, whose
    number of distinct products is small, and counted before they are ranked.
    """
    delivered = sources.orders.where(is_label("order_status", config.labels.delivered)).select("order_id")
    baskets = (
        sources.items.join(delivered, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("products"))
    )
    counts = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("product_orders"))
    with_companions = baskets.where(F.size("products") > 1).select(F.explode("products").alias("product_id"), "products")
    together = (
        with_companions.select("product_id", F.explode("products").alias("companion_id"))
        .where("product_id != companion_id")
        .groupBy("product_id", "companion_id")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    top = together.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    companions = counts.select(F.col("product_id").alias("companion_id"), F.col("product_orders").alias("companion_orders"))
    confidence = F.col("orders_together") / F.col("product_orders")
    # Symmetric in both products, so that both directions give the same number.
    lift = F.col("orders_together") * F.col("all_orders") / (F.col("product_orders") * F.col("companion_orders"))
    return (
        top.join(counts, "product_id")
        .join(companions, "companion_id")
        .withColumn("all_orders", baskets.agg(F.count(F.lit(1))).scalar())
        .select(
            "product_id",
            "companion_id",
            "position",
            "orders_together",
            "product_orders",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


# Reference SQL over the source tables, for tests.
_COSTED_SQL = """
WITH costed AS (
  SELECT order_id FROM order_items
  GROUP BY order_id HAVING sum(price) + sum(delivery_cost) IS NOT NULL
), delivered AS (
  SELECT o.*, b.user_id, b.region
  FROM shop_orders o LEFT JOIN buyers b ON b.buyer_id = o.buyer_id
  WHERE o.order_status = 'Доставлено' AND o.order_id IN (SELECT order_id FROM costed)
)"""

CATEGORY_SPEND_SQL = _COSTED_SQL + """, scores AS (
  SELECT order_id, avg(CASE WHEN review_score > 5 THEN review_score // 10 ELSE review_score END) AS rating
  FROM order_reviews GROUP BY order_id
), sold AS (
  SELECT p.category, d.region, d.order_id, d.user_id, i.price, i.delivery_cost
  FROM order_items i JOIN delivered d ON d.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = i.product_id
), rated AS (
  SELECT s.category, s.region, avg(rating) AS avg_rating
  FROM (SELECT DISTINCT category, region, order_id FROM sold) s LEFT JOIN scores ON scores.order_id = s.order_id
  GROUP BY ALL
), spend AS (
  SELECT category, region, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
         coalesce(sum(price), 0) AS price_total, coalesce(sum(delivery_cost), 0) AS delivery_total
  FROM sold GROUP BY ALL
)
SELECT s.category, s.region, orders, customers, price_total, delivery_total,
       (price_total + delivery_total) / nullif(sum(price_total + delivery_total) OVER (PARTITION BY s.region), 0) AS region_share,
       avg_rating
FROM spend s JOIN rated r ON r.category IS NOT DISTINCT FROM s.category AND r.region IS NOT DISTINCT FROM s.region
"""

SHIPPING_LANES_SQL = _COSTED_SQL + """, sold AS (
  SELECT s.region AS seller_region, d.region AS buyer_region, d.order_id, i.price, i.delivery_cost,
         epoch_us(order_delivered_ts - order_delivered_carrier_ts) / 86400000000 AS days,
         CAST(CAST(order_delivered_ts AS DATE) > order_estimated_delivery_dt AS INTEGER) AS late
  FROM order_items i JOIN delivered d ON d.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT * FROM sellers) s ON s.seller_id = i.seller_id
), spend AS (
  SELECT seller_region, buyer_region, coalesce(sum(price), 0) AS price_total, coalesce(sum(delivery_cost), 0) AS delivery_total
  FROM sold GROUP BY ALL
), times AS (
  SELECT seller_region, buyer_region, count(*) AS orders, avg(days) AS transit_days, avg(late) AS late_ratio
  FROM (SELECT DISTINCT seller_region, buyer_region, order_id, days, late FROM sold) GROUP BY ALL
)
SELECT s.seller_region, s.buyer_region, orders, price_total, delivery_total, transit_days, late_ratio
FROM spend s JOIN times t ON t.seller_region IS NOT DISTINCT FROM s.seller_region
  AND t.buyer_region IS NOT DISTINCT FROM s.buyer_region
"""
