"""Analyses over the feature table and the order data: targeting segments,
per-region rankings, retention, payment mixes and cost quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import Labels, MartConfig, ReportConfig
from martlet.functions.columns import band_label, is_closed, is_label
from martlet.operators.customers import orders_with_buyers, region_order_counts, scope_regions
from martlet.operators.orders import order_cost
from martlet.operators.payments import order_payment_profile
from martlet.operators.reports import frequency_segments, with_segment
from martlet.schemas import MART_COLUMNS
from martlet.sources.tables import SourceTables


def mart_preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` feature rows by user_id, then region."""
    return mart.orderBy("user_id", F.asc_nulls_last("region")).limit(n).select(*MART_COLUMNS)


def segment_membership(mart: DataFrame, config: ReportConfig = ReportConfig()) -> DataFrame:
    """The order-count band of every feature row, for targeting."""
    return with_segment(mart, config).select("user_id", "region", "segment", "total_orders", "total_order_costs")


def frequency_segments_by_region(mart: DataFrame, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Order-count bands computed separately for each region."""
    return frequency_segments(mart, config, by=("region",)).select(
        "region", "segment", "total_users", "avg_orders", "avg_costs"
    )


def frequency_segments_per_person(mart: DataFrame, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Order-count bands over persons: each person's orders and costs are
    summed over regions first."""
    persons = mart.groupBy("user_id").agg(
        F.sum("total_orders").alias("orders"),
        F.sum("total_order_costs").alias("costs"),
    )
    return (
        persons.withColumn("segment", band_label("orders", config.segment_upper_bounds, config.segment_labels))
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            F.avg(F.col("orders").cast("double")).alias("avg_orders"),
            F.avg(F.try_divide(F.col("costs").cast("double"), F.col("orders").cast("double"))).alias("avg_costs"),
        )
    )


def multi_region_customers(mart: DataFrame) -> DataFrame:
    """Persons with feature rows in at least two regions."""
    return (
        mart.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("regions"),
            F.sum("total_orders").alias("total_orders"),
            F.min("first_order_ts").alias("first_order_ts"),
        )
        .where(F.col("regions") >= 2)
    )


def cancel_ratio_anomalies(mart: DataFrame) -> DataFrame:
    """Feature rows whose cancellation ratio exceeds 1: their unpaid cancelled
    orders outnumber the counted orders."""
    return mart.where(F.col("canceled_orders_ratio") > 1).select(*MART_COLUMNS)


def top_customers_per_region(mart: DataFrame, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Per region, the ``top_k`` rows with at least ``min_orders`` orders and
    the highest average order cost, ranked 1, 2, ... without gaps.

    The rank filter lets Spark cut each partition to ``top_k`` rows per region
    before the shuffle, so a region holding most rows costs no more than a
    small one.
    """
    w = Window.partitionBy("region").orderBy(F.desc_nulls_first("avg_order_cost"), F.asc("user_id"))
    return (
        mart.where(F.col("total_orders") >= config.min_orders)
        .select("region", "user_id", "avg_order_cost", "total_orders", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= config.top_k)
        .select("region", "rank", "user_id", "avg_order_cost", "total_orders")
    )


def _counted_orders(sources: SourceTables, config: MartConfig) -> DataFrame:
    """The closed and paid orders of the covered regions, with their buyers.
    Only whether an order was paid matters, not its items and reviews."""
    placed = orders_with_buyers(sources.orders, sources.buyers)
    covered = scope_regions(placed, region_order_counts(sources.orders, sources.buyers), config.top_regions)
    closed = covered.where(is_closed("order_status", config.labels))
    return closed.join(sources.payments.select("order_id"), "order_id", "left_semi")


def cohort_retention(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """Per monthly first-order cohort, how many customer-region pairs order
    again in each later month, over counted orders of the covered regions.

    Orders are first reduced to distinct (pair, month) rows, so the window
    that finds each pair's first month sees at most one row per month.
    """
    months = (
        _counted_orders(sources, config)
        .select("user_id", "region", F.trunc("order_purchase_ts", "month").alias("order_month"))
        .distinct()
    )
    pair = Window.partitionBy("user_id", "region")
    with_cohort = months.withColumn("cohort_month", F.min("order_month").over(pair)).select(
        "cohort_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("month_offset"),
    )
    active = with_cohort.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_pairs"))
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_pairs"))).over(cohort)
    return active.select("cohort_month", "month_offset", "active_pairs", size.alias("cohort_size"))


def segment_migration(
    sources: SourceTables, config: MartConfig = MartConfig(), report: ReportConfig = ReportConfig()
) -> DataFrame:
    """Per month, how many customers were in which order-count band at its end and
    at the end of the month before (null before their first counted order).

    Covers every month from the first counted order to the last. Orders without a
    purchase time belong to no month and are left out. Customers are reduced to
    the months in which they ordered; those who keep their band in between are
    worked out from these changes, not listed month by month.
    """
    monthly = (
        _counted_orders(sources, config)
        .where(F.col("order_purchase_ts").isNotNull())
        .groupBy("user_id", "region", F.trunc("order_purchase_ts", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    so_far = F.sum("orders").over(Window.partitionBy("user_id", "region").orderBy("month"))

    def band(orders: Column) -> Column:
        return F.when(orders > 0, band_label(orders, report.segment_upper_bounds, report.segment_labels))

    banded = monthly.withColumn("after", so_far).select(
        "month", band(F.col("after") - F.col("orders")).alias("old"), band(F.col("after")).alias("new")
    )
    changes = banded.groupBy("month", "old", "new").agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per month and pair of bands, whatever the number of orders.
    changes = changes.withColumn("last", F.max("month").over(Window.partitionBy()))
    months = F.sequence("month", "last", F.expr("INTERVAL 1 MONTH"))

    def counted(month: Column, old: str, new: str, n: Column) -> Column:
        return F.struct(month.alias("month"), F.col(old).alias("from_segment"), F.col(new).alias("to_segment"), n.alias("n"))

    moved = F.array(counted(F.col("month"), "old", "new", F.col("n")))
    stay_in_new = F.transform(F.filter(months, lambda m: m > F.col("month")), lambda m: counted(m, "new", "new", F.col("n")))
    left_old = F.transform(F.when(F.col("old").isNotNull(), months).otherwise(F.array().cast("array<date>")), lambda m: counted(m, "old", "old", -F.col("n")))
    return (
        changes.select(F.inline(F.concat(moved, stay_in_new, left_old)))
        .groupBy("month", "from_segment", "to_segment")
        .agg(F.sum("n").alias("customers"))
        .where("customers > 0")
    )


def region_month_orders(orders: DataFrame, buyers: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Orders per region and purchase month, with delivered and cancelled
    counts; near spellings count only in the total."""
    ob = orders_with_buyers(orders, buyers)
    return ob.groupBy(
        "region",
        F.year("order_purchase_ts").alias("year"),
        F.month("order_purchase_ts").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_label("order_status", labels.delivered)).alias("delivered"),
        F.count_if(is_label("order_status", labels.cancelled)).alias("cancelled"),
    )


def first_payment_type_mix(sources: SourceTables, labels: Labels = Labels()) -> DataFrame:
    """Share of paid orders by first payment type within each region."""
    profile = order_payment_profile(sources.payments, labels).select("order_id", "first_payment_type")
    counts = (
        orders_with_buyers(sources.orders, sources.buyers)
        .join(profile, "order_id", "inner")
        .groupBy("region", "first_payment_type")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    # One row per (region, type): a small frame, so the per-region total is
    # a window over already aggregated rows.
    total = F.sum("orders").over(Window.partitionBy("region"))
    return counts.select(
        "region", "first_payment_type", "orders", (F.col("orders").cast("double") / total).alias("share")
    )


def order_cost_quantiles(sources: SourceTables, labels: Labels = Labels(), accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivered order cost
    per named region, with the exact number of orders.

    With the default accuracy, the rank of each returned value is within
    orders / 10000 of the exact rank, and the value is one of the region's.
    """
    costs = order_cost(sources.orders, sources.items, labels).where(F.col("total_price").isNotNull())
    regions = orders_with_buyers(sources.orders, sources.buyers).select("order_id", "region")
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], accuracy)
    return (
        costs.join(regions, "order_id", "inner")
        .where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "region",
            "orders",
            F.col("q")[0].cast("decimal(18,2)").alias("p50"),
            F.col("q")[1].cast("decimal(18,2)").alias("p90"),
            F.col("q")[2].cast("decimal(18,2)").alias("p99"),
        )
    )


# Reference SQL, for tests. Queries over the feature table read a relation
# named product_user_features; the others read the source tables.
MULTI_REGION_CUSTOMERS_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS regions, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       min(first_order_ts) AS first_order_ts
FROM product_user_features
GROUP BY user_id
HAVING count(*) >= 2
"""

CANCEL_RATIO_ANOMALIES_SQL = """
SELECT * FROM product_user_features WHERE canceled_orders_ratio > 1
"""

MART_PREVIEW_SQL = """
SELECT * FROM product_user_features ORDER BY user_id, region LIMIT 10
"""

TOP_CUSTOMERS_PER_REGION_SQL = """
SELECT region, CAST(rank AS INTEGER) AS rank, user_id, avg_order_cost, total_orders
FROM (
  SELECT region, user_id, avg_order_cost, total_orders,
         row_number() OVER (PARTITION BY region ORDER BY avg_order_cost DESC NULLS FIRST, user_id) AS rank
  FROM product_user_features
  WHERE total_orders >= 3
) ranked
WHERE rank <= 15
"""

REGION_MONTH_ORDERS_SQL = """
SELECT b.region,
       CAST(extract(YEAR FROM o.order_purchase_ts) AS INTEGER) AS year,
       CAST(extract(MONTH FROM o.order_purchase_ts) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE o.order_status = 'Доставлено') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE o.order_status = 'Отменено') AS BIGINT) AS cancelled
FROM shop_orders o
JOIN buyers b USING (buyer_id)
GROUP BY 1, 2, 3
"""
