"""Order-level facts: delivered cost, repaired review scores, and the one
wide row per order that the feature table is rolled up from.

Payments, items and reviews are stacked into one narrow frame and
aggregated together by ``order_id`` before any join, so no join multiplies
rows, the three tables need a single shuffle of map-side partial aggregates,
and the orders meet all of their facts in one join on ``order_id``. The
single-table operators (order cost, review totals) aggregate their own table
the same way before a semi join to the orders they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.config import Labels, MartConfig
from martlet.functions.columns import is_closed, is_label, repaired_score
from martlet.sources.envelope import TABLE_COLUMN
from martlet.sources.tables import SourceTables


def item_totals(items: DataFrame) -> DataFrame:
    """Per order with items: sum of prices plus sum of delivery charges.

    Each sum skips nulls; if either column is null on every row, the total is
    null. Repeated item rows count again. Exact decimals.
    """
    return items.groupBy("order_id").agg(
        (F.sum("price") + F.sum("delivery_cost")).cast("decimal(18,2)").alias("total_price")
    )


def review_scores(reviews: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """Per reviewed order: sum and count of repaired non-null scores."""
    score = repaired_score("review_score", config.max_score, config.score_divisor)
    return reviews.groupBy("order_id").agg(
        F.sum(score).alias("total_score"),
        F.count(score).alias("count_review"),
    )


def _mean_score(total: str = "total_score", count: str = "count_review") -> F.Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))


def order_cost(orders: DataFrame, items: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Cost of each delivered order that has items: order_id, total_price."""
    delivered = orders.where(is_label("order_status", labels.delivered)).select("order_id")
    return item_totals(items).join(delivered, "order_id", "left_semi")


def review_totals(orders: DataFrame, reviews: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """Per closed order with reviews: total_score (null when all scores are
    null) and count_review (non-null scores)."""
    closed = orders.where(is_closed("order_status", config.labels)).select("order_id")
    return review_scores(reviews, config).join(closed, "order_id", "left_semi")


def order_rating(orders: DataFrame, reviews: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """Mean repaired score of each closed order with reviews, as a double;
    null when all of its scores are null."""
    return review_totals(orders, reviews, config).select("order_id", _mean_score().alias("avg_review_score"))


def order_facts(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """One row per paid order: payment profile, delivered cost, mean rating.

    Cost is kept only for delivered orders and rating only for closed ones;
    orders missing from the orders table have neither.
    """
    status = sources.orders.select("order_id", "order_status")
    facts = child_facts(sources, config).where(F.col("payment_rows") > 0).join(status, "order_id", "left")
    return facts.select("order_id", *fact_columns(config)).select(
        "order_id",
        "first_payment_type",
        "used_promo_in_order",
        "used_installments_in_order",
        "total_price",
        "avg_review_score",
    )


# Columns of the narrow frame that carries the rows of the three child
# tables together, tagged by table name.
_CHILD_COLUMNS = {
    "order_payments": ("payment_sequential", "payment_type", "payment_installments"),
    "order_items": ("price", "delivery_cost"),
    "order_reviews": ("review_score",),
}
TABLE_TAG = TABLE_COLUMN


def child_rows(sources: SourceTables) -> DataFrame:
    """Payments, items and reviews as one narrow frame: order_id, the table
    name, and each table's own columns (null on the others' rows)."""
    frames = {"order_payments": sources.payments, "order_items": sources.items, "order_reviews": sources.reviews}
    types = {f.name: f.dataType for df in frames.values() for f in df.schema.fields}
    columns = [c for cols in _CHILD_COLUMNS.values() for c in cols]
    parts = []
    for table, df in frames.items():
        parts.append(
            df.select(
                "order_id",
                F.lit(table).alias(TABLE_TAG),
                *[(F.col(c) if c in _CHILD_COLUMNS[table] else F.lit(None).cast(types[c])).alias(c) for c in columns],
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def child_fact_aggregates(config: MartConfig = MartConfig()) -> list[F.Column]:
    """Per-order aggregates over tagged child rows. Every one combines
    map-side, so they need a single shuffle by order_id together."""
    labels = config.labels
    tag = F.col(TABLE_TAG)
    is_payment = tag == F.lit("order_payments")
    is_item = tag == F.lit("order_items")
    is_review = tag == F.lit("order_reviews")
    first_key = F.struct(
        F.col("payment_sequential").isNull().alias("seq_missing"),
        F.col("payment_sequential").alias("seq"),
        F.col("payment_type").isNull().alias("type_missing"),
        F.col("payment_type").alias("payment_type"),
    )
    score = repaired_score("review_score", config.max_score, config.score_divisor)
    return [
        F.count_if(is_payment).alias("payment_rows"),
        F.min(F.when(is_payment, first_key)).getField("payment_type").alias("first_payment_type"),
        F.max(F.when(is_payment, F.when(is_label("payment_type", labels.promo), 1).otherwise(0))).alias(
            "used_promo_in_order"
        ),
        F.max(F.when(is_payment, F.col("payment_installments"))).alias("max_installments"),
        F.count_if(is_item).alias("item_rows"),
        F.sum(F.when(is_item, F.col("price"))).alias("price_sum"),
        F.sum(F.when(is_item, F.col("delivery_cost"))).alias("delivery_sum"),
        F.count_if(is_review).alias("review_rows"),
        F.sum(F.when(is_review, score)).alias("total_score"),
        F.count(F.when(is_review, score)).alias("count_review"),
    ]


def child_facts(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """One row per order_id found in payments, items or reviews, with the
    aggregates of :func:`child_fact_aggregates`."""
    return child_rows(sources).groupBy("order_id").agg(*child_fact_aggregates(config))


def fact_columns(config: MartConfig = MartConfig(), status: str = "order_status") -> list[F.Column]:
    """Order facts from the child aggregates and the order's status:
    has_payment, the payment profile, delivered cost, has_review, rating and
    whether the order counts for the feature table."""
    labels = config.labels
    has_payment = F.when(F.col("payment_rows") > 0, 1).otherwise(0)
    paid = F.col("payment_rows") > 0
    return [
        has_payment.alias("has_payment"),
        F.when(paid, F.col("first_payment_type")).alias("first_payment_type"),
        F.when(paid, F.col("used_promo_in_order").cast("int")).alias("used_promo_in_order"),
        F.when(paid, F.when(F.col("max_installments") > 1, 1).otherwise(0)).alias("used_installments_in_order"),
        F.when(
            is_label(status, labels.delivered) & (F.col("item_rows") > 0),
            (F.col("price_sum") + F.col("delivery_sum")).cast("decimal(18,2)"),
        ).alias("total_price"),
        F.when(F.col("review_rows") > 0, 1).otherwise(0).alias("has_review"),
        F.when(is_closed(status, labels) & (F.col("review_rows") > 0), _mean_score()).alias("avg_review_score"),
        F.when(is_closed(status, labels) & paid, 1).otherwise(0).alias("counted"),
    ]


def attach_order_facts(orders: DataFrame, sources: SourceTables, config: MartConfig) -> DataFrame:
    """Add payment, cost and review facts to a frame of orders.

    ``orders`` holds at least order_id and order_status, one row per order.
    Adds has_payment, first_payment_type, used_promo_in_order,
    used_installments_in_order, total_price, has_review, avg_review_score and
    counted, each defined as in :func:`order_enriched`. The three child
    tables are aggregated together in one pass and meet the orders in one
    join.
    """
    joined = orders.join(child_facts(sources, config), "order_id", "left")
    return joined.select(*orders.columns, *fact_columns(config))


def order_enriched(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """One wide row per order: buyer, region, payment profile, cost, rating,
    and whether the order counts for the feature table (closed and paid)."""
    orders = sources.orders.select("order_id", "buyer_id", "order_status", "order_purchase_ts")
    with_buyer = orders.join(sources.buyers.select("buyer_id", "user_id", "region"), "buyer_id", "left")
    enriched = attach_order_facts(with_buyer, sources, config)
    return enriched.select(
        "order_id",
        "buyer_id",
        "user_id",
        "region",
        "order_status",
        "order_purchase_ts",
        "has_payment",
        "first_payment_type",
        "used_promo_in_order",
        "used_installments_in_order",
        "total_price",
        "has_review",
        "avg_review_score",
        "counted",
    )
