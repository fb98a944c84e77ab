"""What was known about a customer when each order was placed.

Models that score new orders need features free of later knowledge. An order
adds to what is known about its customer at several times: when it is placed,
when it is delivered and its cost is settled, and when it is reviewed. Each of
these is a step in the customer's history, and an order's features are sums
over the steps before its purchase.

Steps are summed by customer and day first, and only steps of one day are put
in order together, so a very large account is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import MartConfig
from martlet.functions.columns import interval_micros, is_closed, is_label, repaired_score
from martlet.operators.orders import attach_order_facts
from martlet.sources.tables import SourceTables

_DAY = 86_400_000_000
_CUSTOMER = ("user_id", "region")
#: What a step adds to, with the types of the sums.
_SUMS = {
    "orders": "bigint",
    "cancelled": "bigint",
    "installments": "bigint",
    "promos": "bigint",
    "costs": "decimal(18,2)",
    "score": "bigint",
    "scores": "bigint",
}
_STEP = "struct<at:bigint,placed:bigint," + ",".join(f"{name}:{kind}" for name, kind in _SUMS.items()) + ">"


def _micros(time: Column) -> Column:
    """Microseconds since 1970, by the clock that wrote the time."""
    return interval_micros(time - F.lit("1970-01-01").cast("timestamp_ntz"))


def _step(at: Column, placed: Column | None = None, **adds: Column) -> Column:
    """Something that is known after the microsecond ``at``. ``placed`` is the
    purchase time if the step is the order itself."""
    placed = F.lit(None) if placed is None else placed
    return F.struct(at, placed, *[F.coalesce(adds.get(name, F.lit(0)), F.lit(0)) for name in _SUMS]).cast(_STEP)


def _scores_by_date(reviews: DataFrame, config: MartConfig) -> DataFrame:
    """Per order, the sum and number of repaired scores of each review date."""
    score = repaired_score("review_score", config.max_score, config.score_divisor)
    dates = reviews.groupBy("order_id", "review_creation_date").agg(F.sum(score).alias("score"), F.count(score).alias("scores"))
    known = dates.where(F.col("review_creation_date").isNotNull() & (F.col("scores") > 0))
    return known.groupBy("order_id").agg(F.collect_list(F.struct("review_creation_date", "score", "scores")).alias("reviewed"))


def _history_steps(sources: SourceTables, config: MartConfig) -> DataFrame:
    """The steps of every order with a buyer record. An order without a purchase
    time has one that adds nothing."""
    orders = sources.orders.select("order_id", "buyer_id", "order_status", "order_purchase_ts", "order_delivered_ts")
    orders = orders.join(sources.buyers.select("buyer_id", *_CUSTOMER), "buyer_id")
    facts = attach_order_facts(orders, sources, config).join(_scores_by_date(sources.reviews, config), "order_id", "left")
    placed = _micros(F.col("order_purchase_ts"))
    dated = placed.isNotNull().cast("int")

    order = _step(
        placed,
        placed,
        orders=dated,
        cancelled=dated * is_label("order_status", config.labels.cancelled).cast("int"),
        installments=dated * F.col("used_installments_in_order"),
        promos=dated * F.col("used_promo_in_order"),
    )
    delivered = _micros(F.col("order_delivered_ts"))
    cost = _step(F.when(dated == 1, F.greatest(placed, delivered)), costs=F.when(delivered.isNotNull(), F.col("total_price")))

    def review(day: Column) -> Column:
        # Known from the midnight after its date, so after the microsecond before.
        ends = _micros(F.date_add(day["review_creation_date"], 1).cast("timestamp_ntz")) - 1
        return _step(F.greatest(placed, ends), score=day["score"], scores=day["scores"])

    nothing = F.array().cast(f"array<{_STEP}>")
    costs = F.when((dated == 1) & delivered.isNotNull() & F.col("total_price").isNotNull(), F.array(cost)).otherwise(nothing)
    counts = (dated == 1) & is_closed("order_status", config.labels) & F.col("reviewed").isNotNull()
    reviews = F.when(counts, F.transform("reviewed", review)).otherwise(nothing)
    own = F.array(order)
    steps = facts.select("order_id", *_CUSTOMER, "order_purchase_ts", F.posexplode(F.concat(own, costs, reviews)).alias("place", "step"))
    return steps.select("order_id", *_CUSTOMER, "order_purchase_ts", (F.col("place") == 0).alias("is_order"), "step.*").withColumn(
        "day", F.floor(F.col("at") / F.lit(_DAY))
    )


def order_customer_history(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """Per order with a buyer record: its customer's earlier orders, cancellations,
    installments and promo codes, cost of orders delivered by then, mean score
    of reviews written by then, and days since the latest earlier order.

    A customer is a (user_id, region) pair, a null region being one too. Orders
    placed at the same time aren't earlier than each other. Cancellations count
    by today's status, as the tables don't say when an order was cancelled. An
    order without a purchase time has no earlier ones, and is none.
    """
    steps = _history_steps(sources, config)
    day_key = [*_CUSTOMER, "day"]
    days = steps.groupBy(*day_key).agg(*[F.sum(name).alias(name) for name in _SUMS], F.max("placed").alias("placed"))
    earlier_days = Window.partitionBy(*_CUSTOMER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        *[F.col(name).alias(f"key_{name}") for name in day_key],
        *[F.sum(name).over(earlier_days).alias(f"days_{name}") for name in _SUMS],
        F.max("placed").over(earlier_days).alias("days_placed"),
    )

    same_day = Window.partitionBy(*day_key).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = steps.select(
        "order_id",
        *day_key,
        "order_purchase_ts",
        "is_order",
        "at",
        *[F.sum(name).over(same_day).alias(name) for name in _SUMS],
        F.max("placed").over(same_day).alias("placed"),
    ).where("is_order")
    same = [F.col(name).eqNullSafe(F.col(f"key_{name}")) for name in day_key]
    known = within.join(before, same, "left")

    def total(name: str) -> Column:
        return F.coalesce(name, F.lit(0)) + F.coalesce(f"days_{name}", F.lit(0))

    return known.select(
        "order_id",
        *_CUSTOMER,
        "order_purchase_ts",
        total("orders").alias("prior_orders"),
        total("cancelled").alias("prior_canceled_orders"),
        total("installments").alias("prior_installment_orders"),
        total("promos").alias("prior_promo_orders"),
        total("costs").cast("decimal(18,2)").alias("prior_order_costs"),
        F.try_divide(total("score").cast("double"), total("scores")).alias("prior_avg_score"),
        ((F.col("at") - F.coalesce("placed", "days_placed")) / F.lit(_DAY)).alias("days_since_last_order"),
    )
