"""Propensity scores from the order data, with MLlib logistic regression.

Two models, both trained and scored as distributed Spark ML pipelines:

* repeat buyers: the chance that a single-order customer-region row orders
  again, learned from all feature rows, labelled by having two or more orders;
* cancellations: the chance that an open order is cancelled, learned from
  closed orders and their payment, item and customer history.

Features leave out what the label is made of: order counts for repeat
buyers, and reviews and delivered cost (which exist only after delivery) for
cancellations. A customer's history counts only orders before the one scored.
Free-text categories are hashed to a fixed width, so no list of them is
gathered.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.config import Labels, MartConfig
from martlet.functions.columns import is_label
from martlet.operators.orders import child_facts, fact_columns
from martlet.sources.tables import SourceTables


#: Columns that free-text categories are hashed into.
CATEGORY_WIDTH = 256
_MOST_STEPS = 1000


def _pipeline(numeric: list[str], categorical: list[str]) -> Pipeline:
    hasher = FeatureHasher(inputCols=categorical, outputCol="categories", numFeatures=CATEGORY_WIDTH)
    assembler = VectorAssembler(inputCols=[*numeric, "categories"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=_MOST_STEPS, regParam=0.01)
    return Pipeline(stages=[hasher, assembler, scaler, model])


def _fit(data: DataFrame, numeric: list[str], categorical: list[str]) -> PipelineModel:
    """Fit the model, or raise an error if it doesn't converge."""
    fitted = _pipeline(numeric, categorical).fit(data)
    if fitted.stages[-1].summary.totalIterations >= _MOST_STEPS:
        raise RuntimeError(f"the propensity model hasn't converged after {_MOST_STEPS} steps")
    return fitted


def _probability() -> F.Column:
    """Probability of the positive class from a fitted model's output."""
    return vector_to_array("probability")[1]


# Repeat buyers.
def repeat_buyer_features(mart: DataFrame) -> DataFrame:
    """Per feature row: label (two or more orders) and features that do not
    count orders: mean cost and rating, cancellations, installments and promo
    codes per order, region, first-order month, and days between the first order and the
    latest purchase in the table (time the customer had to come back)."""
    # One value for the whole table, read once.
    latest = mart.agg(F.max("last_order_ts")).first()[0]
    latest_text = None if latest is None else latest.isoformat(sep=" ")
    return mart.withColumn("latest", F.lit(latest_text).cast("timestamp_ntz")).select(
        "user_id",
        "region",
        (F.col("total_orders") >= 2).cast("double").alias("label"),
        F.coalesce(F.col("avg_order_cost").cast("double"), F.lit(0.0)).alias("mean_cost"),
        F.coalesce(F.col("avg_order_rating"), F.lit(0.0)).alias("rating"),
        # Shares per order: whether something happened in any order is likelier
        # the more orders there are, which would give the label away.
        F.least("canceled_orders_ratio", F.lit(1.0)).alias("cancelled"),
        (F.col("num_installment_orders") / F.col("total_orders")).alias("installments"),
        (F.col("num_orders_with_promo") / F.col("total_orders")).alias("promo"),
        F.month("first_order_ts").cast("string").alias("first_month"),
        (F.timestamp_diff("DAY", F.col("first_order_ts"), F.col("latest")).cast("double")).alias("days_to_latest"),
    )


REPEAT_NUMERIC = ["mean_cost", "rating", "cancelled", "installments", "promo", "days_to_latest"]
REPEAT_CATEGORICAL = ["region", "first_month"]


def repeat_buyer_model(mart: DataFrame) -> DataFrame:
    """Every single-order feature row with its repeat probability."""
    data = repeat_buyer_features(mart).cache()
    if data.limit(1).count() == 0:
        return mart.sparkSession.createDataFrame([], "user_id string, region string, repeat_probability double")
    model = _fit(data, REPEAT_NUMERIC, REPEAT_CATEGORICAL)
    scored = model.transform(data.where(F.col("label") == 0.0))
    return scored.select("user_id", "region", _probability().alias("repeat_probability"))


# Cancellations.
def order_history_features(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """One row per order with a buyer record: status, payment profile, item
    totals, and the customer's earlier orders and cancellations."""
    labels = config.labels
    orders = sources.orders.select("order_id", "buyer_id", "order_status", "order_purchase_ts").join(
        sources.buyers.select("buyer_id", "user_id", "region"), "buyer_id", "inner"
    )
    # The child aggregates already carry item counts and sums; one pass over
    # payments, items and reviews gives both the facts and the item features.
    facts = child_facts(sources, config)
    enriched = orders.join(facts, "order_id", "left").select(
        *orders.columns,
        *fact_columns(config),
        "item_rows",
        F.col("price_sum").cast("double").alias("items_price"),
        F.col("delivery_sum").cast("double").alias("items_delivery"),
    )
    cancelled = F.coalesce(is_label("order_status", labels.cancelled).cast("long"), F.lit(0))
    with_history = _with_earlier_orders(enriched.withColumn("cancelled", cancelled))
    return with_history.select(
        "order_id",
        "order_status",
        F.col("has_payment").cast("double").alias("has_payment"),
        F.coalesce("first_payment_type", F.lit("none")).alias("first_payment_type"),
        F.coalesce(F.col("used_promo_in_order"), F.lit(0)).cast("double").alias("promo"),
        F.coalesce(F.col("used_installments_in_order"), F.lit(0)).cast("double").alias("installments"),
        F.coalesce(F.col("item_rows"), F.lit(0)).cast("double").alias("item_rows"),
        F.coalesce(F.col("items_price"), F.lit(0.0)).alias("items_price"),
        F.coalesce(F.col("items_delivery"), F.lit(0.0)).alias("items_delivery"),
        F.col("earlier_orders").cast("double").alias("earlier_orders"),
        F.col("earlier_cancels").cast("double").alias("earlier_cancels"),
        F.coalesce("region", F.lit("none")).alias("region"),
    )


def _with_earlier_orders(orders: DataFrame) -> DataFrame:
    """Adds the number of the customer's strictly earlier orders, and how many of
    them were cancelled. Months are summed first, and only orders of one month are
    ordered together, so a very large account is spread over its months. An order
    without a customer or purchase time has no earlier ones, and is none."""
    orders = orders.withColumn("month", F.date_trunc("month", "order_purchase_ts"))
    placed = F.col("user_id").isNotNull() & F.col("month").isNotNull()
    months = orders.where(placed).groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("cancelled").alias("c"))
    before = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("user_id", "month", F.sum("n").over(before).alias("n"), F.sum("c").over(before).alias("c"))
    micros = F.unix_micros(F.col("order_purchase_ts").cast("timestamp"))
    within = Window.partitionBy("user_id", "month").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    here = orders.withColumns({"here": F.count(F.lit(1)).over(within), "here_cancelled": F.sum("cancelled").over(within)})
    zero = F.lit(0)
    return here.join(months, ["user_id", "month"], "left").withColumns(
        {
            "earlier_orders": F.when(placed, F.col("here") + F.coalesce("n", zero)).otherwise(0),
            "earlier_cancels": F.when(placed, F.coalesce("here_cancelled", zero) + F.coalesce("c", zero)).otherwise(0),
        }
    )


CANCEL_NUMERIC = ["has_payment", "promo", "installments", "item_rows", "items_price", "items_delivery",
                  "earlier_orders", "earlier_cancels"]
CANCEL_CATEGORICAL = ["first_payment_type", "region"]


def cancel_propensity_model(sources: SourceTables, config: MartConfig = MartConfig()) -> DataFrame:
    """Every open order (status neither exactly delivered nor cancelled, and
    not null) with its cancellation probability."""
    labels: Labels = config.labels
    data = order_history_features(sources, config).cache()
    closed = data.where(F.col("order_status").isin(*labels.closed)).withColumn(
        "label", is_label("order_status", labels.cancelled).cast("double")
    )
    if closed.limit(1).count() == 0:
        # Without closed orders there is nothing to learn from.
        return sources.orders.sparkSession.createDataFrame(
            [], "order_id string, order_status string, cancel_probability double"
        )
    model = _fit(closed, CANCEL_NUMERIC, CANCEL_CATEGORICAL)
    open_orders = data.where(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*labels.closed))
    scored = model.transform(open_orders)
    return scored.select("order_id", "order_status", _probability().alias("cancel_probability"))


def held_out_auc(data: DataFrame, numeric: list[str], categorical: list[str], seed: int = 11) -> float:
    """Area under the ROC curve on a random fifth of ``data`` held out from
    training; used to check that a model learns something."""
    train, test = data.randomSplit([0.8, 0.2], seed)
    model = _fit(train, numeric, categorical)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(model.transform(test))
