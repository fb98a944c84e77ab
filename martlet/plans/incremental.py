"""Keep the stored feature table current as batches of source rows arrive.

Every batch is first landed in tables bucketed by the key they are joined on
(:class:`BucketedRows`): orders and buyer records by buyer, payments, items and
reviews by order. Each row is shuffled once, when it arrives; later batches join
and group all landed rows without moving them again. A batch then

* lands the matches of orders and buyer records that it completes, by order;
* adds these matches to the region order counts;
* works out the facts of the orders that it touches, in any of the five tables,
  and keeps them by customer;
* rolls up the (user_id, region) pairs of these orders, in every region, and keeps
  them by customer.

Only what a batch touches is shuffled and kept, so a batch moves as much as it
brings, however much landed before. Of the rows kept for an order or a pair, those
of the latest batch count.

The stored feature table is the latest roll-up of the pairs in the top regions,
finished with defaults and rounding: changed pairs replace their earlier rows, and
pairs of a region that is no longer a top region are left out. A ledger entry for
the batch is written last: a batch already applied is skipped, and a batch
cut short by a failure is applied again from the previous committed state,
so nothing counts twice. Order facts and pair roll-ups are recomputed from landed
rows, and region counts add the batch's matches to the
counts of the previous applied batch, so re-running a batch is always safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from martlet.config import MartConfig
from martlet.operators.customers import finish_mart, orders_with_buyers, pair_activity, pair_aggregates, rank_regions
from martlet.operators.orders import child_fact_aggregates, child_rows, fact_columns, order_facts
from martlet.schemas import MART, SOURCE_SCHEMAS
from martlet.sources.bucketed import BATCH, BucketedRows
from martlet.sources.envelope import DATA_FIELDS, TABLE_COLUMN, split_envelope, tables_to_envelope
from martlet.sources.tables import SourceTables, conform
from martlet.sources.versioned import BatchLedger, VersionedTable

_PAIR = ["user_id", "region"]

REGION_COUNTS = T.StructType(
    [T.StructField("region", T.StringType(), True), T.StructField("cnt", T.LongType(), True)]
)
ORDER_FACTS = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("first_payment_type", T.StringType(), True),
        T.StructField("used_promo_in_order", T.IntegerType(), True),
        T.StructField("used_installments_in_order", T.IntegerType(), True),
        T.StructField("total_price", T.DecimalType(18, 2), True),
        T.StructField("avg_review_score", T.DoubleType(), True),
    ]
)
PAIR_ROLLUP = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("first_order_ts", T.TimestampNTZType(), True),
        T.StructField("last_order_ts", T.TimestampNTZType(), True),
        T.StructField("total_orders", T.LongType(), True),
        T.StructField("avg_order_rating", T.DoubleType(), True),
        T.StructField("num_orders_with_rating", T.LongType(), True),
        T.StructField("cost_sum", T.DecimalType(28, 2), True),
        T.StructField("cost_count", T.LongType(), True),
        T.StructField("num_installment_orders", T.LongType(), True),
        T.StructField("num_orders_with_promo", T.LongType(), True),
        T.StructField("num_canceled_orders", T.LongType(), True),
        T.StructField("used_money_transfer", T.IntegerType(), True),
    ]
)

_ORDER_COLUMNS = ["order_id", "buyer_id", "order_status", "order_purchase_ts"]
_BUYER_COLUMNS = ["buyer_id", "user_id", "region"]
_PLACED_COLUMNS = ["order_id", "user_id", "region", "order_status", "order_purchase_ts"]
_CHILD_TABLES = ("order_items", "order_payments", "order_reviews")


def _columns(names: list[str]) -> T.StructType:
    return T.StructType([f for name in names for f in DATA_FIELDS if f.name == name])


# Rows of the three child tables together, as child_rows gives them.
CHILD_ROWS = T.StructType(
    [
        T.StructField(TABLE_COLUMN, T.StringType(), True),
        *_columns(
            ["order_id", "payment_sequential", "payment_type", "payment_installments", "price", "delivery_cost", "review_score"]
        ),
    ]
)

# Placed orders with their facts, as fact_columns gives them.
PLACED_FACTS = T.StructType(
    [
        *_columns(_PLACED_COLUMNS),
        T.StructField("has_payment", T.IntegerType(), True),
        *[f for f in ORDER_FACTS if f.name != "order_id"],
        T.StructField("has_review", T.IntegerType(), True),
        T.StructField("counted", T.IntegerType(), True),
    ]
)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key's latest batch."""
    latest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("latest", latest).where(F.col(BATCH) == F.col("latest")).drop("latest")


def add_region_matches(
    previous: DataFrame | None, batch: SourceTables, landed: SourceTables, before: SourceTables | None
) -> DataFrame:
    """Region order counts after a batch, from the counts before it.

    Each (order, buyer record) match counts once, in the batch where the
    later of the two arrives: the batch's orders against all buyer records
    so far, plus earlier orders against the batch's buyer records.
    """
    new = orders_with_buyers(batch.orders, landed.buyers).select("region")
    if before is not None:
        new = new.unionByName(orders_with_buyers(before.orders, batch.buyers).select("region"))
    counts = new.groupBy("region").agg(F.count(F.lit(1)).alias("cnt"))
    if previous is not None:
        counts = previous.unionByName(counts)
    return counts.groupBy("region").agg(F.sum("cnt").cast("long").alias("cnt"))


class Landing:
    """Landed source rows: one folder per batch, one subfolder per table,
    written in one job. Landing a batch again replaces its folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def land(self, batch_id: int, batch: SourceTables) -> None:
        (
            tables_to_envelope(batch)
            .write.mode("overwrite")
            .partitionBy(TABLE_COLUMN)
            .parquet(f"{self.root}/batch={batch_id}")
        )

    def envelope(self) -> DataFrame:
        """Every landed row; batch number and table name are the partition
        folders, so filters on them prune folders."""
        schema = T.StructType(
            [*DATA_FIELDS, T.StructField("batch", T.LongType(), True), T.StructField(TABLE_COLUMN, T.StringType(), True)]
        )
        try:
            return self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def sources(self, upto: int | None, landed: DataFrame | None = None) -> SourceTables:
        """Rows landed by batches up to ``upto`` (none for None), per table."""
        landed = self.envelope() if landed is None else landed
        if upto is None:
            landed = landed.where(F.lit(False))
        return split_envelope(landed.where(F.col("batch") <= F.lit(upto if upto is not None else -1)))


class IncrementalMart:
    """State and stored feature table under ``root``, refreshed per batch.

    ``config.top_regions`` must be a number; ``config.fill_missing`` applies
    to the stored table. ``keep_order_facts`` also keeps the per-order facts
    current, for jobs that publish them.
    """

    def __init__(
        self, spark: SparkSession, root: str, config: MartConfig = MartConfig(), keep_order_facts: bool = False
    ):
        if config.top_regions is None:
            raise ValueError("incremental refresh keeps the top regions; use a number")
        self.spark = spark
        self.root = root.rstrip("/")
        self.config = config
        self.keep_order_facts = keep_order_facts
        self.facts = VersionedTable(spark, f"{self.root}/state/order_facts", ORDER_FACTS)
        self.regions = VersionedTable(spark, f"{self.root}/state/region_counts", REGION_COUNTS)
        self.stored = VersionedTable(spark, f"{self.root}/product_user_features", MART)
        self.ledger = BatchLedger(spark, f"{self.root}/_applied")
        landing = f"{self.root}/landing"
        self.orders = BucketedRows(spark, f"{landing}/orders", _columns(_ORDER_COLUMNS), "buyer_id")
        self.buyers = BucketedRows(spark, f"{landing}/buyers", _columns(_BUYER_COLUMNS), "buyer_id")
        self.children = BucketedRows(spark, f"{landing}/children", CHILD_ROWS, "order_id")
        self.placed = BucketedRows(spark, f"{landing}/placed", _columns(_PLACED_COLUMNS), "order_id")
        self.placed_facts = BucketedRows(spark, f"{self.root}/state/placed_facts", PLACED_FACTS, "user_id")
        self.pairs = BucketedRows(spark, f"{self.root}/state/pairs", PAIR_ROLLUP, "user_id")

    def landed_sources(self, upto: int) -> SourceTables:
        """All rows landed by batches up to ``upto``, with the columns that the
        feature table uses."""
        children = self.children.read(upto)
        found = {
            t: children.where(F.col(TABLE_COLUMN) == t).select(*[c for c in SOURCE_SCHEMAS[t].names if c in children.columns])
            for t in _CHILD_TABLES
        }
        return SourceTables.from_dict(found | {"shop_orders": self.orders.read(upto), "buyers": self.buyers.read(upto)})

    def applied_batches(self) -> list[int]:
        return self.ledger.applied()

    def last_applied(self) -> int | None:
        applied = self.applied_batches()
        return applied[-1] if applied else None

    # Applying a batch.
    def apply(self, batch_id: int, batch: SourceTables) -> bool:
        """Apply one batch; returns False if it was applied before."""
        applied = self.applied_batches()
        if batch_id in applied:
            return False
        if applied and batch_id < applied[-1]:
            raise ValueError(f"batch {batch_id} arrives after batch {applied[-1]} was applied")
        base = applied[-1] if applied else None
        batch = batch.map(lambda table, df: conform(df, table))
        self._land(batch, batch_id)
        if self.keep_order_facts:
            self._refresh_order_facts(self.landed_sources(batch_id), self._touched_orders(batch), batch_id, base)
        top = self._refresh_regions(batch_id, base)
        self._refresh_placed_facts(batch_id)
        self._refresh_pairs(batch_id)
        self._refresh_stored(self._pairs_of(top, batch_id), batch_id)
        self.ledger.record(batch_id)
        return True

    def _land(self, batch: SourceTables, batch_id: int) -> None:
        self.orders.write(batch.orders, batch_id)
        self.buyers.write(batch.buyers, batch_id)
        self.children.write(child_rows(batch), batch_id)
        # An order and its buyer record match once, in the batch where the later
        # of the two arrives.
        orders = self.orders.read(batch_id).withColumnRenamed(BATCH, "order_batch")
        matches = orders.join(self.buyers.read(batch_id), "buyer_id")
        self.placed.write(matches.where(F.greatest("order_batch", BATCH) == batch_id), batch_id)

    def _touched_orders(self, batch: SourceTables) -> DataFrame:
        ids = [
            batch.orders.select("order_id"),
            batch.items.select("order_id"),
            batch.payments.select("order_id"),
            batch.reviews.select("order_id"),
        ]
        touched = ids[0]
        for other in ids[1:]:
            touched = touched.unionByName(other)
        return touched.distinct()

    def _restrict(self, landed: SourceTables, order_ids: DataFrame) -> SourceTables:
        def keep(table: str, df: DataFrame) -> DataFrame:
            if table == "buyers":
                return df
            return df.join(order_ids, "order_id", "left_semi")

        return landed.map(keep)

    def _refresh_order_facts(self, landed: SourceTables, touched: DataFrame, batch_id: int, base: int | None):
        facts = order_facts(self._restrict(landed, touched), self.config)
        # Orders that gained their first payment appear; others are replaced.
        return self.facts.upsert(facts, ["order_id"], batch_id, base, touched=touched)

    def _refresh_regions(self, batch_id: int, base: int | None) -> list[str]:
        """The top regions after a batch."""
        counts = self.placed.added(batch_id).groupBy("region").agg(F.count(F.lit(1)).alias("cnt"))
        if base is not None:
            counts = self.regions.read(base).unionByName(counts).groupBy("region").agg(F.sum("cnt").alias("cnt"))
        return self._top(self.regions.commit(counts, batch_id))

    def _top(self, counts: DataFrame) -> list[str]:
        ranked = rank_regions(counts, self.config.top_regions).collect()
        return sorted(r["region"] for r in ranked if r["region"] is not None)

    def _refresh_placed_facts(self, batch_id: int) -> None:
        """Keep the facts of the placed orders that a batch touches."""
        by = [self.children, self.placed]
        facts = self.children.read_touched(batch_id, by).groupBy("order_id").agg(*child_fact_aggregates(self.config))
        placed = self.placed.read_touched(batch_id, by).join(facts, "order_id", "left")
        self.placed_facts.write(placed.select(*_PLACED_COLUMNS, *fact_columns(self.config)), batch_id)

    def _refresh_pairs(self, batch_id: int) -> None:
        """Keep the roll-up of the pairs whose orders a batch touches."""
        orders = _latest(self.placed_facts.read_touched(batch_id, [self.placed_facts]), [*_PAIR, "order_id"])
        rolled = orders.groupBy(*_PAIR).agg(*pair_aggregates(self.config.labels), F.max(BATCH).alias("touched_by"))
        changed = rolled.where((F.col("touched_by") == batch_id) & (F.col("total_orders") > 0))
        self.pairs.write(changed, batch_id, in_place=True)

    def _pairs_of(self, regions: list[str], upto: int) -> DataFrame:
        """The roll-up of all pairs in some regions after batch ``upto``."""
        return _latest(self.pairs.read(upto).where(F.col("region").isin(*regions) if regions else F.lit(False)), _PAIR)

    def _refresh_stored(self, pairs: DataFrame, batch_id: int) -> None:
        self.stored.commit(finish_mart(pairs, self.config.fill_missing), batch_id)

    # Results.
    def mart(self) -> DataFrame:
        """The stored feature table as of the last applied batch."""
        return self.stored.read_or_empty()

    def activity(self) -> DataFrame:
        """Per-pair roll-up of the top regions before defaults."""
        last = self.last_applied()
        if last is None:
            return pair_activity(self.spark.createDataFrame([], PAIR_ROLLUP))
        return pair_activity(self._pairs_of(self._top(self.regions.read(last)), last))

    def order_facts(self) -> DataFrame:
        return self.facts.read_or_empty()

    def region_counts(self) -> DataFrame:
        return self.regions.read_or_empty()
