"""Compare the feature table built from orders before a cut-off with the one
built from all orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.config import MartConfig
from martlet.operators.customers import customer_mart
from martlet.schemas import MART
from martlet.sources.tables import SourceTables

# Doubles differ only beyond this relative tolerance.
RELATIVE_TOLERANCE = 1e-9


def _differs(a: F.Column, b: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.DoubleType):
        scale = F.greatest(F.abs(a), F.abs(b))
        apart = F.abs(a - b) > F.lit(RELATIVE_TOLERANCE) * scale
        return F.when(a.isNull() | b.isNull(), ~(a.isNull() & b.isNull())).otherwise(apart)
    return ~a.eqNullSafe(b)


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs added, removed or changed between two feature tables."""
    a = before.select(*[F.col(c).alias(f"a_{c}") for c in before.columns], F.lit(True).alias("in_a"))
    b = after.select(*[F.col(c).alias(f"b_{c}") for c in after.columns], F.lit(True).alias("in_b"))
    joined = a.join(b, (F.col("a_user_id") == F.col("b_user_id")) & (F.col("a_region") == F.col("b_region")), "full")
    compared = [f for f in MART.fields if f.name not in ("user_id", "region")]
    changed = reduce(lambda x, y: x | y, [_differs(F.col(f"a_{f.name}"), F.col(f"b_{f.name}"), f.dataType) for f in compared])
    change = (
        F.when(F.col("in_a").isNull(), "added")
        .when(F.col("in_b").isNull(), "removed")
        .when(changed, "changed")
    )
    return joined.select(
        F.coalesce("b_user_id", "a_user_id").alias("user_id"),
        F.coalesce("b_region", "a_region").alias("region"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def mart_snapshot_diff(
    sources: SourceTables, cutoff: str = "2024-07-01 00:00:00", config: MartConfig = MartConfig()
) -> DataFrame:
    """Feature table over orders purchased before ``cutoff`` (other tables
    whole) against the feature table over everything."""
    early = sources.orders.where(F.col("order_purchase_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    before = customer_mart(SourceTables(early, sources.buyers, sources.items, sources.payments, sources.reviews), config)
    return snapshot_diff(before, customer_mart(sources, config))
