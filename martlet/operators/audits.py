"""Data-quality audits of the source tables: null keys, exact repeats and
orphans, near spellings of labels, review score repairs, and closed orders
that no payment covers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.config import Labels, MartConfig
from martlet.functions.columns import is_closed, is_label, repaired_score
from martlet.functions.text import normalize_label, normalize_text
from martlet.schemas import SOURCE_KEYS
from martlet.sources.tables import SourceTables


def null_key_condition(table: str) -> F.Column:
    """True for a row of ``table`` with a null key column."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in SOURCE_KEYS[table]])


def _row_digest(df: DataFrame) -> tuple[F.Column, F.Column]:
    """128 bits that tell the rows of ``df`` apart, nulls included: two hashes with
    different beginnings. Among a trillion rows, the chance that two different ones
    agree in both is below one in a hundred trillion."""
    # A null leaves a hash as it was, so where the nulls are is hashed as well.
    values = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    return F.xxhash64(*values).alias("digest"), F.xxhash64(F.lit("second"), *values).alias("digest2")


def _orphan_count(sources: SourceTables, table: str, df: DataFrame) -> F.Column:
    """Rows of ``table`` whose reference has no match. Rows are first counted
    per reference value, so a value carried by a huge number of rows reaches
    the anti join as a single row."""
    key, other = {
        "shop_orders": ("buyer_id", sources.buyers),
        "buyers": ("buyer_id", sources.orders),
    }.get(table, ("order_id", sources.orders))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    targets = other.select(key).distinct()
    return per_key.join(targets, key, "left_anti")


def _metric_row(df: DataFrame, table: str, **metrics: F.Column) -> DataFrame:
    names = ("rows_read", "null_key_rows", "repeated_rows", "orphan_rows")
    return df.agg(
        F.lit(table).alias("table_name"),
        *[(metrics[n] if n in metrics else F.lit(0)).cast("long").alias(n) for n in names],
    )


def source_validation(sources: SourceTables, quarantine: str | None = None) -> DataFrame:
    """Per source table: rows read, rows with a null key, exact repeats
    (k copies add k - 1) and orphans (a reference without a match).

    When ``quarantine`` is given, rows with a null key are written to
    ``<quarantine>/<table>`` with the failed check, replacing earlier output.
    Per table, one grouping of row digests and one anti join; the single-row
    results are stacked and summed per table.
    """
    parts = []
    for table, df in sources.as_dict().items():
        null_key = null_key_condition(table)
        if quarantine is not None:
            (
                df.where(null_key)
                .withColumn("failed_check", F.lit("null_key"))
                .write.mode("overwrite")
                .parquet(f"{quarantine.rstrip('/')}/{table}")
            )
        # One grouping of equal rows gives all three row counts. Only digests are
        # shuffled, not the rows.
        copies = df.select(null_key.alias("null_key"), *_row_digest(df)).groupBy("null_key", "digest", "digest2").agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            _metric_row(
                copies,
                table,
                rows_read=F.coalesce(F.sum("copies"), F.lit(0)),
                null_key_rows=F.coalesce(F.sum(F.when(F.col("null_key"), F.col("copies"))), F.lit(0)),
                repeated_rows=F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)),
            )
        )
        orphans = _orphan_count(sources, table, df)
        parts.append(_metric_row(orphans, table, orphan_rows=F.coalesce(F.sum("n"), F.lit(0))))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.groupBy("table_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("rows_read", "null_key_rows", "repeated_rows", "orphan_rows")]
    )


def status_label_audit(orders: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Every distinct status text with its count, and whether it is exactly a
    label ('delivered', 'cancelled'), a near spelling of one
    ('near_delivered', 'near_cancelled': equal after NFC, trimming and
    lower-casing), null ('missing') or something else ('other')."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    # Normalisation runs on the distinct texts only.
    norm = normalize_label(F.col("order_status"))
    match = (
        F.when(F.col("order_status").isNull(), "missing")
        .when(is_label("order_status", labels.delivered), "delivered")
        .when(is_label("order_status", labels.cancelled), "cancelled")
        .when(norm == F.lit(normalize_text(labels.delivered)), "near_delivered")
        .when(norm == F.lit(normalize_text(labels.cancelled)), "near_cancelled")
        .otherwise("other")
    )
    return counts.select("order_status", "orders", match.alias("match"))


def region_label_audit(buyers: DataFrame) -> DataFrame:
    """Region spellings that differ only by case, white space or Unicode
    form: per normalised text with two or more raw spellings, the number of
    spellings and of buyer rows."""
    spellings = (
        buyers.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalize_label(F.col("region"), collapse_spaces=True))
    )
    return (
        spellings.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def review_score_audit(reviews: DataFrame, config: MartConfig = MartConfig()) -> DataFrame:
    """Review rows per raw score, with the repaired score each is used as."""
    return (
        reviews.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "review_score",
            repaired_score("review_score", config.max_score, config.score_divisor).cast("int").alias("repaired_score"),
            "rows",
        )
    )


def unpaid_closed_orders(orders: DataFrame, payments: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """Delivered or cancelled orders with no payment row; they drop out of
    the feature table's order counts."""
    paid = payments.select("order_id").distinct()
    return (
        orders.where(is_closed("order_status", labels))
        .select("order_id", "buyer_id", "order_status", "order_purchase_ts")
        .join(paid, "order_id", "left_anti")
    )


# Reference SQL over the source tables, for tests.
SOURCE_VALIDATION_SQL = """
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR buyer_id IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.buyer_id = o.buyer_id)) AS BIGINT)
         AS orphan_rows
FROM shop_orders o
UNION ALL
SELECT 'buyers', count(*),
       count(*) FILTER (WHERE buyer_id IS NULL OR user_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.buyer_id = b.buyer_id))
FROM buyers b
UNION ALL
SELECT 'order_items', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = c.order_id))
FROM order_items c
UNION ALL
SELECT 'order_payments', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = c.order_id))
FROM order_payments c
UNION ALL
SELECT 'order_reviews', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = c.order_id))
FROM order_reviews c
"""

STATUS_LABEL_AUDIT_SQL = """
SELECT order_status, CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN order_status IS NULL THEN 'missing'
            WHEN order_status = 'Доставлено' THEN 'delivered'
            WHEN order_status = 'Отменено' THEN 'cancelled'
            WHEN lower(trim(nfc_normalize(order_status))) = lower(nfc_normalize('Доставлено')) THEN 'near_delivered'
            WHEN lower(trim(nfc_normalize(order_status))) = lower(nfc_normalize('Отменено')) THEN 'near_cancelled'
            ELSE 'other' END AS match
FROM shop_orders
GROUP BY order_status
"""

REGION_LABEL_AUDIT_SQL = r"""
WITH spellings AS (
  SELECT region, count(*) AS rows,
         lower(trim(regexp_replace(nfc_normalize(region), '\s+', ' ', 'g'))) AS normalized
  FROM buyers
  WHERE region IS NOT NULL
  GROUP BY region
)
SELECT normalized, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(rows) AS BIGINT) AS rows
FROM spellings
GROUP BY normalized
HAVING count(*) >= 2
"""

REVIEW_SCORE_AUDIT_SQL = """
SELECT review_score,
       CAST(CASE WHEN review_score > 5 THEN review_score // 10 ELSE review_score END AS INTEGER) AS repaired_score,
       CAST(count(*) AS BIGINT) AS rows
FROM order_reviews
GROUP BY review_score
"""

UNPAID_CLOSED_ORDERS_SQL = """
SELECT order_id, buyer_id, order_status, order_purchase_ts
FROM shop_orders o
WHERE order_status IN ('Доставлено', 'Отменено')
  AND NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id)
"""
