"""Shared fixtures: one local Spark session, the sample data folder, and a
hand-built set of ten orders covering the feature table's edge cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from martlet.config import CANCELLED, DELIVERED, MONEY_TRANSFER, PROMO_CODE
from martlet.schemas import SOURCE_SCHEMAS
from martlet.sources.tables import SourceTables

CARD = "банковская карта"
IN_PROGRESS = "В процессе"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 sample tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("martlet-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session
    session.stop()


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make_sources(spark: SparkSession, orders, buyers, items, payments, reviews) -> SourceTables:
    """Source tables from short row tuples; columns that no rule reads are
    filled with nulls."""

    def frame(name, rows, columns):
        schema = SOURCE_SCHEMAS[name]
        full = []
        for row in rows:
            values = dict(zip(columns, row))
            full.append(tuple(values.get(f.name) for f in schema.fields))
        return spark.createDataFrame(full, schema)

    return SourceTables(
        orders=frame("shop_orders", orders, ["order_id", "buyer_id", "order_status", "order_purchase_ts"]),
        buyers=frame("buyers", buyers, ["buyer_id", "user_id", "region"]),
        items=frame("order_items", items, ["order_id", "order_item_id", "price", "delivery_cost"]),
        payments=frame(
            "order_payments", payments, ["order_id", "payment_sequential", "payment_type", "payment_installments"]
        ),
        reviews=frame("order_reviews", reviews, ["review_id", "order_id", "review_score"]),
    )


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


@pytest.fixture(scope="session")
def edge_sources(spark) -> SourceTables:
    """Ten orders, each with its own buyer record, built for the test.

    u1 orders in regions A and B, u2 has unpaid and open orders, u3 has no
    paid order, u4 straddles the year boundary, u5 only lifts region C above
    D, and u6 sits in region D, which is not among the top three.
    """
    orders = [
        ("o1", "b1", DELIVERED, ts("2023-01-10 10:00:00")),
        ("o2", "b2", CANCELLED, ts("2023-01-12 12:30:00")),
        ("o3", "b3", DELIVERED, ts("2023-01-20 00:00:00")),
        ("o4", "b4", CANCELLED, ts("2023-02-01 00:00:00")),
        ("o5", "b5", CANCELLED, ts("2023-02-02 00:00:00")),
        ("o6", "b6", IN_PROGRESS, ts("2023-01-01 00:00:00")),
        ("o7", "b7", DELIVERED, ts("2023-03-01 00:00:00")),
        ("o8", "b8", DELIVERED, ts("2022-12-31 23:59:59")),
        ("o9", "b9", IN_PROGRESS, ts("2023-04-01 00:00:00")),
        ("o10", "b10", DELIVERED, ts("2023-05-01 00:00:00")),
    ]
    buyers = [
        ("b1", "u1", "A"), ("b2", "u1", "A"), ("b3", "u1", "B"), ("b4", "u2", "A"), ("b5", "u2", "A"),
        ("b6", "u2", "A"), ("b7", "u3", "B"), ("b8", "u4", "C"), ("b9", "u5", "C"), ("b10", "u6", "D"),
    ]
    items = [
        ("o1", 1, money(100), money(10)), ("o1", 2, money(50), money(5)),
        ("o2", 1, money(200), money(20)),
        ("o3", 1, money(80), money(0)),
        ("o7", 1, money(10), money(1)),
        ("o8", 1, money(10), None), ("o8", 2, money(20), money(1)),
        ("o10", 1, money(999), money(1)),
    ]
    payments = [
        ("o1", 2, MONEY_TRANSFER, 1), ("o1", 3, PROMO_CODE, 1),
        ("o2", 1, CARD, 3),
        ("o3", None, MONEY_TRANSFER, 1), ("o3", 1, CARD, 1),
        ("o4", 1, CARD, 1),
        ("o6", 1, MONEY_TRANSFER, 1),
        ("o8", 1, CARD, 1),
        ("o10", 1, CARD, 1),
    ]
    reviews = [
        ("r1", "o1", 5), ("r2", "o1", 45), ("r3", "o2", 7), ("r4", "o3", None), ("r5", "o8", 4), ("r6", "o10", 5),
    ]
    return make_sources(spark, orders, buyers, items, payments, reviews)


def rows_by(df, *keys) -> dict:
    """Collect ``df`` into a dict keyed by the given columns."""
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in keys) if len(keys) > 1 else d[keys[0]]] = d
    return out
