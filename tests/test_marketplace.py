"""Deliveries, sellers and product pairs on small rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from martlet.config import CANCELLED, DELIVERED
from martlet.operators.marketplace import delivery_performance, product_bundles, seller_scorecard
from martlet.schemas import SOURCE_SCHEMAS
from martlet.sources.tables import SourceTables
from tests.conftest import rows_by, ts


@pytest.fixture(scope="module")
def market(spark) -> SourceTables:
    def frame(name, rows):
        fields = SOURCE_SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], SOURCE_SCHEMAS[name])

    def order(key, buyer, status, approved=None, shipped=None, delivered=None, estimate=None):
        times = {"order_approved_at": approved, "order_delivered_carrier_ts": shipped, "order_delivered_ts": delivered}
        return {
            "order_id": key, "buyer_id": buyer, "order_status": status, "order_purchase_ts": ts("2023-01-10 00:00:00"),
            **{name: ts(f"2023-01-{value}") if value else None for name, value in times.items()},
            "order_estimated_delivery_dt": dt.date(2023, 1, estimate) if estimate else None,
        }

    def item(key, position, product, seller, limit, price):
        return {
            "order_id": key, "order_item_id": position, "product_id": product, "seller_id": seller,
            "shipping_limit_date": dt.date(2023, 1, limit), "price": None if price is None else Decimal(price),
        }

    return SourceTables.from_dict(
        {
            "shop_orders": frame("shop_orders", [
                order("o1", "b1", DELIVERED, "11 00:00:00", "12 00:00:00", "14 12:00:00", 14),
                order("o2", "b2", DELIVERED, None, "15 00:00:00", "20 00:00:00", 19),
                order("o3", "b3", DELIVERED, "10 12:00:00", None, "13 00:00:00", None),
                order("o4", "b4", CANCELLED),
                order("o5", "unknown", DELIVERED, None, None, "12 00:00:00", 20),
            ]),
            "buyers": frame("buyers", [
                {"buyer_id": "b1", "user_id": "u1", "region": "A"}, {"buyer_id": "b2", "user_id": "u1", "region": "A"},
                {"buyer_id": "b3", "user_id": "u2", "region": None}, {"buyer_id": "b4", "user_id": "u3", "region": "A"},
            ]),
            "order_items": frame("order_items", [
                item("o1", 1, "p1", "s1", 11, "10.00"), item("o1", 2, "p2", "s1", 20, None), item("o1", 3, "p3", "s2", 12, "5.00"),
                item("o2", 1, "p1", "s1", 15, "1.50"), item("o2", 1, "p1", "s1", 15, "1.50"), item("o2", 2, "p3", "s1", 15, "2.00"),
                item("o3", 1, "p4", "s1", 15, "4.00"), item("o4", 1, "p1", "s3", 15, "9.00"), item("o4", 2, "p4", "s3", 15, "9.00"),
                item("o5", 1, "p1", "s2", 15, "7.00"), item("lost", 1, "p1", "s4", 15, "7.00"),
            ]),
            "order_payments": frame("order_payments", []),
            "order_reviews": frame("order_reviews", [
                {"review_id": "r1", "order_id": "o1", "review_score": 5}, {"review_id": "r2", "order_id": "o2", "review_score": 20},
                {"review_id": "r3", "order_id": "o3", "review_score": None},
            ]),
        }
    )


def test_delivery_performance(market):
    got = rows_by(delivery_performance(market), "region")
    assert set(got) == {"A", None}
    assert got["A"] == {
        "region": "A", "month": dt.date(2023, 1, 1), "orders": 2, "approval_days": 1.0, "handover_days": 1.0,
        "transit_days": 3.75, "delivery_days": 7.25, "late_ratio": 0.5, "rating_late": 2.0, "rating_punctual": 5.0,
    }
    # Without an estimate the order is neither late nor punctual.
    assert (got[None]["late_ratio"], got[None]["transit_days"], got[None]["approval_days"]) == (None, None, 0.5)


def test_seller_scorecard(market):
    got = {k: tuple(v.values())[1:] for k, v in rows_by(seller_scorecard(market), "seller_id").items()}
    assert got == {
        # o1 left after the earlier of the seller's two limits; repeated item rows count again.
        "s1": (3, 3, 0, 2, Decimal("19.00"), 0.5, 3.5),
        "s2": (2, 2, 0, 1, Decimal("12.00"), 0.0, 5.0),
        "s3": (1, 0, 1, 1, Decimal("0.00"), None, None),
    }


def test_product_bundles(market):
    got = [tuple(r) for r in product_bundles(market).orderBy("product_id", "position").collect()]
    # Four delivered orders have items: p1 in three, p3 in two, p2 and p4 in one.
    assert got == [
        ("p1", "p3", 1, 2, 3, 2 / 3, 8 / 6), ("p1", "p2", 2, 1, 3, 1 / 3, 4 / 3),
        ("p2", "p1", 1, 1, 1, 1.0, 4 / 3), ("p2", "p3", 2, 1, 1, 1.0, 2.0),
        ("p3", "p1", 1, 2, 2, 1.0, 8 / 6), ("p3", "p2", 2, 1, 2, 0.5, 2.0),
    ]
    assert {r["position"] for r in product_bundles(market, k=1).collect()} == {1}
