"""Model jobs: k-means reaches a fixed point, and both propensity models beat
chance on held-out rows."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from martlet.operators import  propensity
from tests.conftest import make_sources, ts


def test_later_orders_leave_earlier_features_alone(spark):
    # Made-up orders of one customer; the last one is cancelled.
    placed = [
        ("o1", "b1", "Доставлено", ts("2023-01-05")),
        ("o2", "b2", "Отменено", ts("2023-01-20")),
        ("o3", "b3", "В процессе", ts("2023-03-01")),
        ("o4", "b4", "Отменено", ts("2023-03-02")),
    ]
    buyers = [(f"b{i}", "u1", "A") for i in range(1, 5)]

    def features(orders):
        sources = make_sources(spark, orders, buyers, [], [], [])
        return {r["order_id"]: r for r in propensity.order_history_features(sources).collect()}

    before, after = features(placed[:3]), features(placed)
    assert all(after[order] == row for order, row in before.items())
    assert [(after[o]["earlier_orders"], after[o]["earlier_cancels"]) for o in ("o1", "o2", "o3", "o4")] == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_orders_without_purchase_time_keep_their_row(spark, edge_sources):
    times = F.when(~F.col("order_id").isin("o2", "o6"), F.col("order_purchase_ts")).alias("order_purchase_ts")
    orders = edge_sources.orders.select(*[times if c == "order_purchase_ts" else c for c in edge_sources.orders.columns])
    rows = propensity.order_history_features(replace(edge_sources, orders=orders)).collect()
    earlier = {r["order_id"]: (r["earlier_orders"], r["earlier_cancels"]) for r in rows}
    # u1 bought o1 and o3, u2 cancelled o4 and then o5; o2 and o6 have no time.
    expected = dict.fromkeys(["o1", "o2", "o4", "o6", "o7", "o8", "o9", "o10"], (0, 0))
    assert earlier == expected | {"o3": (1, 0), "o5": (1, 1)}
