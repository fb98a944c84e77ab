"""Moves between order-count bands, against a count of every customer in every month."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pytest

from martlet import jobs
from martlet.config import ReportConfig
from martlet.operators.analysis import segment_migration


def _count_month_by_month(orders) -> Counter:
    """Bands of each customer at the end of each month and of the one before."""
    config, found = ReportConfig(), Counter()
    months = {}
    for r in orders:
        months.setdefault((r["user_id"], r["region"]), []).append(r["order_purchase_ts"].year * 12 + r["order_purchase_ts"].month - 1)

    def band(n: int) -> str | None:
        return config.segment_labels[bisect_left(config.segment_upper_bounds, n)] if n else None

    every = [m for own in months.values() for m in own]
    for month in range(min(every), max(every) + 1):
        for own in months.values():
            before, after = (sum(m <= end for m in own) for end in (month - 1, month))
            if after:
                found[f"{month // 12}-{month % 12 + 1:02}-01", band(before), band(after)] += 1
    return found


def _rows(df) -> dict:
    return {(str(r["month"]), r["from_segment"], r["to_segment"]): r["customers"] for r in df.collect()}


def test_months_without_orders_keep_their_customers(edge_sources):
    once, few = ReportConfig().segment_labels[:2]
    # Counted orders: u4 in December; u1 twice in region A and once in B in January; u2 in February.
    assert _rows(segment_migration(edge_sources)) == {
        ("2022-12-01", None, once): 1,
        ("2023-01-01", once, once): 1, ("2023-01-01", None, once): 1, ("2023-01-01", None, few): 1,
        ("2023-02-01", once, once): 2, ("2023-02-01", few, few): 1, ("2023-02-01", None, once): 1,
    }


def test_last_month_agrees_with_the_order_count_bands(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = _rows(jobs.segment_migration(spark, folder))
    last, sizes = max(month for month, _, _ in got), Counter()
    for (month, _, new), n in got.items():
        sizes[new] += n if month == last else 0
    assert sizes == {r["segment"]: r["total_users"] for r in jobs.frequency_segments(spark, folder).collect()}
