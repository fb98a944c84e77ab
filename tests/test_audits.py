"""Audits and analyses on made-up rows."""

from decimal import Decimal

from martlet.operators import analysis, audits
from tests.conftest import make_sources, rows_by, ts


def test_status_label_audit_classifies_spellings(spark):
    statuses = ["Доставлено", "доставлено", "Доставлено ", "Доставлен", " Отменено", "ОТМЕНЕНО", None, "Отменено", "Создан"]
    orders = [(f"o{i}", f"b{i}", s, ts("2023-01-01 00:00:00")) for i, s in enumerate(statuses)]
    src = make_sources(spark, orders, [], [], [], [])
    got = {r["order_status"]: (r["orders"], r["match"]) for r in audits.status_label_audit(src.orders).collect()}
    assert got["Доставлено"] == (1, "delivered")
    assert got["доставлено"] == (1, "near_delivered")
    assert got["Доставлено "] == (1, "near_delivered")
    assert got["Доставлен"] == (1, "other")
    assert got[" Отменено"] == (1, "near_cancelled")
    assert got["ОТМЕНЕНО"] == (1, "near_cancelled")
    assert got[None] == (1, "missing")
    assert got["Создан"] == (1, "other")


def test_region_label_audit_groups_variants(spark):
    decomposed = "Озёрный край"  # made-up spelling with a combining diaeresis
    regions = ["Озёрный край", decomposed, "  озёрный   край ", "Северная область", "Северная область", None]
    buyers = [(f"b{i}", f"u{i}", r) for i, r in enumerate(regions)]
    src = make_sources(spark, [], buyers, [], [], [])
    got = rows_by(audits.region_label_audit(src.buyers), "normalized")
    assert got == {"озёрный край": {"normalized": "озёрный край", "spellings": 3, "rows": 3}}


def test_source_validation_counts(spark, tmp_path):
    orders = [("o1", "b1", "Доставлено", ts("2023-01-01 00:00:00")), ("o2", "bX", "Доставлено", ts("2023-01-01 00:00:00"))]
    buyers = [("b1", "u1", "A"), ("b2", "u2", "A")]
    items = [("o1", 1, Decimal("1.00"), None), ("o1", 1, Decimal("1.00"), None), ("o9", 1, None, None)]
    payments = [("o1", None, None, None), ("o1", None, None, None), ("o1", None, None, None)]
    reviews = [("r1", "o3", 5)]
    src = make_sources(spark, orders, buyers, items, payments, reviews)
    got = rows_by(audits.source_validation(src, str(tmp_path / "quarantine")), "table_name")
    assert got["shop_orders"]["orphan_rows"] == 1
    assert got["buyers"]["orphan_rows"] == 1
    assert got["order_items"]["repeated_rows"] == 1 and got["order_items"]["orphan_rows"] == 1
    assert got["order_payments"]["repeated_rows"] == 2
    assert got["order_reviews"]["orphan_rows"] == 1
    assert all(r["null_key_rows"] == 0 for r in got.values())


def test_review_score_audit(spark):
    reviews = [("r1", "o1", 45), ("r2", "o1", 45), ("r3", "o2", 7), ("r4", "o3", None), ("r5", "o4", 3)]
    src = make_sources(spark, [], [], [], [], reviews)
    got = {r["review_score"]: (r["repaired_score"], r["rows"]) for r in audits.review_score_audit(src.reviews).collect()}
    assert got == {45: (4, 2), 7: (0, 1), None: (None, 1), 3: (3, 1)}


def test_order_cost_quantiles_on_built_rows(spark):
    import math

    # Made-up orders: region R has ten delivered orders with costs 10..100,
    # one with a null delivery charge and one repeated item row; region S
    # has one order; a null region and a cancelled order are left out.
    orders = [(f"o{i}", f"b{i}", "Доставлено", ts("2023-01-01 00:00:00")) for i in range(13)]
    orders.append(("c1", "bc", "Отменено", ts("2023-01-01 00:00:00")))
    buyers = [(f"b{i}", f"u{i}", "R") for i in range(10)] + [("b10", "u10", "S"), ("b11", "u11", None), ("bc", "uc", "R")]
    items = [(f"o{i}", 1, Decimal(f"{(i + 1) * 10}.00"), Decimal("0.00")) for i in range(10)]
    items += [("o3", 1, Decimal("40.00"), Decimal("0.00")), ("o4", 2, Decimal("1.00"), None)]
    items += [("o10", 1, Decimal("7.00"), Decimal("1.00")), ("o11", 1, Decimal("9.00"), Decimal("1.00"))]
    items += [("c1", 1, Decimal("500.00"), Decimal("1.00"))]
    src = make_sources(spark, orders, buyers, items, [], [])
    got = rows_by(analysis.order_cost_quantiles(src), "region")
    assert set(got) == {"R", "S"}
    costs = sorted([Decimal(f"{(i + 1) * 10}.00") for i in range(10) if i not in (3, 4)]
                   + [Decimal("80.00"), Decimal("51.00")])
    assert got["R"]["orders"] == 10
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * len(costs))
        ranks = [i + 1 for i, c in enumerate(costs) if c == got["R"][col]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(costs)
    assert (got["S"]["orders"], got["S"]["p50"]) == (1, Decimal("8.00"))
