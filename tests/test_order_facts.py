"""Order-level facts on the hand-built orders."""

from decimal import Decimal

from martlet.config import CANCELLED, MONEY_TRANSFER, PROMO_CODE
from martlet.operators import orders, payments
from tests.conftest import CARD, make_sources, rows_by, ts


def test_first_payment_takes_lowest_number_and_nulls_last(edge_sources):
    first = rows_by(payments.first_payment(edge_sources.payments), "order_id")
    # o1 starts at number 2; o3's null number sorts after number 1.
    assert first["o1"]["first_payment_type"] == MONEY_TRANSFER
    assert first["o3"]["first_payment_type"] == CARD
    assert set(first) == {"o1", "o2", "o3", "o4", "o6", "o8", "o10"}


def test_first_payment_ties_break_by_type_with_null_last(spark):
    src = make_sources(
        spark,
        [("x", "b", CANCELLED, ts("2023-01-01 00:00:00"))],
        [("b", "u", "A")],
        [],
        [("x", 1, "б", 1), ("x", 1, "а", 1), ("x", 1, None, 1), ("y", None, None, 1), ("y", None, "в", 1)],
        [],
    )
    first = rows_by(payments.first_payment(src.payments), "order_id")
    assert first["x"]["first_payment_type"] == "а"
    assert first["y"]["first_payment_type"] == "в"


def test_promo_and_installment_flags(edge_sources, spark):
    profile = rows_by(payments.order_payment_profile(edge_sources.payments), "order_id")
    assert profile["o1"]["used_promo_in_order"] == 1
    assert profile["o2"]["used_promo_in_order"] == 0
    assert profile["o2"]["used_installments_in_order"] == 1
    assert profile["o1"]["used_installments_in_order"] == 0
    src = make_sources(
        spark, [], [], [],
        [("p", 1, "Промокод", None), ("p", 2, PROMO_CODE + " ", 0), ("q", 1, PROMO_CODE, None)],
        [],
    )
    flags = rows_by(payments.order_payment_profile(src.payments), "order_id")
    # Near spellings of the label do not count; all-null or 0 installments give 0.
    assert flags["p"]["used_promo_in_order"] == 0
    assert flags["q"]["used_promo_in_order"] == 1
    assert flags["p"]["used_installments_in_order"] == 0
    assert flags["q"]["used_installments_in_order"] == 0


def test_order_cost_sums_columns_separately(edge_sources):
    cost = rows_by(orders.order_cost(edge_sources.orders, edge_sources.items), "order_id")
    # Only delivered orders with items; a null delivery charge is skipped.
    assert cost == {
        "o1": {"order_id": "o1", "total_price": Decimal("165.00")},
        "o3": {"order_id": "o3", "total_price": Decimal("80.00")},
        "o7": {"order_id": "o7", "total_price": Decimal("11.00")},
        "o8": {"order_id": "o8", "total_price": Decimal("31.00")},
        "o10": {"order_id": "o10", "total_price": Decimal("1000.00")},
    }


def test_order_cost_is_null_when_a_column_is_all_null(spark):
    src = make_sources(
        spark,
        [("x", "b", "Доставлено", ts("2023-01-01 00:00:00"))],
        [],
        [("x", 1, Decimal("5.00"), None), ("x", 2, Decimal("6.00"), None)],
        [],
        [],
    )
    assert orders.order_cost(src.orders, src.items).collect()[0]["total_price"] is None


def test_review_repair_truncates(edge_sources):
    totals = rows_by(orders.review_totals(edge_sources.orders, edge_sources.reviews), "order_id")
    assert totals["o1"]["total_score"] == 9  # 5 + 45 div 10
    assert totals["o2"]["total_score"] == 0  # 7 div 10
    assert totals["o3"]["total_score"] is None and totals["o3"]["count_review"] == 0
    rating = rows_by(orders.order_rating(edge_sources.orders, edge_sources.reviews), "order_id")
    assert rating["o1"]["avg_review_score"] == 4.5
    assert rating["o3"]["avg_review_score"] is None
    # o10's review counts: delivered. Open orders would have no row.
    assert set(rating) == {"o1", "o2", "o3", "o8", "o10"}


def test_order_facts_and_enriched(edge_sources):
    facts = rows_by(orders.order_facts(edge_sources), "order_id")
    assert set(facts) == {"o1", "o2", "o3", "o4", "o6", "o8", "o10"}
    assert facts["o2"]["total_price"] is None  # cancelled: no cost
    assert facts["o6"]["avg_review_score"] is None
    enriched = rows_by(orders.order_enriched(edge_sources), "order_id")
    assert len(enriched) == 10
    assert enriched["o5"]["has_payment"] == 0 and enriched["o5"]["counted"] == 0
    assert enriched["o4"]["counted"] == 1
    assert enriched["o6"]["counted"] == 0
    assert enriched["o3"]["has_review"] == 1
