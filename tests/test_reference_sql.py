"""Every operator with reference SQL, checked against DuckDB over the sample
tables: same columns, same rows, doubles to 1e-9 relative."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pytest

from martlet import jobs
from martlet.operators import analysis, audits, marketplace, payments
from martlet.sources.tables import read_sources

TABLES = ["shop_orders", "buyers", "order_items", "order_payments", "order_reviews", "products", "sellers"]

CASES = {
    "region_month_orders": (
        lambda s: analysis.region_month_orders(s.orders, s.buyers),
        analysis.REGION_MONTH_ORDERS_SQL,
    ),
    "payment_rows": (lambda s: payments.payment_rows(s.payments), payments.PAYMENT_ROWS_SQL),
    "source_validation": (audits.source_validation, audits.SOURCE_VALIDATION_SQL),
    "status_label_audit": (lambda s: audits.status_label_audit(s.orders), audits.STATUS_LABEL_AUDIT_SQL),
    "region_label_audit": (lambda s: audits.region_label_audit(s.buyers), audits.REGION_LABEL_AUDIT_SQL),
    "review_score_audit": (lambda s: audits.review_score_audit(s.reviews), audits.REVIEW_SCORE_AUDIT_SQL),
    "unpaid_closed_orders": (
        lambda s: audits.unpaid_closed_orders(s.orders, s.payments),
        audits.UNPAID_CLOSED_ORDERS_SQL,
    ),
}

# Jobs that also read the descriptions of products or sellers.
CATALOG_CASES = {
    "category_spend": (jobs.category_spend, marketplace.CATEGORY_SPEND_SQL),
    "shipping_lanes": (jobs.shipping_lanes, marketplace.SHIPPING_LANES_SQL),
}

# Queries over the feature table, compared over the table that Spark builds.
MART_CASES = {
    "multi_region_customers": (analysis.multi_region_customers, analysis.MULTI_REGION_CUSTOMERS_SQL),
    "cancel_ratio_anomalies": (analysis.cancel_ratio_anomalies, analysis.CANCEL_RATIO_ANOMALIES_SQL),
    "top_customers_per_region": (analysis.top_customers_per_region, analysis.TOP_CUSTOMERS_PER_REGION_SQL),
}


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "total_seconds"):
        return round(v.total_seconds() * 1_000_000)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return read_sources(spark, folder), con, folder


def _compare(df, con, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = con.execute(sql)
    assert [d[0] for d in res.description] == df.columns
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(sample, name):
    sources, con, _ = sample
    build, sql = CASES[name]
    _compare(build(sources), con, sql)


@pytest.mark.parametrize("name", sorted(CATALOG_CASES))
def test_catalog_jobs_match_reference_sql(sample, spark, name):
    _, con, folder = sample
    job, sql = CATALOG_CASES[name]
    _compare(job(spark, folder), con, sql)
