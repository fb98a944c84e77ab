"""Jobs over a folder of source tables.

Each job takes a Spark session and the folder that holds the five source
tables as ``<table>.parquet``, and returns a DataFrame. Jobs that store
tables or export files keep them under the session's shared folder
(``spark.checkpoint.dir``), in a subfolder for that input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.config import MART_TABLE, MartConfig
from martlet.operators import analysis, audits, clustering, customers, history, marketplace, orders, payments, propensity, reports
from martlet.plans import adhoc, snapshot
from martlet.schemas import MART, SOURCE_SCHEMAS
from martlet.sources.csv import read_csv_text, read_csv_typed, write_csv
from martlet.sources.envelope import tables_to_envelope
from martlet.sources.store import dataset_root, input_fingerprint, read_stored, stored_or_built, write_table
from martlet.sources.tables import read_source, read_sources

KEEP_NULLS = MartConfig(fill_missing=False)
ALL_REGIONS = MartConfig(top_regions=None)


def workspace(spark: SparkSession, source_dir: str) -> adhoc.Workspace:
    """The folder of stored tables and exports for ``source_dir``."""
    return adhoc.Workspace(dataset_root(spark, source_dir))


def _pair_totals(spark: SparkSession, source_dir: str, config: MartConfig = MartConfig(), anew: bool = False) -> DataFrame:
    """Orders rolled up by customer and region. Feature tables that differ only in
    their regions or in how missing values are shown share one such table. Unless it
    is wanted ``anew``, it is built only if no stored version comes from the source
    files and settings as they are now."""
    shared = config.with_(top_regions=None, fill_missing=True)
    return stored_or_built(
        spark,
        workspace(spark, source_dir).table("customer_region_totals"),
        _fingerprint(spark, source_dir, shared),
        lambda: customers.pair_totals(read_sources(spark, source_dir), shared),
        anew=anew,
    )


def _fingerprint(spark: SparkSession, source_dir: str, config: MartConfig) -> str:
    paths = [f"{source_dir.rstrip('/')}/{table}.parquet" for table in SOURCE_SCHEMAS]
    return input_fingerprint(spark, paths, (config, MART.simpleString()))


def _mart(spark: SparkSession, source_dir: str, config: MartConfig = MartConfig()) -> DataFrame:
    """The feature table covering the regions that ``config`` says, from the stored roll-up."""
    return customers.mart_from_totals(_pair_totals(spark, source_dir, config), config)


def _stored_mart(
    spark: SparkSession, source_dir: str, config: MartConfig = MartConfig(), name: str | None = None, anew: bool = False
) -> DataFrame:
    """The feature table built with ``config`` and stored under ``name`` (its own
    name by default). Unless it is wanted ``anew``, it is built only if no stored
    version comes from the source files and settings as they are now."""
    return stored_or_built(
        spark,
        workspace(spark, source_dir).table(name),
        _fingerprint(spark, source_dir, config),
        lambda: customers.mart_from_totals(_pair_totals(spark, source_dir, config, anew), config),
        MART,
        anew,
    )


def _stored_keep_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_mart(spark, source_dir, KEEP_NULLS, f"{MART_TABLE}_keep_nulls")


# Order-level facts.
def payment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.payment_rows(read_sources(spark, source_dir).payments)


def first_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.first_payment(read_sources(spark, source_dir).payments)


def order_promo_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.order_promo_flag(read_sources(spark, source_dir).payments)


def order_installment_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.order_installment_flag(read_sources(spark, source_dir).payments)


def order_payment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return payments.order_payment_profile(read_sources(spark, source_dir).payments)


def order_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return orders.order_cost(s.orders, s.items)


def review_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return orders.review_totals(s.orders, s.reviews)


def order_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return orders.order_rating(s.orders, s.reviews)


def order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_facts(read_sources(spark, source_dir))


def order_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.order_enriched(read_sources(spark, source_dir))


# Customer and region roll-ups.
def top_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return customers.top_regions(s.orders, s.buyers)


def user_region_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.pair_activity(customers.covered_pairs(_pair_totals(spark, source_dir), MartConfig().top_regions))


def user_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return customers.user_cancellations(s.orders, s.buyers)


def order_transfer_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.order_transfer_flag(read_sources(spark, source_dir))


def user_transfer_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.user_transfer_flag(read_sources(spark, source_dir))


# The feature table.
def customer_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the feature table anew, store it and return the stored table."""
    return _stored_mart(spark, source_dir, anew=True)


def customer_mart_keep_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, KEEP_NULLS)


def customer_mart_all_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, ALL_REGIONS)


def region_label_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature table with region spellings merged before regions are ranked."""
    return customers.customer_mart(customers.merge_region_spellings(read_sources(spark, source_dir)))


def mart_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the feature table as Parquet, replacing any previous content, and
    read it back."""
    mart = _mart(spark, source_dir)
    location = workspace(spark, source_dir).table("mart_roundtrip")
    write_table(mart, location)
    return read_stored(spark, location)


def mart_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.mart_preview(_stored_mart(spark, source_dir))


def mart_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the feature table as UTF-8 CSV and return the file's text."""
    mart = _mart(spark, source_dir)
    path = workspace(spark, source_dir).report("mart_csv")
    write_csv(mart, path)
    return read_csv_text(spark, path, list(MART.fieldNames()))


def mart_csv_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the exported feature-table CSV back into typed columns."""
    mart = _mart(spark, source_dir)
    path = workspace(spark, source_dir).report("mart_csv_for_read")
    write_csv(mart, path)
    return read_csv_typed(spark, path, MART)


# Reports on the stored feature table, each also exported as CSV.
def _report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return adhoc.exported_report(name, _stored_mart(spark, source_dir), workspace(spark, source_dir))


def frequency_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "frequency_segments")


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "top_customers")


def region_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "region_stats")


def first_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(spark, source_dir, "first_order_cohorts")


def adhoc_reports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return adhoc.adhoc_reports_run(spark, read_sources(spark, source_dir), workspace(spark, source_dir))


# Reports on the feature table that keeps missing values null.
def frequency_segments_keep_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.frequency_segments(_stored_keep_nulls(spark, source_dir))


def top_customers_keep_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers(_stored_keep_nulls(spark, source_dir))


def region_stats_keep_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_stats(_stored_keep_nulls(spark, source_dir))


def first_order_cohorts_keep_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_order_cohorts(_stored_keep_nulls(spark, source_dir))


# Variants and analyses over the feature table.
def approx_region_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_region_stats(_stored_mart(spark, source_dir))


def approx_first_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_first_order_cohorts(_stored_mart(spark, source_dir))


def frequency_segments_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.frequency_segments_by_region(_stored_mart(spark, source_dir))


def first_order_cohorts_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_order_cohorts_by_region(_stored_mart(spark, source_dir))


def first_order_cohorts_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_order_cohorts_all_years(_stored_mart(spark, source_dir))


def top_customers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.top_customers_per_region(_stored_mart(spark, source_dir))


def segment_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.segment_membership(_stored_mart(spark, source_dir))


def frequency_segments_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.frequency_segments_per_person(_stored_mart(spark, source_dir))


def multi_region_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.multi_region_customers(_stored_mart(spark, source_dir))


def cancel_ratio_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.cancel_ratio_anomalies(_stored_mart(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.cohort_retention(read_sources(spark, source_dir))


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves of customers between order-count bands, month by month."""
    return analysis.segment_migration(read_sources(spark, source_dir))


def order_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.order_cost_quantiles(read_sources(spark, source_dir))


# Order data analyses and audits.
def region_month_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return analysis.region_month_orders(s.orders, s.buyers)


def first_payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.first_payment_type_mix(read_sources(spark, source_dir))


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    quarantine = f"{workspace(spark, source_dir).root}/quarantine"
    return audits.source_validation(read_sources(spark, source_dir), quarantine)


def status_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.status_label_audit(read_sources(spark, source_dir).orders)


def region_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.region_label_audit(read_sources(spark, source_dir).buyers)


def review_score_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.review_score_audit(read_sources(spark, source_dir).reviews)


def unpaid_closed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return audits.unpaid_closed_orders(s.orders, s.payments)


def mart_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs that differ between the feature table over orders purchased
    before 2024-07-01 and the one over all orders."""
    return snapshot.mart_snapshot_diff(read_sources(spark, source_dir))


# Models over the feature table and the orders.
def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return clustering.kmeans_segments(_stored_mart(spark, source_dir))


def customer_segment_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and mean behaviour of each k-means segment of the feature table."""
    mart = _stored_mart(spark, source_dir)
    return clustering.segment_profiles(mart, clustering.kmeans_segments(mart))


def repeat_buyer_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return propensity.repeat_buyer_model(_stored_mart(spark, source_dir))


def cancel_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return propensity.cancel_propensity_model(read_sources(spark, source_dir))


def order_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about the customer when each order was placed."""
    return history.order_customer_history(read_sources(spark, source_dir))


# Scans and CSV files.
def source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five source tables scanned with their declared types, as one
    frame of rows tagged by table name."""
    return tables_to_envelope(read_sources(spark, source_dir))


def report_csv_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the regional statistics report as UTF-8 CSV and return the
    file's text."""
    report = _report(spark, source_dir, "region_stats")
    return read_csv_text(spark, workspace(spark, source_dir).report("region_stats"), report.columns)


def report_csv_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the exported first-order cohort report back into typed columns,
    parsing its interval text."""
    report = _report(spark, source_dir, "first_order_cohorts")
    return read_csv_typed(spark, workspace(spark, source_dir).report("first_order_cohorts"), report.schema)


# The marketplace: deliveries, sellers and product pairs.
def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketplace.delivery_performance(read_sources(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketplace.seller_scorecard(read_sources(spark, source_dir))


def product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    return marketplace.product_bundles(read_sources(spark, source_dir))


def category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each region buys, by product category."""
    products = read_source(spark, f"{source_dir.rstrip('/')}/products.parquet", "products")
    return marketplace.category_spend(read_sources(spark, source_dir), products)


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, transit time and lateness between seller and buyer regions."""
    sellers = read_source(spark, f"{source_dir.rstrip('/')}/sellers.parquet", "sellers")
    return marketplace.shipping_lanes(read_sources(spark, source_dir), sellers)
