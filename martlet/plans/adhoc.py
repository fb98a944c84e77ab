"""Build and store the feature table, then run and export the four reports
from the stored table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlet.config import MART_TABLE, MartConfig, ReportConfig
from martlet.operators import reports
from martlet.operators.customers import customer_mart
from martlet.schemas import MART
from martlet.sources.csv import read_csv_text, write_csv
from martlet.sources.store import read_stored, write_table
from martlet.sources.tables import SourceTables

REPORT_NAMES = ("frequency_segments", "top_customers", "region_stats", "first_order_cohorts")


@dataclass(frozen=True)
class Workspace:
    """Where a run keeps its tables: ``<root>/<table name>`` for stored tables
    and ``<root>/reports/<report>`` for exported reports."""

    root: str
    mart_table: str = MART_TABLE

    def table(self, name: str | None = None) -> str:
        return f"{self.root}/{name or self.mart_table}"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


@dataclass(frozen=True)
class AdhocSettings:
    mart: MartConfig = field(default_factory=MartConfig)
    reports: ReportConfig = field(default_factory=ReportConfig)


def build_and_store_mart(
    spark: SparkSession, sources: SourceTables, workspace: Workspace, config: MartConfig = MartConfig()
) -> DataFrame:
    """Build the feature table, store it as the workspace's mart table, and return
    it read back with its declared schema."""
    write_table(customer_mart(sources, config), workspace.table())
    return read_stored(spark, workspace.table(), MART)


def run_report(name: str, mart: DataFrame, config: ReportConfig = ReportConfig()) -> DataFrame:
    """One of the four reports over a feature table."""
    if name == "frequency_segments":
        return reports.frequency_segments(mart, config)
    if name == "top_customers":
        return reports.top_customers(mart, config)
    if name == "region_stats":
        return reports.region_stats(mart)
    if name == "first_order_cohorts":
        return reports.first_order_cohorts(mart, config)
    raise ValueError(f"unknown report {name!r}")


def export_report(df: DataFrame, path: str) -> None:
    """Write a report as one UTF-8 CSV file with a header. Reports have a
    bounded number of rows, so one file is safe."""
    write_csv(df, path, single_file=True)


def exported_report(name: str, mart: DataFrame, workspace: Workspace, config: ReportConfig = ReportConfig()) -> DataFrame:
    """Run report ``name`` on a stored feature table, export it as CSV, and return it."""
    report = run_report(name, mart, config)
    export_report(report, workspace.report(name))
    return report


def adhoc_reports_run(
    spark: SparkSession,
    sources: SourceTables,
    workspace: Workspace,
    settings: AdhocSettings = AdhocSettings(),
) -> DataFrame:
    """Store the feature table, run the four reports from the stored table,
    export each as CSV, and return the number of rows written per report."""
    mart = build_and_store_mart(spark, sources, workspace, settings.mart)
    counts = []
    for name in REPORT_NAMES:
        report = run_report(name, mart, settings.reports)
        path = workspace.report(name)
        export_report(report, path)
        written = read_csv_text(spark, path, report.columns).count()
        counts.append((name, written))
    schema = T.StructType(
        [T.StructField("report", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
    )
    return spark.createDataFrame(counts, schema)
