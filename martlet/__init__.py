"""Customer analytics for a marketplace's order data, on Spark.

From five source tables (orders, buyers, items, payments, reviews) the
library builds a customer feature table with one row per customer and region,
and runs segment, ranking, regional and cohort reports over it.
"""

from martlet.config import MartConfig, ReportConfig, Labels
from martlet.sources.tables import SourceTables, read_sources

__all__ = ["Labels", "MartConfig", "ReportConfig", "SourceTables", "read_sources"]
