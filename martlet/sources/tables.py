"""Scans of the five source tables with their declared column types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.schemas import CATALOG_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class SourceTables:
    """The five source tables of the order database."""

    orders: DataFrame
    buyers: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "shop_orders": self.orders,
            "buyers": self.buyers,
            "order_items": self.items,
            "order_payments": self.payments,
            "order_reviews": self.reviews,
        }

    @classmethod
    def from_dict(cls, tables: dict[str, DataFrame]) -> "SourceTables":
        return cls(
            orders=tables["shop_orders"],
            buyers=tables["buyers"],
            items=tables["order_items"],
            payments=tables["order_payments"],
            reviews=tables["order_reviews"],
        )

    def map(self, fn) -> "SourceTables":
        return SourceTables.from_dict({name: fn(name, df) for name, df in self.as_dict().items()})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and return
    exactly the declared columns, in declared order.

    Raises SchemaMismatch on a missing column or a column of another type;
    extra columns are dropped.
    """
    declared = (SOURCE_SCHEMAS | CATALOG_SCHEMAS)[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan one source table from Parquet and conform it to its declared schema."""
    return conform(spark.read.parquet(path), name)


def read_sources(spark: SparkSession, base: str) -> SourceTables:
    """Scan the five source tables stored as ``<base>/<table>.parquet``."""
    base = base.rstrip("/")
    return SourceTables.from_dict(
        {name: read_source(spark, f"{base}/{name}.parquet", name) for name in SOURCE_SCHEMAS}
    )
