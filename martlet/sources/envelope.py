"""One wide row shape that holds a row of any of the five source tables.

All five tables share column names with one meaning and type each, so a row
of any table fits one envelope schema plus the name of its table. Batches of
mixed tables travel, land and stream in this shape and are split back into
tables by a filter on the table name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.schemas import SOURCE_SCHEMAS
from martlet.sources.tables import SourceTables

TABLE_COLUMN = "_table"


def _envelope_fields() -> list[T.StructField]:
    fields: dict[str, T.DataType] = {}
    for schema in SOURCE_SCHEMAS.values():
        for f in schema.fields:
            if fields.setdefault(f.name, f.dataType) != f.dataType:
                raise TypeError(f"column {f.name} has two types")
    return [T.StructField(name, dtype, True) for name, dtype in fields.items()]


DATA_FIELDS = _envelope_fields()
ENVELOPE = T.StructType([T.StructField(TABLE_COLUMN, T.StringType(), False), *DATA_FIELDS])


def to_envelope(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` in the envelope schema."""
    present = set(df.columns)
    return df.select(
        F.lit(table).alias(TABLE_COLUMN),
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in DATA_FIELDS],
    )


def tables_to_envelope(tables: SourceTables) -> DataFrame:
    """All rows of the five tables in one frame."""
    return reduce(DataFrame.unionByName, [to_envelope(df, t) for t, df in tables.as_dict().items()])


def split_envelope(envelope: DataFrame) -> SourceTables:
    """The rows of an envelope frame per table; absent tables are empty."""
    return SourceTables.from_dict(
        {
            t: envelope.where(F.col(TABLE_COLUMN) == t).select(*[F.col(f.name) for f in schema.fields])
            for t, schema in SOURCE_SCHEMAS.items()
        }
    )


def _duck_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DecimalType):
        return f"DECIMAL({dtype.precision},{dtype.scale})"
    return {
        T.StringType: "VARCHAR",
        T.IntegerType: "INTEGER",
        T.LongType: "BIGINT",
        T.TimestampNTZType: "TIMESTAMP",
        T.DateType: "DATE",
    }[type(dtype)]


def _source_tables_sql() -> str:
    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        present = set(schema.fieldNames())
        cols = [f"'{table}' AS {TABLE_COLUMN}"] + [
            f.name if f.name in present else f"CAST(NULL AS {_duck_type(f.dataType)}) AS {f.name}" for f in DATA_FIELDS
        ]
        parts.append(f"SELECT {', '.join(cols)} FROM {table}")
    return " UNION ALL ".join(parts)


# Reference SQL: every row of the five tables in the envelope shape.
SOURCE_TABLES_SQL = _source_tables_sql()
