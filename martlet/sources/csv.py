"""CSV export and import of the feature table and the reports.

Files are UTF-8 with a header row. Every value is rendered as text by column
expressions before writing, so the file format does not depend on the CSV
writer's type handling: timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``, intervals
as ``N days HH:MM:SS``, decimals with their scale, doubles in a form that
parses back to the same value, nulls as empty fields. Fields holding a comma,
quote or line break are quoted, with quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.intervals import format_interval, parse_interval

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    # Regions with outer spaces are regions of their own; Spark trims by default.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_text(df: DataFrame) -> DataFrame:
    """Render every column of ``df`` as export text, keeping names and order."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        dtype = field.dataType
        if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(c, TIMESTAMP_TEXT)
        elif isinstance(dtype, T.DayTimeIntervalType):
            text = format_interval(c)
        else:
            text = c.cast("string")
        cols.append(text.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header, replacing ``path``.

    ``single_file`` gathers the rows into one part file; use it only for
    results of bounded size, such as reports.
    """
    text = as_text(df)
    if single_file:
        text = text.coalesce(1)
    text.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    # An unquoted empty field is null; a quoted empty field is an empty text.
    # Reading with a null marker that never occurs in text keeps them apart.
    options = dict(_CSV_OPTIONS, nullValue="\u0000", emptyValue="")
    return (
        spark.read.schema(schema)
        .options(**options)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(path)
    )


def parse_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text columns to the declared types of ``schema``."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        dtype = field.dataType
        blank = c.isNull() | (c == F.lit(""))
        if isinstance(dtype, T.TimestampNTZType):
            value = F.to_timestamp_ntz(c, F.lit(TIMESTAMP_TEXT))
        elif isinstance(dtype, T.DayTimeIntervalType):
            value = parse_interval(c)
        elif isinstance(dtype, T.StringType):
            value = c
        else:
            value = c.cast(dtype)
        if not isinstance(dtype, T.StringType):
            value = F.when(~blank, value)
        cols.append(value.cast(dtype).alias(field.name))
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV back into the declared column types."""
    return parse_text(read_csv_text(spark, path, schema.fieldNames()), schema)
