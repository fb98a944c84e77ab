"""The source tables as file streams, and one stream carrying all five.

A single streaming query over the union of the five tables, each in the
envelope shape of :mod:`martlet.sources.envelope`, gives every micro-batch
all the rows that arrived, whatever table they belong to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martlet.schemas import SOURCE_SCHEMAS
from martlet.sources.envelope import ENVELOPE, TABLE_COLUMN, split_envelope, to_envelope

__all__ = ["ENVELOPE", "TABLE_COLUMN", "envelope_stream", "split_envelope", "table_stream", "to_envelope"]

def table_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, in arrival order,
    with the table's declared schema."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def envelope_stream(spark: SparkSession, inputs: dict[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """One stream of the tables named in ``inputs`` (table -> folder)."""
    streams = [to_envelope(table_stream(spark, path, t, max_files_per_trigger), t) for t, path in inputs.items()]
    return reduce(DataFrame.unionByName, streams)
