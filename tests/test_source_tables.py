"""Source tables are checked against their declared columns."""

import pytest
from pyspark.sql import functions as F

from martlet.schemas import SOURCE_SCHEMAS
from martlet.sources.tables import SchemaMismatch, conform


def test_extra_columns_go_and_values_stay(spark):
    row = ("b1", "u1", None, "01234")
    buyers = spark.createDataFrame([row], SOURCE_SCHEMAS["buyers"])
    mixed = buyers.withColumn("extra", F.lit(1)).select("extra", *reversed(buyers.columns))
    assert [tuple(r) for r in conform(mixed, "buyers").collect()] == [row]


def test_missing_and_mistyped_columns_fail(spark):
    buyers = spark.createDataFrame([], SOURCE_SCHEMAS["buyers"])
    with pytest.raises(SchemaMismatch, match="missing column region"):
        conform(buyers.drop("region"), "buyers")
    with pytest.raises(SchemaMismatch, match="column user_id is int, declared string"):
        conform(buyers.withColumn("user_id", F.col("user_id").cast("int")), "buyers")
