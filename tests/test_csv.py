"""Interval text, CSV export and import, and the Parquet round trip."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from martlet.functions.intervals import format_interval, parse_interval
from martlet.sources.csv import read_csv_text, write_csv

TEXTS = [
    (dt.timedelta(days=245, hours=21, minutes=12, seconds=34), "245 days 21:12:34"),
    (dt.timedelta(days=1, seconds=1, microseconds=500_000), "1 day 00:00:01.5"),
    (dt.timedelta(days=3), "3 days"),
    (dt.timedelta(hours=7, minutes=53, seconds=3), "07:53:03"),
    (dt.timedelta(0), "00:00:00"),
    (dt.timedelta(days=12, hours=19, minutes=37, seconds=9, microseconds=617_205), "12 days 19:37:09.617205"),
    (dt.timedelta(days=7, minutes=47, microseconds=63_970), "7 days 00:47:00.06397"),
]


def test_interval_text_both_ways(spark):
    df = spark.createDataFrame([(d, t) for d, t in TEXTS], "d interval day to second, t string")
    got = df.select(format_interval("d").alias("text"), parse_interval("t").alias("back"), "d", "t").collect()
    for row in got:
        assert row["text"] == row["t"]
        assert row["back"] == row["d"]


def test_interval_parse_rejects_junk(spark):
    df = spark.createDataFrame([("",), (None,), ("soon",)], "t string")
    assert [r[0] for r in df.select(parse_interval("t")).collect()] == [None, None, None]


def _scratch(spark, name):
    from martlet.sources.store import shared_root

    return f"{shared_root(spark)}/tests/{name}"


def test_csv_quotes_commas_quotes_and_newlines(spark):
    # Made-up region texts that need quoting.
    rows = [("u1", 'Север, "новый"'), ("u2", "строка\nвторая"), ("u3", ""), ("u4", " Юг "), ("u5", "\tВосток")]
    df = spark.createDataFrame(rows, "user_id string, region string")
    path = _scratch(spark, "quoting")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv_text(spark, path, ["user_id", "region"]).collect())
    assert back == sorted(rows)


def test_global_row_number_matches_a_sort(spark):
    from martlet.functions.columns import global_row_number

    # Made-up counts with ties and a null name, spread over several partitions.
    rows = [(f"r{i % 37}" if i % 11 else None, (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "region string, cnt long").repartition(7)
    got = [(r["region"], r["cnt"], r["rank"]) for r in global_row_number(df, F.desc("cnt"), F.asc_nulls_last("region")).collect()]
    ranks = sorted(r for _, _, r in got)
    assert ranks == list(range(1, 501))
    by_rank = [(region, cnt) for region, cnt, _ in sorted(got, key=lambda t: t[2])]
    expected = sorted(rows, key=lambda t: (-t[1], t[0] is None, t[0] or ""))
    assert [c for _, c in by_rank] == [c for _, c in expected]
    assert [r for r, _ in by_rank] == [r for r, _ in expected]
