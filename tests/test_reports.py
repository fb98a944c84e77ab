"""The four reports and their variants on the hand-built feature table."""

import datetime as dt

import pytest

from martlet.config import  SEGMENT_LABELS

ONE, TWO_FIVE, SIX_TEN, ELEVEN = SEGMENT_LABELS


def test_band_edges(spark):
    from martlet.functions.columns import band_label

    df = spark.createDataFrame([(n,) for n in (None, 0, 1, 2, 5, 6, 10, 11, 40)], "n long")
    got = [r[0] for r in df.select(band_label("n", (1, 5, 10), SEGMENT_LABELS)).collect()]
    assert got == [ONE, ONE, ONE, TWO_FIVE, TWO_FIVE, SIX_TEN, SIX_TEN, ELEVEN, ELEVEN]
