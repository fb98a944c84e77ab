"""Label normalisation for the audits of near spellings.

Spark has no Unicode normalisation function, so this one step runs in a
vectorised pandas UDF. The audits call it only after grouping by the raw
text, so it sees one row per distinct spelling, not one per source row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _normalize_one(value: str | None, collapse: bool) -> str | None:
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = " ".join(text.split()) if collapse else text.strip()
    return text.lower()


@F.pandas_udf(T.StringType())
def _nfc_trim_lower(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _normalize_one(v, collapse=False), na_action="ignore")


@F.pandas_udf(T.StringType())
def _nfc_collapse_lower(values: pd.Series) -> pd.Series:
    return values.map(lambda v: _normalize_one(v, collapse=True), na_action="ignore")


def normalize_label(c: Column, collapse_spaces: bool = False) -> Column:
    """NFC form, trimmed of white space (each inner run collapsed to one space
    when asked), lower-cased."""
    return _nfc_collapse_lower(c) if collapse_spaces else _nfc_trim_lower(c)


def normalize_text(value: str, collapse_spaces: bool = False) -> str:
    """The same normalisation for a Python string, for labels in configuration."""
    return _normalize_one(value, collapse_spaces)
