"""Text normalisation for matching names and titles that differ only in form.

Spark has no built-in Unicode normalisation, so this is a vectorised pandas
UDF. Callers apply it to the distinct values of a column and join the result
back, which keeps the Python work proportional to the number of distinct
spellings rather than rows.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_value(value: str | None, collapse_inner: bool = False) -> str | None:
    """Strip surrounding white space, optionally collapse inner runs to one
    space, compose to NFC and lower-case with locale-independent rules."""
    if value is None:
        return None
    s = " ".join(value.split()) if collapse_inner else value.strip()
    return unicodedata.normalize("NFC", s).lower()


@F.pandas_udf(T.StringType())
def _normalize_name(s: pd.Series) -> pd.Series:
    return s.map(lambda v: normalize_value(v, False), na_action="ignore")


@F.pandas_udf(T.StringType())
def _normalize_title(s: pd.Series) -> pd.Series:
    return s.map(lambda v: normalize_value(v, True), na_action="ignore")


def normalized(col: Column | str, collapse_inner: bool = False) -> Column:
    """Column form of :func:`normalize_value`."""
    c = F.col(col) if isinstance(col, str) else col
    return _normalize_title(c) if collapse_inner else _normalize_name(c)


# Ship this module's task-side functions (the UDFs) by value, so executors
# need only pyspark, pandas and pyarrow, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
