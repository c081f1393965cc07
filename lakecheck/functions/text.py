"""Text helpers that Spark has no built-in function for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def unicode_nfc(column: str | Column) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal.

    Spark SQL has no Unicode normaliser; this is an Arrow-batched pandas UDF over one
    column, applied only where a conforming job needs it (customer cities).
    """
    c = F.col(column) if isinstance(column, str) else column
    return _nfc(c)
