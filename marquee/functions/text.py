"""Text keys that ignore case and blanks, for finding spellings of the same thing.

Spark has no Unicode normalisation or full case folding, so these two helpers
are Arrow-batched pandas UDFs. Callers apply them to the distinct values of a
column and join the keys back, so Python sees each spelling once.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_BLANKS = re.compile(r"\s+")

# The UDFs travel to Python workers by value, so executors need not have this
# package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold(value: str | None, collapse: bool) -> str | None:
    """NFC, trim, optionally collapse inner blank runs to one space, case-fold."""
    if value is None:
        return None
    s = unicodedata.normalize("NFC", value).strip()
    if collapse:
        s = _BLANKS.sub(" ", s)
    return s.casefold()


@pandas_udf(StringType())
def folded_name(s: pd.Series) -> pd.Series:
    """Key of a name: NFC, trimmed, inner blanks collapsed, case-folded."""
    return s.map(lambda v: fold(v, True), na_action="ignore")


@pandas_udf(StringType())
def folded_label(s: pd.Series) -> pd.Series:
    """Key of a label: NFC, trimmed, case-folded."""
    return s.map(lambda v: fold(v, False), na_action="ignore")


def with_key(df: DataFrame, column: str, key: str, udf) -> DataFrame:
    """Add ``key`` = ``udf(column)``, computed once per distinct value."""
    keys = df.select(column).where(F.col(column).isNotNull()).distinct()
    keys = keys.select(column, udf(F.col(column)).alias(key))
    return df.join(keys, column, "left")


def sorted_set(c: str) -> Column:
    """Distinct non-NULL values sorted by code point."""
    return F.array_sort(F.collect_set(c))
