"""Normal forms of series keys, to find keys that only differ in spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# dashes U+2010 .. U+2015 and the minus sign U+2212, all read as '-'
DASHES = "‐‑‒–—―−"
_DASH_TABLE = str.maketrans({d: "-" for d in DASHES})


def normal_form(text: str | None) -> str | None:
    """NFKC, dashes as '-', lower case, trimmed, each run of white space one space."""
    if text is None:
        return None
    t = unicodedata.normalize("NFKC", text).translate(_DASH_TABLE).lower()
    return " ".join(t.split())


@F.pandas_udf(StringType())
def _normal_form_udf(s: pd.Series) -> pd.Series:
    return s.map(normal_form)


def normal_form_column(c: Column) -> Column:
    """:func:`normal_form` as a vectorised (Arrow-batched) column function."""
    return _normal_form_udf(c)
