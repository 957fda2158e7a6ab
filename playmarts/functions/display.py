"""Display text for headline statistics.

Python's float formatting rounds half to even on the exact binary value of a
double; Java's formatter (behind ``format_string``) rounds half up on the
shortest decimal form, which can differ in the last digit. Headline figures
are a handful of aggregated values, so they are formatted in a vectorised
pandas UDF.
"""

from __future__ import annotations

import sys
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark import cloudpickle

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fmt(values: pd.Series, digits: pd.Series, kind: str) -> pd.Series:
    out = []
    for v, d in zip(values, digits):
        if pd.isna(v) or pd.isna(d):
            out.append(None)
        else:
            out.append(format(float(v), f".{int(d)}{kind}"))
    return pd.Series(out, dtype="object")


@F.pandas_udf(StringType())
def fixed_text(values: pd.Series, digits: pd.Series) -> pd.Series:
    """``values`` with ``digits`` decimals, e.g. ``0.548``."""
    return _fmt(values, digits, "f")


@F.pandas_udf(StringType())
def scientific_text(values: pd.Series, digits: pd.Series) -> pd.Series:
    """``values`` in scientific form with ``digits`` decimals, e.g. ``3.00e-28``."""
    return _fmt(values, digits, "e")
