"""Text folding of station names (Unicode normalisation has no built-in Spark function)."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

import re
import unicodedata

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SPACES = re.compile(r"\s+")


def fold(name: str | None) -> str | None:
    """NFC form, lower-cased, commas removed, white-space runs made one space, trimmed."""
    if name is None:
        return None
    s = unicodedata.normalize("NFC", name).lower().replace(",", "")
    return _SPACES.sub(" ", s).strip()


@pandas_udf(T.StringType())
def fold_station_name(names: pd.Series) -> pd.Series:
    """Vectorised ``fold`` over a batch of names."""
    return names.map(fold)


# Functions of this module run in Python workers; shipping them by value means workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
